import inspect

import pytest

from courtcast import cli
from courtcast.sources.inputs import read_source

ARGUMENT_CHOICES = {"kind": "games", "name": "accuracy"}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    signature = inspect.signature(cli.COMMANDS[command])
    argv = [command]
    for name, parameter in list(signature.parameters.items())[1:]:
        if parameter.default is parameter.empty:
            values = (
                ["ash", "oak"]
                if name == "teams"
                else [ARGUMENT_CHOICES.get(name, "somewhere")]
            )
            argv += [f"--{name.replace('_', '-')}", *values]
    arguments = vars(cli.build_parser().parse_args(argv))
    del arguments["command"], arguments["local"]
    assert signature.bind("spark", **arguments)


def test_query_prints_and_writes_results(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "accuracy",
            "--data-dir",
            small_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert "forecaster" in capsys.readouterr().out
    assert read_source(spark, str(tmp_path)).columns == ["forecaster", "accuracy"]


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path):
    box_scores_path = f"{small_dir}/team_games.parquet"
    cli.main(
        ["stream-games", "--box-scores", box_scores_path, "--output", str(tmp_path)]
    )
    assert not spark.streams.active
    assert read_source(spark, f"{tmp_path}/games").count() > 0


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "train",
                "--no-search",
                "--box-scores",
                "absent.csv",
                "--model-path",
                "unused",
            ]
        )
    assert "absent.csv" in capsys.readouterr().err
