"""Test that streams match batch results across out-of-order micro-batches, restarts and replays."""

from collections.abc import Callable
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast import schemas
from courtcast.operators.scoring import formula_scorer
from courtcast.queries import streams
from courtcast.queries.common import materialize_profiles
from courtcast.sources.datasets import read_dataset, stream_parquet
from courtcast.sources.tables import VersionedTable
from courtcast.streaming.box_scores import (
    get_new_games,
    apply_update_feed,
    keep_profiles,
    pair_games,
)
from courtcast.streaming.forecasts import monitor_forecasters, settle_forecasts
from courtcast.streaming.matchups import start_prediction_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    write_stream_file,
    make_game_rows,
    run_sql,
    settings,
    stop_before_commit,
)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, output):
    """Run a job on a third of its input, replay that micro-batch, then process the rest."""

    def run(job: Callable, *tables: str, stop_at: str | None = None) -> None:
        def run_stream() -> None:
            sources = (
                stream_parquet(spark, str(tmp_path / name), name, 1) for name in tables
            )
            job(*sources, output=str(output)).awaitTermination()

        def write_chunks(*chunk_ids: int) -> None:
            for name in tables:
                arrow_table = pq.read_table(f"{odd_dir}/{name}.parquet")
                shuffled_indices = np.random.default_rng(4).permutation(
                    len(arrow_table)
                )
                for chunk_id in chunk_ids:
                    write_stream_file(
                        arrow_table.take(shuffled_indices[chunk_id::3]), tmp_path / name
                    )

        write_chunks(0)
        run_stream()
        # Clear the commit log so Spark treats the first batch as incomplete and replays it.
        for commit in (output / "checkpoint" / "commits").iterdir():
            commit.unlink()
        run_stream()
        write_chunks(1, 2)
        if stop_at:
            with stop_before_commit(output / stop_at):
                run_stream()
        run_stream()

    return run


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert_same_rows(df.select(columns).collect(), expected)


def test_profile_stream_matches_batch(spark, odd_dir, output, run_in_pieces):
    run_in_pieces(keep_profiles, "team_games", stop_at="profiles")
    profiles = VersionedTable(spark, f"{output}/profiles").read()
    assert_matches_sql(profiles, odd_dir, streams.STREAM_TEAM_PROFILES_SQL)


def test_small_batch_prunes_unaffected_history_buckets(spark, tmp_path, output):
    def process_batch(rows: list[dict]) -> None:
        write_stream_file(
            make_arrow_table(schemas.BOX_SCORE_SCHEMA, rows), tmp_path / "in"
        )
        stream_df = stream_parquet(spark, str(tmp_path / "in"), "team_games")
        keep_profiles(stream_df, str(output)).awaitTermination()

    home_row, late_row = make_game_rows("rematch", "h7", "a7", 0, 1)
    process_batch(
        [
            home_row,
            *(
                row
                for n in range(200)
                for row in make_game_rows(f"g{n}", f"h{n}", f"a{n}", 1, 0)
            ),
        ]
    )
    buckets = spark.sql(
        "SELECT transform(array('rematch', 'h7', 'a7'), k -> xxhash64(k) & 15)"
    )
    affected_partitions = {f"bucket={bucket}" for bucket in buckets.first()[0]}
    data_files = output.rglob("bucket=*/*.parquet")
    unaffected_files = [
        file for file in data_files if file.parent.name not in affected_partitions
    ]
    # Deliberately corrupt these files so the batch fails if it reads any of them.
    for file in unaffected_files:
        file.write_text("not Parquet")
    process_batch([late_row])
    profiles = collect_by_key(
        VersionedTable(spark, f"{output}/profiles").read(), "team"
    )
    assert len(unaffected_files) > 24 and len(profiles) == 400
    assert [profiles[team].team_sos for team in ("h7", "a7", "h8")] == [0.5, 0.5, 0.0]


def test_game_pair_stream_matches_batch(spark, odd_dir, output, run_in_pieces):
    run_in_pieces(pair_games, "team_games", stop_at="games")
    assert_matches_sql(
        VersionedTable(spark, f"{output}/games").read(),
        odd_dir,
        streams.STREAM_GAME_PAIRS_SQL,
    )
    sides = VersionedTable(spark, f"{output}/sides").read().drop("batch")
    assert sides.count() == sides.distinct().count()


def test_skewed_game_key_emits_only_new_pairs_across_multiple_tasks(spark):
    sides = spark.range(4000).selectExpr(
        "'hot' AS game_id",
        "if(id % 2 = 0, 'home', 'away') AS home_away",
        "string(id) AS team",
        "id DIV 2000 AS team_score",
        "id DIV 2000 AS batch",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        games = get_new_games(sides, 1).selectExpr("*", "spark_partition_id() AS task")
        pair_counts = (
            games.groupBy("task", "home_score", "away_score").count().toPandas()
        )
    counts_by_batch_pair = (
        pair_counts.groupby(["home_score", "away_score"])["count"].sum().to_dict()
    )
    assert counts_by_batch_pair == dict.fromkeys([(0, 1), (1, 0), (1, 1)], 1000**2)
    assert pair_counts.groupby("task")["count"].sum().max() < 1000**2


def test_update_stream_matches_batch(spark, odd_dir, output, run_in_pieces):
    def job(updates, output):
        return apply_update_feed(
            updates, read_dataset(spark, odd_dir, "team_games"), output
        )

    run_in_pieces(job, "box_score_updates", stop_at="box_scores")
    merged = VersionedTable(spark, f"{output}/box_scores").read()
    assert_matches_sql(merged, odd_dir, streams.STREAM_BOX_SCORE_UPDATES_SQL)


def test_prediction_stream_matches_batch_and_records_rejects(
    spark, odd_dir, output, run_in_pieces
):
    profiles = materialize_profiles(spark, odd_dir)

    def job(matchups, output):
        return start_prediction_stream(matchups, profiles, formula_scorer, output)

    run_in_pieces(job, "matchups", stop_at="rejects")
    predictions = VersionedTable(spark, f"{output}/predictions").read()
    rejects = VersionedTable(spark, f"{output}/rejects").read()
    assert_matches_sql(predictions, odd_dir, streams.STREAM_MATCHUP_PREDICTIONS_SQL)
    assert (
        predictions.count() + rejects.count()
        == read_dataset(spark, odd_dir, "matchups").count()
    )


def test_forecast_monitor_stream_matches_batch(spark, odd_dir, output, run_in_pieces):
    run_in_pieces(monitor_forecasters, "outside_forecasts", stop_at="weeks")
    weeks = VersionedTable(spark, f"{output}/weeks").read()
    assert_matches_sql(weeks, odd_dir, streams.STREAM_FORECAST_MONITOR_SQL)


def test_settlement_stream_matches_batch(spark, odd_dir, output, run_in_pieces):
    run_in_pieces(settle_forecasts, "outside_forecasts", "team_games")
    settled = spark.read.parquet(f"{output}/settled")
    assert_matches_sql(settled, odd_dir, streams.STREAM_SETTLE_FORECASTS_SQL)


@pytest.mark.parametrize("stop_at", ["results", "staging", "move"])
def test_settlement_resumes_without_executor_state_store(
    spark, tmp_path, output, stop_at
):
    table_schemas = {
        "outside_forecasts": schemas.FORECAST_SCHEMA,
        "team_games": schemas.BOX_SCORE_SCHEMA,
    }

    def write_inputs(forecast_keys, box_scores):
        forecasts = [
            {"forecast_id": n, "game_id": g, "home_win_prob": 0.75}
            for n, g in forecast_keys
        ]
        for (name, schema), rows in zip(
            table_schemas.items(), (forecasts, box_scores), strict=True
        ):
            write_stream_file(make_arrow_table(schema, rows), tmp_path / name)

    def run_stream():
        sources = (
            stream_parquet(spark, str(tmp_path / name), name) for name in table_schemas
        )
        settle_forecasts(*sources, str(output)).awaitTermination()

    initial_rows = make_game_rows("g", "a", "b", 2, 1)
    late_rows = make_game_rows("h", "a", "b", 5, 1)
    write_inputs([(1, "g"), (2, "h")], initial_rows)
    run_stream()
    write_inputs(
        [(1, "g"), (3, "g"), (3, "g")],
        initial_rows + make_game_rows("g", "a", "b", 0, 1) + late_rows,
    )
    if stop_at == "move":
        failing_move = mock.patch(
            "courtcast.streaming.forecasts.move", side_effect=OSError("stopped")
        )
        with failing_move, pytest.raises(Exception, match="stopped"):
            run_stream()
    else:
        with stop_before_commit(output / stop_at):
            run_stream()
    run_stream()
    settled = spark.read.parquet(f"{output}/settled")
    assert_same_rows(
        settled.select("forecast_id", "home_score", "squared_error").collect(),
        [
            (1, 2, 0.0625),
            (1, 0, 0.5625),
            (2, 5, 0.0625),
            (3, 2, 0.0625),
            (3, 0, 0.5625),
        ],
    )
    assert not (output / "checkpoint" / "state").exists()
