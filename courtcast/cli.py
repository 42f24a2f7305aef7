"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtcast.functions.probability import THRESHOLD
from courtcast.learning.snapshots import SNAPSHOT_SECONDS
from courtcast.learning.stacking import LEARNER_SIZES
from courtcast.learning.store import saved_model
from courtcast.learning.trials import SHARD_ROWS
from courtcast.operators.features import PAIRINGS, FeatureSet
from courtcast.operators.scoring import formula_scorer
from courtcast.plans import (
    evaluate,
    ingest,
    maintain,
    predict,
    rank,
    republish,
    season,
    train,
)
from courtcast.queries.catalog import QUERIES
from courtcast.session import get_cluster_session, get_local_session
from courtcast.sources.datasets import stream_parquet
from courtcast.sources.deliveries import LAYOUTS
from courtcast.sources.inputs import read_box_scores, read_profiles
from courtcast.sources.tables import write_table
from courtcast.streaming.box_scores import (
    NUM_BUCKETS,
    apply_update_feed,
    keep_profiles,
    pair_games,
)
from courtcast.streaming.forecasts import monitor_forecasters, settle_forecasts
from courtcast.streaming.matchups import start_prediction_stream

_BOOLEAN_ACTION = argparse.BooleanOptionalAction
_HOME_AWAY_ARGS = {"nargs": 2, "metavar": ("HOME", "AWAY")}

_OPTIONS: dict[str, dict[str, Any]] = {
    "box_scores": {
        "help": "one row per team per game; to score, stored profiles will do"
    },
    "matchups": {"help": "games to predict"},
    "rosters": {"help": "teams to rank, with their regions"},
    "rankings": {"help": "rankings that a ranking job has published"},
    "teams": {**_HOME_AWAY_ARGS, "help": "the two teams"},
    "rest_days": {
        **_HOME_AWAY_ARGS,
        "type": float,
        "help": "days since each team's last game",
    },
    "travel_dist": {
        **_HOME_AWAY_ARGS,
        "type": float,
        "help": "miles that each team travels",
    },
    "updates": {"help": "corrections, withdrawals and late box scores"},
    "forecasts": {"help": "published forecasts"},
    "delivery": {"help": "folder of delivered CSV files"},
    "kind": {"choices": list(LAYOUTS), "help": "what the files hold"},
    "data_dir": {"help": "folder with the standard tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "a query from the list below",
    },
    "model_path": {"help": "folder of the saved model"},
    "output": {"help": "folder to publish in"},
    "prediction_output": {"help": "folder to publish predictions in"},
    "ranking_output": {"help": "folder to publish rankings in"},
    "search": {
        "action": _BOOLEAN_ACTION,
        "help": "tune both learners by random search",
    },
    "sizes": {
        "choices": list(LEARNER_SIZES),
        "help": "the learners to fit without a search",
    },
    "strict": {
        "action": _BOOLEAN_ACTION,
        "help": "fail on unusable rows instead of setting them aside",
    },
    "both_venues": {
        "action": _BOOLEAN_ACTION,
        "help": "let every two teams meet at both homes",
    },
    "interpolate": {
        "action": _BOOLEAN_ACTION,
        "help": "rank huge rosters in linear time, to 12 digits",
    },
    "shard_rows": {
        "type": int,
        "help": "games that the trials of a search learn from; 0 for all",
    },
    "snapshot_seconds": {
        "type": float,
        "help": "time between the snapshots that a rerun resumes",
    },
    "shares": {
        "type": int,
        "nargs": "+",
        "help": "shares of the train games, in percent",
    },
    "buckets": {
        "type": int,
        "help": "parts of the stored history; fixed for an output",
    },
    "percentages": {"type": int, "nargs": "+", "help": "thresholds in percent"},
    "threshold": {
        "type": float,
        "help": "probability from which the home team is the pick",
    },
    "pairing": {
        "choices": PAIRINGS,
        "help": "which columns the differences and ratios compare",
    },
    "seasons": {"type": int, "nargs": "+", "help": "rebuild only these seasons"},
    "interval": {
        "help": "time between batches, such as '1 minute'; else stop once caught up"
    },
}


def _train(
    spark: SparkSession,
    box_scores: str,
    model_path: str,
    search: bool = True,
    pairing: str = "named",
    sizes: str = "shallow",
    shard_rows: int = SHARD_ROWS,
    snapshot_seconds: float = SNAPSHOT_SECONDS,
) -> DataFrame:
    """Tune, train and save the stacked model, and show its hold-out metrics."""
    features = FeatureSet(pairing)
    learners = LEARNER_SIZES[sizes]
    options = train.TrainingOptions(
        features,
        learners,
        shard_rows=shard_rows or None,
        snapshot_seconds=snapshot_seconds,
    )
    return train.train(spark, box_scores, model_path, search, options).metrics


def _evaluate(
    spark: SparkSession,
    box_scores: str,
    model_path: str,
    output: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Publish all diagnostic tables for a saved model and show the summary."""
    return evaluate.evaluate(spark, box_scores, model_path, output, threshold)[
        "summary"
    ]


def _load(spark: SparkSession, delivery: str, kind: str, output: str) -> DataFrame:
    """Load delivered CSV files into a table, quarantining invalid lines and files."""
    return ingest.load_files(spark, delivery, LAYOUTS[kind], output)


def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query and publish its result if an output path is given."""
    result = QUERIES[name](spark, data_dir)
    return write_table(result, output) if output else result


def _stream_profiles(
    spark: SparkSession,
    box_scores: str,
    output: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Update team profiles from a Parquet file stream of box scores."""
    return keep_profiles(
        stream_parquet(spark, box_scores, "team_games"), output, interval, buckets
    )


def _stream_games(
    spark: SparkSession,
    box_scores: str,
    output: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Emit labelled games from a Parquet file stream of box scores."""
    return pair_games(
        stream_parquet(spark, box_scores, "team_games"), output, interval, buckets
    )


def _stream_updates(
    spark: SparkSession,
    updates: str,
    box_scores: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a Parquet file stream of updates to stored box scores."""
    update_stream = stream_parquet(spark, updates, "box_score_updates")
    return apply_update_feed(
        update_stream, read_box_scores(spark, box_scores), output, interval
    )


def _stream_predictions(
    spark: SparkSession,
    matchups: str,
    box_scores: str,
    output: str,
    model_path: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a Parquet file stream of matchups with a saved model or the baseline formula."""
    scorer = (
        saved_model(spark, model_path).load().score if model_path else formula_scorer
    )
    profiles = read_profiles(spark, box_scores)
    matchup_stream = stream_parquet(spark, matchups, "matchups")
    return start_prediction_stream(matchup_stream, profiles, scorer, output, interval)


def _stream_monitor(
    spark: SparkSession, forecasts: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update forecasters' weekly scores from a Parquet file stream of forecasts."""
    forecast_stream = stream_parquet(spark, forecasts, "outside_forecasts")
    return monitor_forecasters(forecast_stream, output, interval)


def _stream_settlement(
    spark: SparkSession,
    forecasts: str,
    box_scores: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Settle open forecasts as Parquet box scores arrive."""
    forecast_stream = stream_parquet(spark, forecasts, "outside_forecasts")
    box_score_stream = stream_parquet(spark, box_scores, "team_games")
    return settle_forecasts(forecast_stream, box_score_stream, output, interval)


COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery]] = {
    "profile": maintain.store_profiles,
    "train": _train,
    "predict": predict.predict,
    "predict-game": predict.predict_game,
    "rank": rank.rank,
    "leaderboard": rank.publish_leaderboard,
    "evaluate": _evaluate,
    "operating-points": evaluate.operating_points,
    "refresh-season": season.refresh_season,
    "republish": republish.republish,
    "explain": evaluate.explain,
    "explain-predictions": predict.explain_predictions,
    "backtest": evaluate.backtest,
    "backtest-rankings": evaluate.backtest_rankings,
    "learning-curve": evaluate.measure_learning,
    "predict-by-formula": predict.predict_by_formula,
    "rank-by-formula": rank.rank_by_formula,
    "evaluate-formula": evaluate.evaluate_formula,
    "load": _load,
    "audit": ingest.audit_box_scores,
    "merge-updates": maintain.merge_updates,
    "refresh-profiles": maintain.refresh_profiles,
    "season-profiles": maintain.store_season_profiles,
    "stream-profiles": _stream_profiles,
    "stream-games": _stream_games,
    "stream-updates": _stream_updates,
    "stream-predictions": _stream_predictions,
    "stream-monitor": _stream_monitor,
    "stream-settlement": _stream_settlement,
    "query": _query,
}


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Job parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        "courtcast", description="Basketball analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or await its streaming query."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    job = COMMANDS[arguments.pop("command")]
    cores = arguments.pop("local")
    try:
        result = job(
            get_local_session(cores) if cores else get_cluster_session(), **arguments
        )
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"courtcast: {exc}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show()
