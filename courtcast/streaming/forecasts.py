"""Streaming jobs for published forecasts.

Late data is always processed, so there are no watermarks and state is retained indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtcast.functions.probability import squared_error
from courtcast.operators.forecasters import (
    forecast_cases,
    home_won,
    is_valid_probability,
    has_final_scores,
    issue_period,
)
from courtcast.operators.games import filter_by_side
from courtcast.operators.joins import skew_join
from courtcast.operators.metrics import mean_metrics
from courtcast.schemas import LABEL, PROB
from courtcast.sources.filesystem import entry_names, exists, move
from courtcast.sources.scratch import cached, materialize, scratch_scope
from courtcast.sources.tables import VersionedTable
from courtcast.sources.versions import get_current_version, publishing
from courtcast.streaming.box_scores import NUM_BUCKETS
from courtcast.streaming.history import History
from courtcast.streaming.repeats import deduplicate_stream
from courtcast.streaming.triggers import start

_WEEKLY_GROUP_KEYS = ("forecaster", "week_start")
_FORECAST_COLUMNS = ("forecast_id", "forecaster", "game_id", PROB)
_RESULT_COLUMNS = ("game_id", "home_score", "away_score")


def monitor_forecasters(
    forecasts: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain each forecaster's weekly metrics in `<output>/weeks`.

    Forecasts are deduplicated and grouped by issue week, so a late forecast updates that past week.
    """
    labelled_forecasts = deduplicate_stream(
        forecast_cases(forecasts)
        .withColumn("week_start", issue_period("week"))
        .select("forecast_id", *_WEEKLY_GROUP_KEYS, PROB, LABEL)
    )

    def upsert_weekly_metrics(weekly_metrics: DataFrame, batch_id: int) -> None:
        table = VersionedTable(weekly_metrics.sparkSession, f"{output}/weeks")
        with cached(weekly_metrics):
            table.upsert(
                weekly_metrics,
                weekly_metrics.select(*_WEEKLY_GROUP_KEYS),
                batch=batch_id,
            )

    writer = mean_metrics(
        labelled_forecasts, _WEEKLY_GROUP_KEYS
    ).writeStream.outputMode("update")
    return start(writer.foreachBatch(upsert_weekly_metrics), output, interval)


def settle_open_forecasts(forecasts: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Join each distinct open forecast to every distinct result of its game."""
    return _join_forecasts_to_results(
        _filter_open_forecasts(forecasts).distinct(),
        _extract_results(box_scores).distinct(),
    )


def settle_forecasts(
    forecasts: DataFrame,
    box_scores: DataFrame,
    output: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Append open forecasts to the Parquet directory `<output>/settled` as their results arrive.

    A stream-stream join would keep every result in the executors' state stores indefinitely.
    Instead, state is stored in the deduplicated `forecasts` and `results` tables. Each batch reads
    only the buckets it touches. Do not change `buckets` for an existing output.
    """
    if exists(forecasts.sparkSession, f"{output}/settled/_spark_metadata"):
        raise ValueError(
            f"{output} keeps its state in a streaming join; choose a new output"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            _settle_batch(materialize(batch.distinct()), batch_id, output, buckets)

    combined_stream = _filter_open_forecasts(forecasts).unionByName(
        _extract_results(box_scores), allowMissingColumns=True
    )
    return start(
        combined_stream.writeStream.foreachBatch(process_batch), output, interval
    )


def _filter_open_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(~has_final_scores() & F.col("game_id").isNotNull()).select(
        *_FORECAST_COLUMNS
    )


def _extract_results(box_scores: DataFrame) -> DataFrame:
    scores = filter_by_side(box_scores, ["home"]).select(
        "game_id", "team_score", "opponent_team_score"
    )
    return scores.toDF(*_RESULT_COLUMNS).dropna()


def _join_forecasts_to_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    error = F.when(is_valid_probability(), squared_error(F.col(PROB), home_won()))
    return skew_join(forecasts, results, ["game_id"], "inner").select(
        "forecast_id",
        "home_score",
        "away_score",
        "forecaster",
        "game_id",
        error.alias("squared_error"),
    )


def _settle_batch(batch: DataFrame, batch_id: int, output: str, buckets: int) -> None:
    """Settle new forecasts against all results, and existing forecasts against only new results."""

    def update_state(
        table_name: str, new_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        state = History.at(
            new_rows.sparkSession, f"{output}/{table_name}", "game_id", buckets
        )
        existing_rows = new_rows.limit(0)
        if state.table.exists():
            stored_rows = state.matching(batch.select("game_id"))
            existing_rows = materialize(
                stored_rows.filter(F.col("batch") < batch_id).select(new_rows.columns)
            )
            new_rows = materialize(new_rows.exceptAll(existing_rows))
        state.append(new_rows.withColumn("batch", F.lit(batch_id)), batch_id)
        return existing_rows, new_rows

    is_result = F.col("home_score").isNotNull()
    existing_forecasts, new_forecasts = update_state(
        "forecasts", batch.filter(~is_result).select(*_FORECAST_COLUMNS)
    )
    existing_results, new_results = update_state(
        "results", batch.filter(is_result).select(*_RESULT_COLUMNS)
    )
    settled = _join_forecasts_to_results(
        new_forecasts, existing_results.union(new_results)
    ).union(_join_forecasts_to_results(existing_forecasts, new_results))
    _append_files_idempotently(settled, batch_id, output)


def _append_files_idempotently(settled: DataFrame, batch_id: int, output: str) -> None:
    """Commit a batch's files to staging, then move them. A replay moves only the remaining files."""
    spark = settled.sparkSession
    staging_dir = f"{output}/staging"
    staged_version = get_current_version(spark, staging_dir)
    if staged_version is None or staged_version.notes["batch"] < batch_id:
        with publishing(spark, staging_dir, batch=batch_id) as batch_dir:
            settled.write.parquet(f"{batch_dir}/rows")
    batch_dir = f"{get_current_version(spark, staging_dir).path}/rows"
    for name in list(entry_names(spark, batch_dir)):
        if name.endswith(".parquet"):
            move(spark, f"{batch_dir}/{name}", f"{output}/settled/{name}")
