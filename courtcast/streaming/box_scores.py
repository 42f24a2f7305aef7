"""Streaming jobs for box scores and their corrections.

Late data is always processed, so there are no watermarks and state is retained indefinitely.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtcast.operators.corrections import UPDATE_KEY, deciding_updates, upserted_rows
from courtcast.operators.games import (
    GAME_COLUMNS,
    explode_sides,
    pair_distinct_sides,
    filter_by_side,
    with_outcome,
)
from courtcast.operators.pairing import find_skewed_game_ids, join_home_away
from courtcast.operators.profiles import (
    merge_totals,
    strength_from_opponent_counts,
    team_totals,
    totals_to_averages,
)
from courtcast.schemas import LABEL
from courtcast.sources.scratch import cached, materialize, scratch_scope
from courtcast.sources.tables import VersionedTable
from courtcast.streaming.history import History
from courtcast.streaming.triggers import start

NUM_BUCKETS = 16

_INCREMENTAL_JOIN_KEY = "meets_new_home"


def keep_profiles(
    box_scores: DataFrame,
    output: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Incrementally maintain team profiles in `<output>/profiles` from all box scores received.

    A new result changes the schedule strength of every past opponent, which a streaming aggregation
    cannot express. State is therefore stored in three tables: `totals` (additive sums per team),
    `opponents` (game counts per pair of teams) and `sides` (home and away rows for joining late
    data). Each batch pairs only its own games, and upserts profiles for its teams and their
    opponents. It reads only the state buckets it touches, so set `buckets` higher than the number
    of games per batch, and do not change it for an existing output.
    """
    return _start_foreach_batch(box_scores, _upsert_profiles, output, interval, buckets)


def pair_games(
    box_scores: DataFrame,
    output: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Append each labelled game to the table `<output>/games` once both its rows have arrived.

    Box scores are deduplicated into the `sides` state table, bucketed as in `keep_profiles`. A
    stream-stream join would fix each game's parallelism in advance. Instead, each batch detects
    skewed game IDs and splits their joins into tiles.
    """
    return _start_foreach_batch(box_scores, _append_games, output, interval, buckets)


def get_new_games(sides: DataFrame, batch_id: int) -> DataFrame:
    """Return the labelled games with at least one row from batch `batch_id`."""
    pairs = join_home_away(
        _add_incremental_join_key(sides, batch_id),
        ["game_id", _INCREMENTAL_JOIN_KEY],
        find_skewed_game_ids(sides),
    )
    return with_outcome(pairs).selectExpr(
        *GAME_COLUMNS,
        "home_team_score AS home_score",
        "away_team_score AS away_score",
        LABEL,
    )


def apply_update_feed(
    updates: DataFrame, box_scores: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of updates into `<output>/box_scores`, initialised from `box_scores`.

    Streaming state holds the highest-precedence update per key, including deletes, so stale or
    duplicate updates have no effect. `last_update_id` identifies the update that produced each row.
    """
    table = VersionedTable(box_scores.sparkSession, f"{output}/box_scores")
    initial_snapshot = box_scores.withColumn(
        "last_update_id", F.lit(None).cast("bigint")
    )
    if not table.exists():
        table.replace(initial_snapshot)

    def merge_batch(latest_updates: DataFrame, batch_id: int) -> None:
        with cached(
            latest_updates.withColumnRenamed("update_id", "last_update_id")
        ) as changes:
            keys = changes.select(*UPDATE_KEY)
            table.upsert(upserted_rows(changes, initial_snapshot), keys, batch=batch_id)

    writer = deciding_updates(updates).writeStream.outputMode("update")
    return start(writer.foreachBatch(merge_batch), output, interval)


def _start_foreach_batch(
    box_scores: DataFrame,
    batch_handler: Callable[[DataFrame, int, str, int], None],
    output: str,
    interval: str | None,
    buckets: int,
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            batch_handler(batch, batch_id, output, buckets)

    return start(box_scores.writeStream.foreachBatch(process_batch), output, interval)


def _upsert_profiles(
    batch: DataFrame, batch_id: int, output: str, buckets: int
) -> None:
    spark = batch.sparkSession
    totals_state = History.at(spark, f"{output}/totals", "team", buckets)
    opponents_state = History.at(spark, f"{output}/opponents", "team", buckets)
    sides_state = History.at(spark, f"{output}/sides", "game_id", buckets)

    totals = materialize(team_totals(batch))
    teams = totals.select("team")
    if totals_state.table.exists():
        totals = merge_totals(totals_state.matching(teams), totals)
    totals_state.upsert(totals, teams, batch_id)

    game_counts = materialize(
        _store_sides_and_count_games(batch, batch_id, sides_state)
    )
    team_pairs = game_counts.select("team", "opponent")
    if opponents_state.table.exists():
        game_counts = game_counts.unionByName(opponents_state.matching(team_pairs))
        game_counts = game_counts.groupBy(team_pairs.columns).agg(
            F.sum("games").alias("games")
        )
    opponents_state.upsert(game_counts, team_pairs, batch_id)

    affected_teams = materialize(
        teams.union(opponents_state.matching(teams).select("opponent")).distinct()
    )
    schedules = opponents_state.matching(affected_teams)
    averages = totals_to_averages(
        totals_state.matching(affected_teams.union(schedules.select("opponent")))
    )
    strengths = strength_from_opponent_counts(schedules, averages)
    updated_profiles = averages.join(affected_teams, "team", "semi").join(
        strengths, "team", "left"
    )
    VersionedTable(spark, f"{output}/profiles").upsert(
        updated_profiles, affected_teams, batch=batch_id
    )


def _store_sides_and_count_games(
    batch: DataFrame, batch_id: int, sides_state: History
) -> DataFrame:
    """Store the batch's home and away rows, and count the new `games` per team and opponent."""
    new_sides = filter_by_side(batch).select(
        "game_id", "home_away", "team", F.lit(batch_id).alias("batch")
    )
    sides_state.append(new_sides.dropna(), batch_id)
    sides = materialize(sides_state.matching(new_sides.select("game_id")))
    games = pair_distinct_sides(
        _add_incremental_join_key(sides, batch_id), within=[_INCREMENTAL_JOIN_KEY]
    )
    return (
        explode_sides(games)
        .groupBy("team", "opponent")
        .agg(F.sum("copies").alias("games"))
    )


def _append_games(batch: DataFrame, batch_id: int, output: str, buckets: int) -> None:
    spark = batch.sparkSession
    columns = ["game_id", "home_away", "team", "team_score"]
    sides_state = History.at(spark, f"{output}/sides", "game_id", buckets)
    batch_sides = (
        filter_by_side(batch).select(columns).dropna(subset="game_id").distinct()
    )
    sides = materialize(batch_sides.withColumn("batch", F.lit(batch_id)))
    if sides_state.table.exists():
        sides = sides.unionByName(sides_state.matching(sides.select("game_id")))
        # Deduplicate, keeping each row's earliest batch ID so that replays give the same result.
        sides = materialize(sides.groupBy(columns).agg(F.min("batch").alias("batch")))
    sides_state.append(sides.filter(F.col("batch") == batch_id), batch_id)
    VersionedTable(spark, f"{output}/games").append(
        get_new_games(sides, batch_id), batch=batch_id
    )


def _add_incremental_join_key(sides: DataFrame, batch_id: int) -> DataFrame:
    """Add a key that joins new home rows to all away rows, and older home rows to new away rows."""
    is_new = F.col("batch") == batch_id
    key_values = F.when(F.col("home_away") == "home", F.array(is_new)).when(
        is_new, F.lit([True, False])
    )
    return sides.withColumn(
        _INCREMENTAL_JOIN_KEY, F.explode(key_values.otherwise(F.lit([True])))
    ).drop("batch")
