"""Jobs that update stored box scores and profiles. Each is safe to rerun after an interruption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import history
from courtcast.operators.corrections import (
    UPDATE_KEY,
    apply_updates,
    deciding_updates,
    unusable_updates,
    upserted_rows,
)
from courtcast.operators.joins import skew_join
from courtcast.operators.profiles import (
    get_changed_profiles,
    team_averages,
    team_profiles,
    with_schedule_strength,
)
from courtcast.sources.inputs import (
    Source,
    compute_fingerprint,
    read_box_scores,
    read_updates,
)
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import VersionedTable, write_table


def merge_updates(
    spark: SparkSession, box_scores: Source, updates: Source, output: str
) -> DataFrame:
    """Merge updates into the table `<output>/box_scores`, and return that table.

    The first run creates it from `box_scores`; later runs write only the changed keys. The table
    `<output>/applied` tracks the latest applied `update_id` per key, so out-of-order updates cannot
    overwrite newer data or restore deleted rows. It is written last, so a rerun completes an
    interrupted merge. Invalid updates accumulate in `<output>/quarantine`.
    """
    updates_df = read_updates(spark, updates)
    target_table, applied_table, quarantine_table = (
        VersionedTable(spark, f"{output}/{name}")
        for name in ("box_scores", "applied", "quarantine")
    )
    invalid_df = unusable_updates(updates_df)
    quarantine_table.upsert(invalid_df, invalid_df.select("update_id"))

    pending_df = _filter_unapplied_updates(deciding_updates(updates_df), applied_table)
    keys_df = pending_df.select(*UPDATE_KEY)

    if not target_table.exists():
        target_table.replace(
            apply_updates(read_box_scores(spark, box_scores), pending_df)
        )
    elif pending_df.isEmpty():
        return target_table.read()
    else:
        target_table.upsert(upserted_rows(pending_df, target_table.read()), keys_df)
    applied_table.upsert(pending_df.select(*UPDATE_KEY, "update_id"), keys_df)
    return target_table.read()


def _filter_unapplied_updates(
    updates_df: DataFrame, applied_table: VersionedTable
) -> DataFrame:
    """Return the updates that are newer than the last update applied to their key."""
    if applied_table.exists():
        applied_df = applied_table.read().withColumnRenamed("update_id", "applied_id")
        is_newer = F.col("applied_id").isNull() | (
            F.col("update_id") > F.col("applied_id")
        )
        updates_df = updates_df.join(applied_df, list(UPDATE_KEY), "left").filter(
            is_newer
        )
    return materialize(updates_df)


def store_profiles(spark: SparkSession, box_scores: Source, output: str) -> DataFrame:
    """Publish the team profiles, which other jobs can then read instead of the box scores."""
    return write_table(team_profiles(read_box_scores(spark, box_scores)), output)


def refresh_profiles(
    spark: SparkSession, box_scores: Source, updates: Source, output: str
) -> DataFrame:
    """Incrementally refresh the profile table at `output` with `updates`, creating it if missing.

    `box_scores` must include the updates from earlier refreshes. Averages are recomputed only for
    updated teams, and only changed profiles are rewritten. Returns all profiles, with their
    pre-update values in `old_win_pct` and `old_sos`. As in `merge_updates`, `<output>/applied`
    prevents an out-of-order update from overwriting a newer one.
    """
    box_scores_df = read_box_scores(spark, box_scores)
    updates_df = read_updates(spark, updates)
    target_table = VersionedTable(spark, output)
    applied_table = VersionedTable(spark, f"{output}/applied")
    if not target_table.exists():
        target_table.replace(
            with_schedule_strength(
                materialize(team_averages(box_scores_df)), box_scores_df
            )
        )

    pending_df = _filter_unapplied_updates(deciding_updates(updates_df), applied_table)
    feed_id = compute_fingerprint(updates_df.select("update_id").distinct())
    if target_table.note("feed") != feed_id:
        merged_df = apply_updates(box_scores_df, pending_df)
        updated_teams_df = pending_df.select("team").distinct()
        recomputed_df = team_averages(
            skew_join(merged_df, updated_teams_df, ["team"], "semi")
        )
        existing_df = target_table.read()
        unchanged_df = existing_df.drop("team_sos").join(
            updated_teams_df, "team", "anti"
        )
        averages_df = materialize(unchanged_df.unionByName(recomputed_df))
        changed_df = materialize(
            get_changed_profiles(existing_df, averages_df, merged_df, pending_df)
        )
        deleted_teams_df = updated_teams_df.join(averages_df, "team", "anti")
        target_table.upsert(
            changed_df, deleted_teams_df.union(changed_df.select("team")), feed=feed_id
        )
    if not pending_df.isEmpty():
        applied_table.upsert(
            pending_df.select(*UPDATE_KEY, "update_id"), pending_df.select(*UPDATE_KEY)
        )

    previous_df = target_table.read(writes_ago=1).selectExpr(
        "team", "team_win_pct AS old_win_pct", "team_sos AS old_sos"
    )
    return target_table.read().drop("games").join(previous_df, "team", "left")


def store_season_profiles(
    spark: SparkSession,
    box_scores: Source,
    output: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Build profiles for the given seasons (all by default) in a table partitioned by season.

    Other partitions are left unchanged. Returns the full table; `win_pct_change` is computed on
    read, so it stays correct when the previous season is rebuilt.
    """
    target_table = VersionedTable(spark, output, partition_by=["season"])
    dated_df = history.filter_dated_team_rows(read_box_scores(spark, box_scores))
    if seasons is None:
        target_table.replace(history.season_profiles(dated_df))
    else:
        profiles_df = history.season_profiles(
            dated_df.filter(F.col("season").isin(*seasons))
        )
        keys_df = spark.createDataFrame([(season,) for season in seasons], "season int")
        target_table.upsert(profiles_df, keys_df)
    return history.with_win_pct_change(target_table.read())
