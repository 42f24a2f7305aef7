"""Team profiles: box-score averages, win rate and strength of schedule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.operators.games import (
    explode_sides,
    pair_sides,
    filter_by_side,
    win_indicator,
)
from courtcast.operators.joins import skew_join, union_all
from courtcast.operators.pairing import find_skewed_game_ids, join_home_away
from courtcast.schemas import AVERAGE_COLUMNS, STATS, STRENGTH_COLUMNS
from courtcast.sources.scratch import materialize

PROFILE_COLUMNS = (*AVERAGE_COLUMNS, *STRENGTH_COLUMNS)
TOTAL_COLUMNS = (
    "games",
    "wins",
    *(f"{part}_{stat}" for stat in STATS for part in ("sum", "known")),
)

# Once changed teams account for this fraction of the rows, their opponents' games cover most of the
# table, and an incremental update costs more than a full recompute.
_MAX_INCREMENTAL_FRACTION = 0.01


def team_totals(box_scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the sums and counts for each team's averages, additive across disjoint inputs."""
    agg_exprs = (
        F.expr(sql_expr)
        for stat in STATS
        for sql_expr in (
            f"sum(double({stat})) AS sum_{stat}",
            f"count({stat}) AS known_{stat}",
        )
    )
    return (
        box_scores.filter(F.col("team").isNotNull())
        .groupBy("team", *group_cols)
        .agg(
            F.count("*").alias("games"),
            F.sum(win_indicator()).alias("wins"),
            *agg_exprs,
        )
    )


def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `team_totals` results by summing per team."""
    return (
        left.unionByName(right)
        .groupBy("team")
        .agg(*(F.sum(c).alias(c) for c in TOTAL_COLUMNS))
    )


def totals_to_averages(totals: DataFrame) -> DataFrame:
    """Convert totals to `games`, the 13 averages and `team_win_pct`, keeping other columns."""
    return totals.selectExpr(
        *(name for name in totals.columns if name not in TOTAL_COLUMNS),
        "games",
        *(f"try_divide(sum_{stat}, known_{stat}) AS avg_{stat}" for stat in STATS),
        "try_divide(wins, games) AS team_win_pct",
    )


def team_averages(box_scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each team's row count, mean statistics and win rate, including unpaired rows."""
    return totals_to_averages(team_totals(box_scores, group_cols))


def strength_of_schedule(
    box_scores: DataFrame, win_rates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `team_sos`, the mean opponent `team_win_pct` across each team's games.

    Rematches count separately, and an opponent's rate includes its games against the team. Rates
    are pre-aggregated per game and side, then joined to the opposing side's rows. This avoids a
    many-to-many join, so the cost stays linear however many rows share a `game_id`.
    """
    join_keys = [*group_cols, "game_id", "home_away"]
    team_games = filter_by_side(box_scores).select(*join_keys, "team").dropna()
    rates = win_rates.select("team", *group_cols, _decimal_win_rate())
    opponent_totals = (
        skew_join(team_games, rates, ["team", *group_cols], "inner")
        .withColumn(
            "home_away", F.when(F.col("home_away") == "home", "away").otherwise("home")
        )
        .groupBy(*join_keys)
        .agg(F.sum("rate").alias("rate"), F.count("*").alias("games"))
    )
    return _mean_opponent_win_rate(
        skew_join(team_games, opponent_totals, join_keys, "inner"), group_cols
    )


def strength_from_opponent_counts(
    opponent_counts: DataFrame, win_rates: DataFrame
) -> DataFrame:
    """Compute `strength_of_schedule` from `games` counts per `team` and `opponent`."""
    rates = win_rates.select(F.col("team").alias("opponent"), _decimal_win_rate())
    opponent_rates = skew_join(opponent_counts, rates, ["opponent"], "inner")
    return _mean_opponent_win_rate(
        opponent_rates.withColumn("rate", F.expr("rate * CAST(games AS decimal(18))")),
        (),
    )


def _decimal_win_rate() -> Column:
    """Cast the win rate to decimal so sums are order-independent and profiles are deterministic."""
    return F.col("team_win_pct").cast("decimal(19, 18)").alias("rate")


def _mean_opponent_win_rate(
    opponent_rates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    mean = F.sum("rate").cast("double") / F.sum("games")
    return opponent_rates.groupBy("team", *group_cols).agg(mean.alias("team_sos"))


def with_schedule_strength(
    averages: DataFrame, box_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `team_sos` to `team_averages`; it is null for a team without a paired game."""
    return averages.join(
        strength_of_schedule(box_scores, averages, group_cols),
        ["team", *group_cols],
        "left",
    )


def team_profiles(box_scores: DataFrame) -> DataFrame:
    """Return one row per team with the 13 averages, `team_win_pct` and `team_sos`."""
    averages = materialize(team_averages(box_scores))
    if find_skewed_game_ids(box_scores):
        return with_schedule_strength(averages, box_scores).drop("games")
    return averages.join(
        _schedule_strength_from_pairs(box_scores, averages), "team", "left"
    ).drop("games")


def _schedule_strength_from_pairs(
    box_scores: DataFrame, win_rates: DataFrame
) -> DataFrame:
    """Compute `strength_of_schedule`, shuffling half as many rows. Assumes no `game_id` skew."""
    team_games = (
        filter_by_side(box_scores).select("game_id", "home_away", "team").dropna()
    )
    pairs = explode_sides(join_home_away(team_games, ["game_id"], ())).select(
        "team", "opponent"
    )
    rates = win_rates.select(F.col("team").alias("opponent"), _decimal_win_rate())
    opponent_rates = skew_join(pairs, rates, ["opponent"], "inner")
    return _mean_opponent_win_rate(opponent_rates.withColumn("games", F.lit(1)), ())


def get_changed_profiles(
    stored: DataFrame, averages: DataFrame, box_scores: DataFrame, changes: DataFrame
) -> DataFrame:
    """Recompute profiles after `changes` and return those that differ from `stored`.

    `changes` has the `game_id` and `team` of inserted, updated or deleted rows; `averages` and
    `box_scores` must already reflect them.
    """
    changed_row_count, total_row_count = (
        df.agg(F.zeroifnull(F.sum("games"))).first()[0]
        for df in (
            averages.join(changes.select("team").distinct(), "team", "semi"),
            averages,
        )
    )
    if changed_row_count < _MAX_INCREMENTAL_FRACTION * total_row_count:
        recomputed = _recompute_affected_profiles(changes, averages, box_scores)
    else:
        recomputed = with_schedule_strength(averages, box_scores)
    return recomputed.subtract(stored.select(recomputed.columns))


def _recompute_affected_profiles(
    changes: DataFrame, averages: DataFrame, box_scores: DataFrame
) -> DataFrame:
    """Recompute profiles for changed teams and teams whose schedule strength depends on them."""
    team_games = filter_by_side(box_scores).select("game_id", "home_away", "team")

    def get_game_rows(teams: DataFrame, *extra_game_ids: DataFrame) -> DataFrame:
        game_ids = skew_join(team_games, teams, ["team"], "semi").select("game_id")
        return skew_join(
            team_games,
            union_all([game_ids, *extra_game_ids]).distinct(),
            ["game_id"],
            "semi",
        )

    changed_teams = changes.select("team").distinct()
    opponents = get_game_rows(changed_teams, changes.select("game_id")).select("team")
    affected_teams = materialize(changed_teams.union(opponents).distinct())
    strengths = strength_of_schedule(
        materialize(get_game_rows(affected_teams)), averages
    )
    return averages.join(affected_teams, "team", "semi").join(strengths, "team", "left")


def opponent_schedule(box_scores: DataFrame) -> DataFrame:
    """Return two rows per game, with each side's `team`, `opponent` and `opponent_win_pct`."""
    sides = explode_sides(pair_sides(box_scores)).select(
        "game_id", "side", "team", "opponent"
    )
    rates = team_averages(box_scores).selectExpr(
        "team AS opponent", "team_win_pct AS opponent_win_pct"
    )
    return skew_join(sides, rates, ["opponent"], "left")
