"""Data quality checks for rows that would silently distort profiles, games or predictions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import get_game_date
from courtcast.functions.numbers import finite_or_null, indicator
from courtcast.operators.history import filter_dated_team_rows, team_season_window
from courtcast.operators.joins import skew_join, union_all
from courtcast.schemas import SIDES, STATS

# (made column, attempted column, point value) for each shot type.
_SHOT_TYPES = (("fgm_2", "fga_2", 2), ("fgm_3", "fga_3", 3), ("ftm", "fta", 1))
_DAYS_IN_SEASON = 366


def _any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def with_rule_violations(box_scores: DataFrame) -> DataFrame:
    """Add a `faults` array of the rules each box score violates. Null counts are not violations."""
    points = sum(
        F.col(made).cast("decimal(20, 0)") * value for made, _, value in _SHOT_TYPES
    )
    rules = {
        "missing_key": F.col("game_id").isNull() | F.col("team").isNull(),
        "bad_side": F.col("home_away").isNull() | ~F.col("home_away").isin(*SIDES),
        "bad_date": get_game_date(box_scores).isNull(),
        "negative_count": F.least(*STATS) < 0,
        "made_over_attempts": _any_of(
            F.col(made) > F.col(attempted) for made, attempted, _ in _SHOT_TYPES
        ),
        "wrong_total": F.col("team_score") != points,
    }
    violations = (F.when(condition, name) for name, condition in rules.items())
    return box_scores.withColumn("faults", F.array_compact(F.array(*violations)))


def find_pairing_errors(box_scores: DataFrame) -> DataFrame:
    """Return games that home/away pairing would drop, duplicate or mislabel.

    The `fault` column names the first check that failed.
    """

    def side_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("home_away") == side, F.col(name)))

    home_rows, away_rows = (F.count_if(F.col("home_away") == side) for side in SIDES)
    teams_differ = side_value("home", "team") != side_value("away", "team")
    home_score_matches, away_score_matches = (
        side_value(side, "team_score") == side_value(other, "opponent_team_score")
        for side, other in (SIDES, SIDES[::-1])
    )
    error_type = (
        F.when((home_rows == 0) | (away_rows == 0), "unpaired")
        .when(F.count("*") > 2, "extra_rows")
        .when(~teams_differ.eqNullSafe(True), "bad_teams")
        .when(~(home_score_matches & away_score_matches).eqNullSafe(True), "bad_scores")
    )
    return (
        box_scores.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            home_rows.alias("home_rows"),
            away_rows.alias("away_rows"),
            (F.count("*") - home_rows - away_rows).alias("other_rows"),
            error_type.alias("fault"),
        )
        .filter(F.col("fault").isNotNull())
    )


def audit_rest_days(box_scores: DataFrame) -> DataFrame:
    """Derive rest days per team and game date, and count rows that report a different value."""
    reported = finite_or_null("rest_days")
    # A value that cannot be the gap between two dates in a season is always a mismatch. Mapping
    # all such values to 0 bounds the number of rows in the window below.
    is_valid = reported.between(1, _DAYS_IN_SEASON) & (reported % 1 == 0)
    rest = F.when(is_valid, reported).when(reported.isNotNull(), 0)
    prior_window = team_season_window().rangeBetween(Window.unboundedPreceding, -1)
    is_mismatch = indicator(F.col("rest") != F.col("derived_rest"))
    return (
        filter_dated_team_rows(box_scores)
        .groupBy("team", "season", "game_date", rest.alias("rest"))
        .count()
        .withColumn(
            "derived_rest",
            F.datediff("game_date", F.max("game_date").over(prior_window)),
        )
        .groupBy("team", "season", "game_date", "derived_rest")
        .agg(
            F.sum("count").alias("rows_seen"),
            F.sum(F.col("count") * is_mismatch).alias("rows_wrong"),
        )
        .drop("season")
    )


def find_unknown_teams(
    box_scores: DataFrame, matchups: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return team references in matchups and rosters that are null or have no box scores."""
    sources = (
        ("matchup_home", matchups, "matchup_pos", "team_home"),
        ("matchup_away", matchups, "matchup_pos", "team_away"),
        ("roster", rosters, "roster_pos", "team"),
    )
    team_refs = union_all(
        df.select(F.lit(source), position_col, team_col).toDF(
            "found_in", "row_pos", "team"
        )
        for source, df, position_col, team_col in sources
    )
    return skew_join(team_refs, box_scores.select("team").distinct(), ["team"], "anti")
