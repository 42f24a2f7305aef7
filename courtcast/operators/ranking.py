"""Regional rankings by expected wins in a round robin of each roster's teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numbers import divide_or_zero
from courtcast.operators.features import CONTEXT_FEATURES
from courtcast.operators.games import explode_sides
from courtcast.operators.joins import skew_join, tiled_self_join
from courtcast.operators.ordering import SlicedWindow
from courtcast.operators.profiles import PROFILE_COLUMNS
from courtcast.operators.scoring import Scorer, formula_scorer
from courtcast.operators.stand_ins import formula_expected_wins
from courtcast.schemas import PROB, SIDES
from courtcast.sources.scratch import materialize

# Regions of a published leaderboard, in display order.
LEADERBOARD_REGIONS = ("West", "East", "North", "South")

# Win percentages that match to this many decimals differ only by floating-point error.
TIE_DECIMALS = 9


def deduplicate_roster_teams(rosters: DataFrame) -> DataFrame:
    """Deduplicate teams per roster, keeping the first occurrence's `roster_pos` and `region`."""
    return (
        rosters.filter(F.col("team").isNotNull())
        .groupBy("roster_id", "team")
        .agg(
            F.min_by("region", "roster_pos").alias("region"),
            F.min("roster_pos").alias("roster_pos"),
        )
    )


def get_eligible_teams(rosters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each roster's distinct teams that have a region and a profile, with that profile."""
    teams = deduplicate_roster_teams(rosters).filter(F.col("region").isNotNull())
    return materialize(
        skew_join(
            teams, profiles.selectExpr("team", *PROFILE_COLUMNS), ["team"], "inner"
        )
    )


def get_excluded_roster_rows(
    rosters: DataFrame, eligible_teams: DataFrame
) -> DataFrame:
    """Return the roster rows whose team is not in `eligible_teams`, with the exclusion `reason`."""
    join_keys = ["roster_id", "team"]
    excluded = skew_join(rosters, eligible_teams.select(*join_keys), join_keys, "anti")
    first_regions = deduplicate_roster_teams(excluded).select(
        *join_keys, F.col("region").alias("first_region")
    )
    reason = (
        F.when(F.col("team").isNull(), "missing_team")
        .when(F.col("first_region").isNull(), "missing_region")
        .otherwise("unknown_team")
    )
    return (
        skew_join(excluded, first_regions, join_keys, "left")
        .withColumn("reason", reason)
        .drop("first_region")
    )


def round_robin(teams: DataFrame, both_venues: bool = False) -> DataFrame:
    """Generate each roster's fixtures, with the columns of `teams` prefixed by side.

    Each pair plays once, with the team listed first at home, or home and away with `both_venues`.
    """
    home_pos = F.col("home_roster_pos")
    away_pos = F.col("away_roster_pos")
    pairs = tiled_self_join(teams, ["roster_id"], "team", SIDES)
    return pairs.filter(home_pos != away_pos if both_venues else home_pos < away_pos)


def score_fixtures(
    eligible_teams: DataFrame, scorer: Scorer, both_venues: bool = False
) -> DataFrame:
    """Return `round_robin` fixtures with home-win probabilities, assuming zero rest and travel."""
    zero_context = dict.fromkeys(CONTEXT_FEATURES, F.lit(0.0))
    return scorer(round_robin(eligible_teams, both_venues).withColumns(zero_context))


def expected_wins(
    eligible_teams: DataFrame, scorer: Scorer, both_venues: bool = False
) -> DataFrame:
    """Aggregate each team's `games` and `expected_wins` over all its fixtures, tile by tile.

    The home team is credited with its win probability and the away team with the complement; no
    random sampling is involved.
    """
    scored = score_fixtures(eligible_teams, scorer, both_venues)
    win_prob = F.when(F.col("side") == "home", F.col(PROB)).otherwise(1.0 - F.col(PROB))
    return (
        explode_sides(scored.select("roster_id", "home_team", "away_team", PROB))
        .groupBy("roster_id", "team")
        .agg(F.count("*").alias("games"), F.sum(win_prob).alias("expected_wins"))
    )


def compute_standings(eligible_teams: DataFrame, win_totals: DataFrame) -> DataFrame:
    """Return each team's `expected_wins` and `win_percentage`, or zeros if it has no fixtures."""
    return (
        eligible_teams.select("roster_id", "team", "region", "roster_pos")
        .join(win_totals, ["roster_id", "team"], "left")
        .fillna(0, ["games", "expected_wins"])
        .withColumn("win_percentage", divide_or_zero("expected_wins", "games"))
    )


def rank_regions(standings: DataFrame, order_free: bool = False) -> DataFrame:
    """Add a 1-based `region_rank` by descending `win_percentage`, breaking ties by roster order.

    With `order_free`, ignore floating-point error and break ties by team name instead.
    """
    if order_free:
        order_by = [F.round("win_percentage", TIE_DECIMALS).desc(), "team"]
    else:
        order_by = [F.desc("win_percentage"), "roster_pos"]
    return SlicedWindow(["roster_id", "region"], order_by).number(
        standings, "region_rank"
    )


def rank_eligible_teams(
    eligible_teams: DataFrame,
    scorer: Scorer,
    both_venues: bool = False,
    interpolate: bool = False,
) -> DataFrame:
    """Rank eligible teams within their regions, after a round robin across the whole roster.

    A single round robin favours teams listed early, which play at home more often. With
    `both_venues`, roster order has no effect. With `interpolate` (baseline formula only), this runs
    in linear time and gives the same sums to about 12 digits, but may order tied teams differently.
    """
    if not interpolate:
        win_totals = expected_wins(eligible_teams, scorer, both_venues)
    elif scorer is formula_scorer:
        win_totals = formula_expected_wins(eligible_teams, both_venues)
    else:
        raise ValueError("Only the baseline formula can be interpolated")
    standings = compute_standings(eligible_teams, win_totals)
    return rank_regions(standings, order_free=both_venues).drop("roster_pos")


def build_leaderboard(
    rosters: DataFrame,
    rankings: DataFrame,
    regions: Sequence[str] = LEADERBOARD_REGIONS,
) -> DataFrame:
    """Build each roster's numbered lines in `regions` order; empty regions get one placeholder."""
    join_keys = ["roster_id", "region"]
    section_window = Window.partitionBy("roster_id").orderBy("place")
    line_offset = F.sum(F.coalesce("count", F.lit(1))).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sections = (
        rosters.select("roster_id")
        .distinct()
        .select(
            "roster_id", F.posexplode(F.lit(list(regions))).alias("place", "region")
        )
        .join(rankings.groupBy(*join_keys).count(), join_keys, "left")
        .withColumn("lines_above", F.zeroifnull(line_offset))
    )
    empty_sections = sections.filter(F.col("count").isNull())
    lines = skew_join(rankings, sections, join_keys, "inner").unionByName(
        empty_sections, allowMissingColumns=True
    )
    win_pct_text = F.format_string("%.3f", "win_percentage")
    return lines.select(
        "roster_id",
        (F.col("lines_above") + F.coalesce("region_rank", F.lit(1))).alias("line_no"),
        F.upper("region").alias("heading"),
        "region_rank",
        "team",
        F.when(F.col("team").isNotNull(), win_pct_text).alias("win_pct_text"),
    )
