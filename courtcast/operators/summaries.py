"""Summary statistics over box scores, each computed as a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import finite_or_null
from courtcast.operators.games import (
    filter_valid_dates,
    team_margin,
    filter_by_side,
    win_indicator,
)
from courtcast.schemas import STATS

# Venue codes used in `home_away_ns`.
VENUES = {"home": 1, "away": -1, "neutral": 0}

SHORT_REST_DAYS = 3
LONG_REST_DAYS = 7
FAR_TRAVEL_MILES = 500

BENCHMARK_COLUMNS = (*STATS, "team_score", "rest_days", "travel_dist", "attendance")
BENCHMARK_PERCENTILES = (1, 25, 50, 75, 99)


def home_court_advantage(box_scores: DataFrame) -> DataFrame:
    """Compute each team's home, away and neutral-court records, and its `home_edge` in points."""
    agg_exprs = []
    for venue, code in VENUES.items():
        is_venue = F.col("home_away_ns") == code
        agg_exprs += [
            F.count_if(is_venue).alias(f"{venue}_games"),
            F.avg(F.when(is_venue, win_indicator())).alias(f"{venue}_win_pct"),
            F.avg(F.when(is_venue, team_margin())).alias(f"{venue}_margin"),
        ]
    return (
        box_scores.filter(F.col("team").isNotNull() & team_margin().isNotNull())
        .filter(F.col("home_away_ns").isin(*VENUES.values()))
        .groupBy("team")
        .agg(*agg_exprs)
        .withColumn("home_edge", (F.col("home_margin") - F.col("away_margin")) / 2)
    )


def rest_travel_effects(box_scores: DataFrame) -> DataFrame:
    """Compute win rate and margin by side, rest band and travel band, labelling subtotals 'all'."""
    rest = finite_or_null("rest_days")
    travel = finite_or_null("travel_dist")
    dimensions = {
        "side": F.col("home_away"),
        "rest_band": F.when(rest.isNull(), "unknown")
        .when(rest < SHORT_REST_DAYS, "short")
        .when(rest < LONG_REST_DAYS, "normal")
        .otherwise("long"),
        "travel_band": F.when(travel.isNull(), "unknown")
        .when(travel <= 0, "none")
        .when(travel < FAR_TRAVEL_MILES, "near")
        .otherwise("far"),
    }
    # Pre-aggregate because the cube expands each input row into eight.
    pre_aggregated = (
        filter_by_side(box_scores)
        .filter(team_margin().isNotNull())
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            F.count("*").alias("rows"),
            F.sum(win_indicator()).alias("wins"),
            F.sum(team_margin()).alias("margin_sum"),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.sum("rows").alias("games"),
            (F.sum("wins") / F.sum("rows")).alias("win_pct"),
            (F.sum("margin_sum") / F.sum("rows")).alias("mean_margin"),
        )
        .fillna("all", list(dimensions))
    )


def season_quantiles(
    box_scores: DataFrame,
    columns: Sequence[str] = BENCHMARK_COLUMNS,
    percentiles: Sequence[int] = BENCHMARK_PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate per-season percentiles of each column's finite values (rank error 1/`accuracy`)."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(name).alias("statistic"),
            F.count(finite_or_null(name)).alias("known"),
            F.percentile_approx(finite_or_null(name), fractions, accuracy).alias(
                "quantiles"
            ),
        )
        for name in columns
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        filter_valid_dates(box_scores)
        .groupBy("season")
        .agg(F.array(*sketches).alias("sketches"))
        .select("season", F.inline("sketches"))
        .select("*", F.explode(by_percentile).alias("pct", "stat_value"))
        .select("season", "statistic", "pct", "known", "stat_value")
    )
