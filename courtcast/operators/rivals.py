"""Head-to-head records and indirect comparisons through common opponents and similar teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.games import (
    decided_games,
    explode_sides,
    aggregate_head_to_head,
    pair_distinct_sides,
)
from courtcast.operators.joins import prefix_columns, find_common_neighbours, skew_join
from courtcast.schemas import SIDES
from courtcast.sources.scratch import materialize

_MATCHUP_TEAM_COLUMNS = ("team_home", "team_away")

# 2^13 registers give a standard error of about 1.2%, and small sets are counted exactly.
_SKETCH_PRECISION = 13


def head_to_head_records(box_scores: DataFrame) -> DataFrame:
    """Return one record per pair of opponents, relative to `team_a`, which sorts first by name."""
    records = aggregate_head_to_head(
        decided_games(box_scores, dated=True), last_met=F.max("game_date")
    )
    return records.filter("team < opponent").selectExpr(
        "team AS team_a",
        "opponent AS team_b",
        "games",
        "wins AS wins_a",
        "losses AS wins_b",
        "ties",
        "margin_sum / games AS mean_margin",
        "last_met",
    )


def approx_distinct_opponents(box_scores: DataFrame) -> DataFrame:
    """Return each team's exact `games` count and a HyperLogLog estimate of distinct `opponents`."""
    games = pair_distinct_sides(box_scores).filter("home_team <> away_team")
    sketch = F.hll_sketch_agg(F.xxhash64("opponent"), _SKETCH_PRECISION)
    return (
        explode_sides(games)
        .groupBy("team")
        .agg(
            F.sum("copies").alias("games"),
            F.hll_sketch_estimate(sketch).alias("opponents"),
        )
    )


def common_opponents(box_scores: DataFrame, matchups: DataFrame) -> DataFrame:
    """Count each matchup's common opponents and compute each team's mean margin against them.

    Margins are averaged per opponent first, so every common opponent has equal weight.
    """
    margins = materialize(
        aggregate_head_to_head(decided_games(box_scores)).selectExpr(
            "team", "opponent", "margin_sum / games AS margin"
        )
    )
    pairs = (
        matchups.select(*_MATCHUP_TEAM_COLUMNS)
        .toDF("first", "second")
        .filter("first <> second")
    )
    shared_opponents = find_common_neighbours(
        pairs.distinct(),
        margins.toDF("first", "via", "home_margin"),
        margins.toDF("second", "via", "away_margin"),
    )
    pair_stats = (
        shared_opponents.withColumnsRenamed(
            {"first": "team_home", "second": "team_away"}
        )
        .groupBy(*_MATCHUP_TEAM_COLUMNS)
        .agg(
            F.count("*").alias("common_opponents"),
            *(F.avg(f"{side}_margin").alias(f"{side}_margin") for side in SIDES),
        )
    )
    matchup_teams = matchups.select("matchup_pos", *_MATCHUP_TEAM_COLUMNS)
    return skew_join(matchup_teams, pair_stats, _MATCHUP_TEAM_COLUMNS, "left").fillna(
        0, ["common_opponents"]
    )


def peer_results(
    box_scores: DataFrame, matchups: DataFrame, similar_teams: DataFrame
) -> DataFrame:
    """For each matchup, aggregate the results of each team's peers against the other team.

    A team's peers are its distinct `similar_team` values in `similar_teams`.
    """
    peers = materialize(
        similar_teams.selectExpr("team AS first", "similar_team AS via").distinct()
    )
    records = materialize(
        aggregate_head_to_head(decided_games(box_scores)).selectExpr(
            "opponent AS second", "team AS via", "games", "wins", "margin_sum"
        )
    )
    pairs = matchups.select(*_MATCHUP_TEAM_COLUMNS).union(
        matchups.select(*_MATCHUP_TEAM_COLUMNS[::-1])
    )
    results = materialize(
        find_common_neighbours(pairs.toDF("first", "second").distinct(), peers, records)
        .groupBy("first", "second")
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            (F.sum("margin_sum") / F.sum("games")).alias("margin"),
        )
    )
    report = matchups.select("matchup_pos", *_MATCHUP_TEAM_COLUMNS)
    for side, other_side in (SIDES, SIDES[::-1]):
        side_results = prefix_columns(results, f"{side}_peer", keep=["first", "second"])
        side_results = side_results.withColumnsRenamed(
            {"first": f"team_{side}", "second": f"team_{other_side}"}
        )
        report = skew_join(report, side_results, _MATCHUP_TEAM_COLUMNS, "left")
    return report.fillna(
        0, [f"{side}_peer_{name}" for side in SIDES for name in ("games", "wins")]
    )
