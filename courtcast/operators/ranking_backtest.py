"""Backtest each season's regional rankings against the next season's games and win rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.games import pair_distinct_sides
from courtcast.operators.history import filter_dated_team_rows, season_profiles
from courtcast.operators.joins import find_common_neighbours, skew_join
from courtcast.operators.ordering import SlicedWindow
from courtcast.operators.profiles import PROFILE_COLUMNS
from courtcast.operators.ranking import (
    TIE_DECIMALS,
    deduplicate_roster_teams,
    expected_wins,
    compute_standings,
)
from courtcast.operators.scoring import Scorer, formula_scorer
from courtcast.sources.scratch import materialize

_REGION_KEYS = ["season", "roster_id", "region"]
_COUNT_COLUMNS = ["decided_games", "favourite_wins", "concordant", "discordant", "tied"]


def backtest_rankings(
    box_scores: DataFrame, rosters: DataFrame, scorer: Scorer = formula_scorer
) -> DataFrame:
    """Return one row per test `season`, roster and region with teams ranked in the prior season.

    `entrants` counts the ranked teams, `decided_games` the non-tied games between them, and
    `favourite_wins` those won by the higher-ranked team. A pair is `concordant`, `discordant` or
    `tied` if the higher-ranked team has a higher, lower or equal win rate in the test season.
    `rank_agreement` is Kendall's tau-a over these pairs, or null if there are none.
    """
    dated_rows = filter_dated_team_rows(box_scores)
    profiles = materialize(season_profiles(dated_rows))
    ranks = materialize(_previous_season_ranks(rosters, profiles, scorer))
    kendall_tau = F.expr(
        "try_divide(concordant - discordant, concordant + discordant + tied)"
    )
    return (
        ranks.groupBy(*_REGION_KEYS)
        .agg(F.count("*").alias("entrants"))
        .join(_count_favourite_wins(ranks, dated_rows), _REGION_KEYS, "left")
        .join(_count_pair_concordance(ranks, profiles), _REGION_KEYS, "left")
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("rank_agreement", kendall_tau)
    )


def _previous_season_ranks(
    rosters: DataFrame, profiles: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return each team's prior-season `rank` and region size (`all_rank`) per season with data."""
    seasons = profiles.select("season").distinct()
    prior_profiles = profiles.selectExpr(
        "season + 1 AS season", "team", *PROFILE_COLUMNS
    )
    teams = deduplicate_roster_teams(rosters).filter(F.col("region").isNotNull())
    eligible_teams = skew_join(
        teams, prior_profiles.join(seasons, "season", "semi"), ["team"], "inner"
    )
    # Use (season, roster_id) as a composite roster key so all round robins run as one job.
    season_teams = materialize(
        eligible_teams.withColumn("roster_id", F.struct("season", "roster_id"))
    )
    standings = compute_standings(
        season_teams, expected_wins(season_teams, scorer)
    ).select("roster_id.*", "region", "team", "roster_pos", "win_percentage")
    order_by = [F.round("win_percentage", TIE_DECIMALS).desc(), "roster_pos"]
    return SlicedWindow(_REGION_KEYS, order_by).accumulate(
        materialize(standings), rank=F.lit(1)
    )


def _count_favourite_wins(ranks: DataFrame, dated_rows: DataFrame) -> DataFrame:
    """Count each region's decided games between ranked teams and wins by the higher-ranked team."""
    games = pair_distinct_sides(dated_rows, ["team_score"], within=["season"]).filter(
        "home_team <> away_team AND home_team_score <> away_team_score"
    )
    home_won = F.col("home_team_score") > F.col("away_team_score")
    home, away = (
        F.struct("season", F.col(f"{s}_team").alias("team")) for s in ("home", "away")
    )
    winner = F.when(home_won, home).otherwise(away)
    loser = F.when(home_won, away).otherwise(home)
    wins = materialize(
        games.groupBy(winner.alias("first"), loser.alias("second")).agg(
            F.sum("copies").alias("n")
        )
    )

    def build_region_edges(endpoint: str) -> DataFrame:
        team = F.struct("season", "team").alias(endpoint)
        region = F.struct(*_REGION_KEYS).alias("via")
        return ranks.select(team, region, F.col("rank").alias(f"{endpoint}_rank"))

    same_region_pairs = find_common_neighbours(
        wins, build_region_edges("first"), build_region_edges("second")
    )
    favourite_wins = F.when(F.col("first_rank") < F.col("second_rank"), F.col("n"))
    return (
        skew_join(same_region_pairs, wins, ["first", "second"], "inner")
        .select("via.*", "n", favourite_wins.alias("favoured"))
        .groupBy(*_REGION_KEYS)
        .agg(
            F.sum("n").alias("decided_games"), F.sum("favoured").alias("favourite_wins")
        )
    )


def _count_pair_concordance(ranks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count concordant, discordant and tied pairs per region without a self-join.

    As in merge sort, ranks are split into blocks of 2, 4, 8 and so on. Each pair spans the two
    halves of exactly one block, where it is counted by a running sum ordered by win rate.
    """
    rates = profiles.select("season", "team", "team_win_pct")
    levels = F.explode(F.sequence(F.lit(0), F.length(F.bin("all_rank")) - 1))
    is_lower_ranked = F.bit_get(F.col("rank") - 1, "level") == 1
    block_keys = [*_REGION_KEYS, "level", "block"]
    half_counts = (
        skew_join(ranks, rates, ["season", "team"], "inner")
        .withColumn("level", levels)
        .withColumn("block", F.expr("shiftright(rank - 1, level + 1)"))
        .groupBy(*block_keys, "team_win_pct")
        .agg(
            F.count_if(~is_lower_ranked).alias("better"),
            F.count_if(is_lower_ranked).alias("worse"),
        )
    )
    return (
        SlicedWindow(block_keys, ["team_win_pct"])
        .accumulate(half_counts, passed=F.col("worse"))
        .groupBy(*_REGION_KEYS)
        .agg(
            F.expr("sum(better * (passed - worse)) AS concordant"),
            F.expr("sum(better * (all_passed - passed)) AS discordant"),
            F.expr("sum(better * worse) AS tied"),
        )
    )
