"""Exact advancement probabilities for regional single-elimination brackets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators.scoring import baseline_probability
from courtcast.schemas import STRENGTH_COLUMNS

MAX_STAGES = 4

_BRACKET_KEYS = ("roster_id", "region")


def bracket_odds(
    rankings: DataFrame, profiles: DataFrame, max_stages: int = MAX_STAGES
) -> DataFrame:
    """Return each seeded team's probability of winning every regional stage through `round_no`.

    Each region seeds its top k teams, where k is the largest power of two it can fill, capped at
    `2 ** max_stages`. With k slots, slot s plays slot k + 1 - s and the winner takes the lower slot
    number. The better-ranked team plays at home, with the baseline win probability computed from
    `profiles`. Every window partition is bounded by the bracket size.
    """
    seeds = rankings.filter(F.col("region_rank") <= 2**max_stages)
    num_teams = F.count("*").over(Window.partitionBy(*_BRACKET_KEYS))
    teams = (
        seeds.select(*_BRACKET_KEYS, "team", "region_rank")
        .join(
            profiles.select("roster_id", "team", *STRENGTH_COLUMNS),
            ["roster_id", "team"],
        )
        .withColumn("stages", F.length(F.bin(num_teams)) - 1)
        .withColumn("slots", F.expr("shiftleft(1, stages)"))
        .filter(F.col("region_rank") <= F.col("slots"))
        .withColumns({"slot": F.col("region_rank"), "through_0": F.lit(1.0)})
    )
    for stage in range(1, max_stages + 1):
        teams = _advance_stage(teams, f"through_{stage - 1}", f"through_{stage}")

    advance_probs = F.array(*(f"through_{stage}" for stage in range(max_stages + 1)))
    return (
        teams.select("*", F.posexplode(advance_probs).alias("round_no", "advance_prob"))
        .filter(F.col("round_no").between(1, F.col("stages")))
        .select(
            "roster_id", "team", "round_no", "region", "region_rank", "advance_prob"
        )
    )


def _advance_stage(teams: DataFrame, reach_col: str, advance_col: str) -> DataFrame:
    """Add each team's probability of advancing past this stage as `advance_col`.

    Each possible opponent is weighted by its probability of reaching the opposing slot.
    """
    current_slot = F.col("slot")
    next_slot = F.least(current_slot, F.col("slots") + 1 - current_slot)
    contender = F.struct(
        "slot", "region_rank", *STRENGTH_COLUMNS, F.col(reach_col).alias("reached")
    )
    contenders = F.collect_list(contender).over(
        Window.partitionBy(*_BRACKET_KEYS, next_slot)
    )

    def add_win_prob(acc: Column, opponent: Column) -> Column:
        team_home_prob = baseline_probability(
            **{name: F.col(name) - opponent[name] for name in STRENGTH_COLUMNS}
        )
        opponent_home_prob = baseline_probability(
            **{name: opponent[name] - F.col(name) for name in STRENGTH_COLUMNS}
        )
        win_prob = F.when(
            F.col("region_rank") < opponent.region_rank, team_home_prob
        ).otherwise(1.0 - opponent_home_prob)
        return acc + F.when(
            opponent.slot != current_slot, opponent.reached * win_prob
        ).otherwise(0.0)

    advance_prob = F.col(reach_col) * F.aggregate(
        "contenders", F.lit(0.0), add_win_prob
    )
    return (
        teams.withColumn("contenders", contenders)
        .withColumn(advance_col, advance_prob)
        .withColumn("slot", next_slot)
        .withColumn("slots", F.shiftright("slots", 1))
        .drop("contenders")
    )
