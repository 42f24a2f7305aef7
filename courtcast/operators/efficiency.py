"""Tempo-free team ratings, normalized per possession so fast and slow teams are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate fraction of free throw attempts that end a possession.
FREE_THROW_POSSESSION_FACTOR = 0.475

EFFICIENCY_COLUMNS = (
    "fga_2",
    "fgm_2",
    "fga_3",
    "fgm_3",
    "fta",
    "oreb",
    "tov",
    "team_score",
    "opponent_team_score",
)


def team_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute each team's pace, ratings per 100 possessions, eFG%, turnover and free throw rates.

    Box scores with a null in any required column are dropped, so every ratio covers the same games.
    """
    total = {name: F.sum(F.col(name).cast("double")) for name in EFFICIENCY_COLUMNS}
    fga = total["fga_2"] + total["fga_3"]
    possessions = (
        fga - total["oreb"] + total["tov"] + FREE_THROW_POSSESSION_FACTOR * total["fta"]
    )
    scored, allowed = (
        100 * total[name] for name in ("team_score", "opponent_team_score")
    )
    ratios = {
        "pace": (possessions, F.count("*")),
        "offensive_rating": (scored, possessions),
        "defensive_rating": (allowed, possessions),
        "net_rating": (scored - allowed, possessions),
        "effective_fg_pct": (total["fgm_2"] + 1.5 * total["fgm_3"], fga),
        "turnover_rate": (total["tov"], possessions),
        "free_throw_rate": (total["fta"], fga),
    }
    return (
        box_scores.dropna(subset=["team", *EFFICIENCY_COLUMNS])
        .groupBy("team")
        .agg(
            F.count("*").alias("games"),
            *(F.try_divide(*operands).alias(name) for name, operands in ratios.items()),
        )
    )
