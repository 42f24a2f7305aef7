"""Connected components of the schedule graph. Ratings are comparable only within a component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.games import filter_by_side
from courtcast.operators.graphs import connected_components, replace_with_roots
from courtcast.operators.joins import skew_join
from courtcast.schemas import SIDES
from courtcast.sources.scratch import materialize


def schedule_components(box_scores: DataFrame) -> DataFrame:
    """Return each team's `component` (its alphabetically first team) and `component_size`."""
    teams = (
        box_scores.select("team").dropna().distinct().withColumn("root", F.col("team"))
    )
    team_roots = materialize(
        replace_with_roots(
            teams, "root", connected_components(_build_team_edges(box_scores))
        )
    )
    components = team_roots.groupBy("root").agg(
        F.min("team").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(team_roots, components, ["root"], "inner").drop("root")


def _build_team_edges(box_scores: DataFrame) -> DataFrame:
    """Build edges from every team in a game to one hub team, for games that have both sides.

    This gives the same connectivity as an edge between every pair of teams in the game.
    """
    game_teams = (
        filter_by_side(box_scores).select("game_id", "home_away", "team").dropna()
    )
    side_aggs = (
        F.min(F.when(F.col("home_away") == s, F.col("team"))).alias(s) for s in SIDES
    )
    hubs = (
        game_teams.groupBy("game_id").agg(*side_aggs).dropna().select("game_id", "home")
    )
    return skew_join(game_teams, hubs, ["game_id"], "inner").selectExpr(
        "team AS a", "home AS b"
    )
