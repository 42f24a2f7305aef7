"""Build games and head-to-head records from box scores, which have one row per team.

Games are formed by joining every 'home' row to every 'away' row with the same `game_id`. Games
missing a side are therefore dropped, and duplicate rows fan out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import get_game_date, get_season
from courtcast.functions.numbers import difference, indicator
from courtcast.operators.pairing import find_skewed_game_ids, join_home_away
from courtcast.schemas import CONTEXT_COLUMNS, LABEL, MARGIN, SIDES

GAME_COLUMNS = ("game_id", "home_team", "away_team")


def win_indicator() -> Column:
    """Return 1 if the team outscored its opponent, else 0 (including ties and null scores)."""
    return indicator(F.col("team_score") > F.col("opponent_team_score"))


def team_margin() -> Column:
    """Return the team's score minus its opponent's score."""
    return difference("team_score", "opponent_team_score")


def filter_valid_dates(box_scores: DataFrame) -> DataFrame:
    """Parse `game_date`, drop rows with an invalid date, and add `season`."""
    return (
        box_scores.withColumn("game_date", get_game_date(box_scores))
        .filter(F.col("game_date").isNotNull())
        .withColumn("season", get_season(F.col("game_date")))
    )


def filter_by_side(box_scores: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Return the box scores whose `home_away` exactly matches one of `sides`."""
    return box_scores.filter(F.col("home_away").isin(*sides))


def pair_sides(
    box_scores: DataFrame, columns: Sequence[str] = (), counted: bool = False
) -> DataFrame:
    """Join home and away rows into one row per game, prefixing `team` and `columns` by side.

    With `counted`, each row represents `copies` identical games, which avoids fan-out from heavily
    duplicated rows.
    """
    side_rows = filter_by_side(box_scores).select(
        "game_id", "home_away", "team", *columns
    )
    return join_home_away(
        side_rows, ["game_id"], find_skewed_game_ids(box_scores), counted
    )


def pair_distinct_sides(
    box_scores: DataFrame, columns: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Like `pair_sides`, but deduplicate games for aggregation and store their count in `copies`.

    Duplicates are counted before the join, so their cross product is never generated. The columns
    in `within` are additional join keys.
    """
    join_keys = ["game_id", *within]
    row_counts = box_scores.groupBy(*join_keys, "home_away", "team", *columns).count()
    return (
        join_home_away(row_counts, join_keys, find_skewed_game_ids(box_scores))
        .withColumn("copies", F.col("home_count") * F.col("away_count"))
        .drop("home_count", "away_count")
    )


def with_outcome(games: DataFrame) -> DataFrame:
    """Add the home-win label and the point margin. Ties and null scores are labelled 0."""
    home = F.col("home_team_score")
    away = F.col("away_team_score")
    return games.withColumns(
        {LABEL: indicator(home > away), MARGIN: F.try_subtract(home, away)}
    )


def labelled_games(
    box_scores: DataFrame, columns: Sequence[str] = (), counted: bool = False
) -> DataFrame:
    """Return `pair_sides` with each side's rest, travel and `columns`, plus label and margin."""
    context_cols = [name for name in CONTEXT_COLUMNS if name in box_scores.columns]
    games = with_outcome(
        pair_sides(box_scores, ["team_score", *context_cols, *columns], counted)
    )
    return games.drop("home_team_score", "away_team_score")


def games_with_all_columns(box_scores: DataFrame) -> DataFrame:
    """Return games with all columns of both sides, the label, margin and the home row's date."""
    side_cols = [
        name
        for name in box_scores.columns
        if name not in ("game_id", "home_away", "team")
    ]
    games = with_outcome(pair_sides(box_scores, side_cols))
    return games.withColumnRenamed("home_game_date", "game_date").drop("away_game_date")


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side, adding `side`, `team` and `opponent`."""
    side_structs = (
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team").alias("team"),
            F.col(f"{other_side}_team").alias("opponent"),
        )
        for side, other_side in (SIDES, SIDES[::-1])
    )
    return games.select("*", F.inline(F.array(*side_structs)))


def decided_games(box_scores: DataFrame, dated: bool = False) -> DataFrame:
    """Distinct games between two different teams with both scores known, with `copies`.

    With `dated`, `game_date` holds the home row's day, null if it is not valid.
    """
    scored = box_scores.dropna(subset=["team", "team_score"])
    columns = ["team_score"]
    if dated:
        scored = scored.withColumn(
            "day", F.when(F.col("home_away") == "home", get_game_date(scored))
        )
        columns.append("day")
    return (
        pair_distinct_sides(scored, columns)
        .filter(F.col("home_team") != F.col("away_team"))
        .withColumnRenamed("home_day", "game_date")
        .drop("away_day")
    )


def aggregate_head_to_head(
    games: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of `decided_games` into each team's record against each opponent.

    Columns: `team`, `opponent`, `games`, `wins`, `losses`, `ties`, `margin_sum` and any
    `extra_aggs`. Every pair of teams appears in both directions.
    """
    home_margin = difference("home_team_score", "away_team_score")
    margin = F.when(F.col("side") == "home", home_margin).otherwise(-home_margin)
    copies = F.col("copies")
    return (
        explode_sides(games)
        .groupBy(*by, "team", "opponent")
        .agg(
            F.sum(copies).alias("games"),
            F.sum(copies * indicator(margin > 0)).alias("wins"),
            F.sum(copies * indicator(margin < 0)).alias("losses"),
            F.sum(copies * indicator(margin == 0)).alias("ties"),
            F.sum(copies * margin).alias("margin_sum"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
