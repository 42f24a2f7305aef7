"""Join the home and away rows of games, handling skew on `game_id`.

Join output grows quadratically with a game's row count, which adaptive query execution cannot
detect from input sizes. Skewed games are therefore found by sampling and tiled across many tasks.
Which games are flagged affects only how the work is distributed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.joins import TILE_KEYS, prefix_columns, skew_join, assign_tiles
from courtcast.schemas import SEED, SIDES
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

_TILE_ROWS = 512
# Together these detect games with roughly `_TILE_ROWS` rows or more.
_SAMPLE_FRACTION = 0.01
_SKEW_SAMPLE_THRESHOLD = 5
# Beyond this count, skewed games are numerous enough to balance across tasks without tiling.
_MAX_TILED_GAMES = 1000


def find_skewed_game_ids(df: DataFrame) -> list[str]:
    """Return the IDs of games estimated to have hundreds of rows or more, largest first."""
    sampled = df.select("game_id").dropna().sample(_SAMPLE_FRACTION, SEED)
    skewed_games = (
        sampled.groupBy("game_id")
        .count()
        .filter(F.col("count") >= _SKEW_SAMPLE_THRESHOLD)
    )
    return [
        row.game_id
        for row in skewed_games.orderBy(F.desc("count")).take(_MAX_TILED_GAMES)
    ]


def join_home_away(
    df: DataFrame, keys: Sequence[str], skewed_ids: Sequence[str], counted: bool = False
) -> DataFrame:
    """Join home rows to away rows on `keys`, prefixing the other columns by side.

    With `counted`, each row represents `copies` identical pairs, so duplicates need not fan out.
    """
    is_skewed = F.col("game_id").isin(skewed_ids) if skewed_ids else F.lit(False)
    pairs = skew_join(*_split_by_side(df.filter(~is_skewed), keys), keys, "inner")
    if counted:
        pairs = pairs.withColumn("copies", F.lit(1).cast("long"))
    if not skewed_ids:
        return pairs

    skewed = df.filter(is_skewed).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    skewed = materialize(skewed if counted else _explode_copies(skewed))
    home, away = (
        side.withColumn("_member", F.xxhash64(*side.columns))
        for side in _split_by_side(skewed, keys)
    )
    home, away = assign_tiles(home, away, keys, "_member", _TILE_ROWS)
    tiled = home.join(away.hint("merge"), [*keys, *TILE_KEYS])
    tiled = tiled.withColumn("copies", F.col("home_copies") * F.col("away_copies"))
    return pairs.unionByName(tiled.select(*pairs.columns))


def _split_by_side(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    return [
        prefix_columns(
            df.filter(F.col("home_away") == side).drop("home_away"), side, keys
        )
        for side in SIDES
    ]


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one row per copy across many tasks, replacing `copies` with a 1-based index."""
    chunk_end = F.explode(F.sequence("copies", F.lit(1), F.lit(-_TILE_ROWS)))
    chunks = df.withColumn("copies", chunk_end)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns
    )
    chunk_start = F.greatest(F.col("copies") - _TILE_ROWS + 1, F.lit(1))
    return repartitioned.withColumn(
        "copies", F.explode(F.sequence(chunk_start, "copies"))
    )
