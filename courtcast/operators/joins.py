"""Join utilities that keep tasks balanced when join keys are skewed."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import get_shuffle_partitions

TILE_KEYS = ("_left_block", "_right_block")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in `keep` to `<prefix>_<name>`."""
    return df.toDF(
        *(name if name in keep else f"{prefix}_{name}" for name in df.columns)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark broadcasts a side if it is small enough. Otherwise it splits skewed partitions, but only
    if both sides come directly from a shuffle and no later step reuses the join's partitioning; an
    aggregation on the same key, before or after the join, prevents this. Using a hash of the keys
    as the first join key gives the join its own partitioning, and sorts faster than strings.
    Unlike salting, this splitting also distributes identical rows and is safe under task retries.
    """
    left_types = dict(left.dtypes)
    aliases = {key: f"_other_{key}" for key in keys}
    # Cast to the left key types because equal numbers of different types hash differently.
    cast_keys = (
        f"try_cast({alias} AS {left_types[key]})" for key, alias in aliases.items()
    )
    hash_match = f"hash({', '.join(keys)}) = hash({', '.join(cast_keys)})"
    condition = " AND ".join(
        [hash_match, *(f"{key} = {alias}" for key, alias in aliases.items())]
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    right_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in right.columns if name not in keys]
    )
    return joined.selectExpr(*(f"`{name}`" for name in (*left.columns, *right_cols)))


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Partition each group's cross product of left and right rows into tiles of bounded size.

    Each side of a group is hashed by `hash_col` into blocks of about `block_size` rows, and each
    row is replicated once per block of the other side. Every left row then shares exactly one value
    of `TILE_KEYS` with every right row in its group, regardless of group size.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.ceil(F.count("*") / block_size).alias(f"{block_col}s")
        )

    block_counts = count_blocks(left, TILE_KEYS[0]).join(
        count_blocks(right, TILE_KEYS[1]), list(group_cols)
    )
    # Tiles are compute-heavy for their byte size, so set the partition count explicitly.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            skew_join(df, block_counts, group_cols, "inner")
            .withColumn(block_col, F.pmod(F.xxhash64(hash_col), F.col(f"{block_col}s")))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
            )
            .drop(f"{block_col}s", f"{other_block_col}s")
            .repartition(num_partitions, *group_cols, *TILE_KEYS)
        )

    return replicate_to_tiles(left, *TILE_KEYS), replicate_to_tiles(
        right, *reversed(TILE_KEYS)
    )


def tiled_self_join(
    members: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    prefixes: Sequence[str],
    block_size: int = 128,
) -> DataFrame:
    """Self-join to generate all pairs of rows within each group, for pairwise computations.

    The pairs are generated tile by tile across the cluster. Callers filter and aggregate them in
    the same stage, so they are never shuffled or materialized.
    """
    keys = [*group_cols, *TILE_KEYS]
    sides = assign_tiles(members, members, group_cols, hash_col, block_size)
    left, right = (
        prefix_columns(df, prefix, keys)
        for df, prefix in zip(sides, prefixes, strict=True)
    )
    return left.join(right.hint("merge"), keys).drop(*TILE_KEYS)


def find_common_neighbours(
    pairs: DataFrame, first_edges: DataFrame, second_edges: DataFrame
) -> DataFrame:
    """Find the common neighbours (`via`) of distinct team pairs (`first`, `second`).

    `first_edges` is keyed by (`first`, `via`) and `second_edges` by (`second`, `via`); their other
    columns are passed through. Each pair expands the edges of its lower-degree team and looks them
    up for the other, so a high-degree team's edges are not expanded once per pair.
    """
    edges = {"first": first_edges, "second": second_edges}
    for endpoint, df in edges.items():
        degrees = df.groupBy(endpoint).agg(F.count("*").alias(f"_{endpoint}_links"))
        pairs = skew_join(pairs, degrees, [endpoint], "inner")

    def join_edges(source: str, target: str, pair_subset: DataFrame) -> DataFrame:
        candidates = skew_join(
            pair_subset.select("first", "second"), edges[source], [source], "inner"
        )
        return skew_join(candidates, edges[target], [target, "via"], "inner")

    first_has_fewer = F.col("_first_links") <= F.col("_second_links")
    return join_edges("first", "second", pairs.filter(first_has_fewer)).unionByName(
        join_edges("second", "first", pairs.filter(~first_has_fewer))
    )
