"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to the `root` node that identifies its component.

    Uses randomised contraction: every node merges into the neighbour with the lowest hash, and the
    edges between the merged groups form the next, smaller graph. The number of iterations is
    logarithmic in the number of nodes, regardless of the graph's diameter.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while not (mappings and edges.isEmpty()):
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        edges = materialize(
            _deduplicate_edges(
                replace_with_roots(
                    replace_with_roots(edges, "a", mapping), "b", mapping
                )
            )
        )
        mappings.append(mapping)

    # Resolve backwards from the last (smallest) mapping, so the full node set is joined only once.
    *earlier_mappings, roots = mappings
    for mapping in reversed(earlier_mappings):
        roots = replace_with_roots(mapping, "root", roots)
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS merged")
    joined = skew_join(df, root_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `root` with the lowest hash among itself and its neighbours."""
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower").getField("name").alias("root"))
    )
