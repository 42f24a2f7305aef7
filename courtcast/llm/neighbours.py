"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Input tables have `vec_id` and `embedding` columns. A row is ignored if its id is null or its vector
is null, empty, all zeros, or contains a null or non-finite component. Only vectors of the same
dimensionality are compared, and these are deduplicated by id, keeping the lexicographically
smallest vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from courtcast.llm.pruned_graph import (
    BATCH_SIZE,
    NO_NODE,
    GraphParams,
    Points,
    beam_search,
    build_graph,
)
from courtcast.llm.words import lengths_to_offsets, expand_ranges
from courtcast.operators.joins import skew_join
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

SHARD_SIZE = 16_384
QUERY_BLOCK_SIZE = 65_536
MIN_BEAM_WIDTH = 128
TARGET_RECALL = 0.95

_NUM_PROBE_QUERIES = 64
_BEAM_GROWTH_FACTOR = 1.5
_ROUNDING_TOLERANCE = 1e-9

_NODE_SCHEMA = "node int, ids array<long>, vector array<double>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_size: int = SHARD_SIZE,
    graph_params: GraphParams = GraphParams(),
) -> DataFrame:
    """Build the index as a plain DataFrame with one row per graph node, which can be saved.

    Rows are hash-partitioned into shards by id, so a very common vector does not cause skew. Within
    a shard, identical vectors share a node. Every query searches every shard, so for a large table
    choose shards as large as a task's memory allows, at about 40 bytes per vector component.
    """

    def index_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, vectors = _deduplicate_by_id(table)
        unique_vectors, node_idx = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        ids_by_node = ids[np.argsort(node_idx, kind="stable")]
        columns = {
            "dims": pa.repeat(key[0], len(unique_vectors)),
            "shard": pa.repeat(key[1], len(unique_vectors)),
            "node": np.arange(len(unique_vectors), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(node_idx)), ids_by_node
            ).take(permutation),
            "vector": _as_lists(unique_vectors[permutation]),
            "edges": _as_lists(build_graph(unique_vectors[permutation], graph_params)),
        }
        return pa.table(columns)

    vectors = _filter_valid_embeddings(embeddings)
    shards = _repartition_and_group(
        _assign_partitions(vectors, _parts(vectors, shard_size), "shard"),
        "dims",
        "shard",
    )
    return materialize(
        shards.applyInArrow(index_shard, f"dims int, shard long, {_NODE_SCHEMA}")
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    width: int = MIN_BEAM_WIDTH,
    block_size: int = QUERY_BLOCK_SIZE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query, excluding its own id.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner product in double precision.
    Ties go to the smaller id. Each task searches one shard for one block of queries. It first
    evaluates a sample of them against an exact search, and widens the beam from `width` until they
    reach the target `recall`. A shard that fits in the beam is searched exactly.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (nodes.num_rows and query_block.num_rows):
            return _RESULT_SCHEMA.empty_table()
        batches = _search_shard(
            nodes.sort_by("node"),
            *_deduplicate_by_id(query_block),
            count,
            max(width, count + 1),
            recall,
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    vectors = _filter_valid_embeddings(queries)
    block_counts = _parts(vectors, block_size)
    shard_counts = materialize(
        index.groupBy("dims").agg((F.max("shard") + 1).alias("parts"))
    )
    group_keys = ("dims", "shard", "block")
    index_groups = _repartition_and_group(
        _replicate_to_partitions(index, block_counts, "block"), *group_keys
    )
    query_groups = _repartition_and_group(
        _replicate_to_partitions(
            _assign_partitions(vectors, block_counts, "block"), shard_counts, "shard"
        ),
        *group_keys,
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dims"),
    )


def _parts(vectors: DataFrame, partition_size: int) -> DataFrame:
    """Count the partitions (`parts`) of about `partition_size` rows needed per dimensionality."""
    return materialize(
        vectors.groupBy("dims").agg(
            F.ceil(F.count("*") / partition_size).alias("parts")
        )
    )


def _assign_partitions(
    vectors: DataFrame, partition_counts: DataFrame, partition_col: str
) -> DataFrame:
    """Assign each row a partition id by hashing its `vec_id`."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return (
        skew_join(vectors, partition_counts, ["dims"], "inner")
        .withColumn(partition_col, partition_id)
        .drop("parts")
    )


def _replicate_to_partitions(
    df: DataFrame, partition_counts: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row to every partition on the other side of the cogroup."""
    partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        skew_join(df, partition_counts, ["dims"], "inner")
        .withColumn(partition_col, partition_ids)
        .drop("parts")
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count.

    Graph operations are compute-heavy, so partitions should not be sized by input bytes.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _search_shard(
    nodes: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    width: int,
    recall: float,
) -> Iterator[pa.RecordBatch]:
    vectors = _as_matrix(nodes["vector"])
    edges = _as_matrix(nodes["edges"])
    ids_by_node = nodes["ids"].combine_chunks()
    ids = ids_by_node.flatten().to_numpy()
    offsets = lengths_to_offsets(ids_by_node.value_lengths())
    points = Points.of(vectors)

    def search_batch(batch: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        visited = beam_search(points, edges, Points.of(batch).directions, width)
        inner_products = [
            vectors[node_idx] @ query
            for node_idx, query in zip(visited, batch, strict=True)
        ]
        return visited, np.where(visited == NO_NODE, -np.inf, inner_products)

    probe_queries = queries[:: math.ceil(len(queries) / _NUM_PROBE_QUERIES)]
    exact_thresholds = _top_k_threshold(probe_queries @ vectors.T, count)
    while (
        width < len(vectors)
        and _recall(search_batch(probe_queries, width)[1] >= exact_thresholds, count)
        < recall
    ):
        width = math.ceil(_BEAM_GROWTH_FACTOR * width)
    for start in range(0, len(queries), BATCH_SIZE):
        batch_ids, batch = (
            query_ids[start : start + BATCH_SIZE],
            queries[start : start + BATCH_SIZE],
        )
        visited, approx_scores = search_batch(batch, width)
        query_idx, visited_idx = np.nonzero(
            (approx_scores >= _top_k_threshold(approx_scores, count + 1))
            & (approx_scores > -np.inf)
        )
        # Sum the terms strictly in order so identical vectors get identical scores in every shard.
        candidates = visited[query_idx, visited_idx]
        scores = (vectors[candidates] * batch[query_idx]).cumsum(axis=1)[:, -1]

        # Keep one extra node, and one extra id per node, because self-matches are dropped below.
        top_idx = _top_k_per_group(
            query_idx, scores, ids[offsets[candidates]], count + 1
        )
        id_starts = offsets[candidates[top_idx]]
        hit_idx, id_idx = expand_ranges(
            id_starts,
            np.minimum(offsets[candidates[top_idx] + 1], id_starts + count + 1),
        )
        matches = (
            batch_ids[query_idx[top_idx][hit_idx]],
            ids[id_idx],
            scores[top_idx][hit_idx],
        )
        match_query_ids, neighbour_ids, scores = (
            column[matches[0] != matches[1]] for column in matches
        )
        top_idx = _top_k_per_group(match_query_ids, scores, neighbour_ids, count)
        yield pa.record_batch(
            [match_query_ids[top_idx], neighbour_ids[top_idx], scores[top_idx]],
            schema=_RESULT_SCHEMA,
        )


def _recall(hits: np.ndarray, count: int) -> float:
    """Compute mean recall@`count`. Each row of `hits` marks the true neighbours a query found."""
    return np.minimum(hits.sum(axis=1), count).mean() / count


def _top_k_threshold(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a column vector of thresholds just below each row's `count` highest scores."""
    kth = -min(count, scores.shape[1])
    kth_scores = np.partition(scores, kth, axis=1)[:, [kth]]
    return kth_scores - _ROUNDING_TOLERANCE * np.abs(kth_scores)


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each group's `count` highest scores, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < count
    ]


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    vectors = _as_matrix(table["vector"])
    order = np.lexsort(vectors.T[::-1])
    ids, first_idx = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, vectors[order[first_idx]]


def _as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
