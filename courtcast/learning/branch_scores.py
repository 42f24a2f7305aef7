"""Score forests whose branches are stored in a DataFrame by shuffling rows to their branches.

Each row is shuffled once per tree, so its encoding must be compact. Tree traversal only needs each
value's *rank* among the split thresholds. Thresholds are bin edges, so ranks are bit-packed like
bin indices and shuffled in waves (batches of trees).
"""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.records import Record, rebatch, map_to_records, iter_records
from courtcast.learning.branches import pack_bins, unpack_bins, plan_waves
from courtcast.learning.training_data import as_matrix
from courtcast.learning.trees import (
    BINS,
    NODE_DTYPE,
    group_indices,
    find_leaves,
    plan_broadcast_batches,
)
from courtcast.operators.joins import union_all
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize, materialize_with_shuffle_cleanup

# Row indices within a block must fit in a uint16.
_BLOCK_ROWS = 30_000
_ROWS_PER_CHUNK = 50_000
_SPLIT_CONDITION_DTYPE = np.dtype([("feature", "i4"), ("threshold", "f4")])
_BRANCH_KEY = ("tree_no", "node")


def score_with_branches(
    vectors: DataFrame,
    trunks: Sequence[np.ndarray],
    branches: DataFrame,
    combine: Callable[[Iterable[np.ndarray]], pa.Array],
    score_type: str,
) -> DataFrame:
    """Return a `score` per `id` by applying `combine` to the tree predictions for its `vector`."""
    thresholds = _collect_thresholds(trunks, branches)
    num_trees = len(trunks)
    num_rows = vectors.count()
    blocks = materialize(_blocks(vectors, thresholds))
    wave_results = []
    for tree_batch in plan_broadcast_batches([trunk.nbytes for trunk in trunks]):
        for wave in plan_waves([num_rows] * len(tree_batch), len(thresholds)):
            wave_trunks = {
                tree_batch[i]: _rank_encode_tree(trunks[tree_batch[i]], thresholds)
                for i in wave
            }
            wave_branches = branches.filter(
                F.col("tree_no").between(min(wave_trunks), max(wave_trunks))
            )
            wave_results.append(
                materialize_with_shuffle_cleanup(
                    _compute_leaf_values(
                        _route_to_trunk_leaves(blocks, wave_trunks, thresholds),
                        wave_branches,
                        thresholds,
                    )
                )
            )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in itertools.groupby(
            iter_records(batches), operator.itemgetter("block")
        ):
            block = next(records)
            ids, row_indices = np.frombuffer(block["ids"], np.int64), _read_row_indices(
                block
            )
            values = np.zeros((num_trees, int(row_indices.max()) + 1), np.float32)
            for record in records:
                leaf_values = np.frombuffer(record["values"], np.float32)
                values[record["tree_no"], _read_row_indices(record)] = leaf_values
            scores = combine(
                tree_values.take(row_indices).astype(np.float64)
                for tree_values in values
            )
            yield pa.record_batch([ids, scores], ["id", "score"])

    return (
        union_all(wave_results)
        .unionByName(blocks.drop("ranks"), allowMissingColumns=True)
        .repartition(get_shuffle_partitions(vectors.sparkSession), "block")
        .sortWithinPartitions("block", F.col("ids").isNull())
        .mapInArrow(score_partition, f"id long, score {score_type}")
    )


def _collect_thresholds(
    trunks: Sequence[np.ndarray], branches: DataFrame
) -> np.ndarray:
    """Collect the forest's sorted split thresholds for each feature, padded with infinity."""

    def get_split_conditions(trees: Iterable[np.ndarray]) -> set[int]:
        conditions = set()
        for tree in trees:
            splits = tree[tree["threshold"] < np.inf][
                list(_SPLIT_CONDITION_DTYPE.names)
            ].astype(_SPLIT_CONDITION_DTYPE)
            conditions.update(np.unique(splits.view(np.int64)).tolist())
        return conditions

    def emit_split_conditions(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        trees = (
            np.frombuffer(row["nodes"], NODE_DTYPE) for row in iter_records(batches)
        )
        return ({"test": condition} for condition in get_split_conditions(trees))

    branch_conditions = (
        map_to_records(branches.select("nodes"), emit_split_conditions, "test long")
        .distinct()
        .collect()
    )
    conditions = np.array(
        [*get_split_conditions(trunks).union(row.test for row in branch_conditions)],
        np.int64,
    ).view(_SPLIT_CONDITION_DTYPE)
    thresholds = np.full(
        (conditions["feature"].max(initial=0) + 1, BINS - 1), np.inf, np.float32
    )
    for feature, indices in group_indices(conditions["feature"]):
        feature_thresholds = np.unique(conditions["threshold"][indices])
        thresholds[feature, : len(feature_thresholds)] = feature_thresholds
    return thresholds


def _rank_encode_tree(tree: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return an equivalent tree that splits on ranks instead of raw feature values."""
    encoded = tree.copy()
    split_nodes = np.flatnonzero(tree["threshold"] < np.inf)
    is_below = (
        thresholds.take(tree["feature"][split_nodes], axis=0)
        < tree["threshold"][split_nodes, None]
    )
    encoded["threshold"] = BINS
    encoded["threshold"][split_nodes] = is_below.argmin(axis=1)
    return encoded


def _read_row_indices(record: Record) -> np.ndarray:
    return np.frombuffer(record["places"], np.uint16)


def _blocks(vectors: DataFrame, thresholds: np.ndarray) -> DataFrame:
    """Pack rows into blocks of `ids`, deduplicated `ranks` and indices into them (`places`)."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for block in rebatch(batches, _BLOCK_ROWS):
            # Replace NaN with -inf so that it never exceeds a threshold.
            ids = block["id"].to_numpy()
            values = np.fmax(as_matrix(block["vector"]), -np.inf)
            ranks = np.array(list(map(np.searchsorted, thresholds, values.T)), np.uint8)
            packed = pack_bins(ranks.T)
            unique_ranks, row_indices = np.unique(
                packed.view(f"V{packed.shape[1]}"), return_inverse=True
            )
            yield {
                "block": ids[0],
                "ranks": unique_ranks.tobytes(),
                "ids": ids.tobytes(),
                "places": row_indices.astype(np.uint16).tobytes(),
            }

    return map_to_records(
        vectors, encode_blocks, "block long, ranks binary, ids binary, places binary"
    )


def _route_to_trunk_leaves(
    blocks: DataFrame, trunks: Mapping[int, np.ndarray], thresholds: np.ndarray
) -> DataFrame:
    """Group each block's rows by the leaf they reach in each trunk."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for block in iter_records(batches):
            ranks = unpack_bins(block["ranks"], len(thresholds))
            packed = np.frombuffer(block["ranks"], np.uint8).reshape(len(ranks), -1)
            for tree_no, trunk in trunks.items():
                leaves = find_leaves(trunk, ranks).astype(
                    np.min_scalar_type(len(trunk))
                )
                for node, row_indices in group_indices(leaves):
                    yield {
                        "tree_no": tree_no,
                        "node": node,
                        "block": block["block"],
                    } | {
                        "value": float(trunk["value"][node]),
                        "places": row_indices.astype(np.uint16).tobytes(),
                        "ranks": packed.take(row_indices, axis=0).tobytes(),
                    }

    schema = (
        "tree_no long, node long, block long, value double, places binary, ranks binary"
    )
    return map_to_records(blocks.select("block", "ranks"), route_partition, schema)


def _compute_leaf_values(
    routed_rows: DataFrame, branches: DataFrame, thresholds: np.ndarray
) -> DataFrame:
    """Compute leaf `values` from each row's branch, or use the trunk value if it has no branch."""

    def evaluate_chunk(
        records: Sequence[Record], branch: np.ndarray | None
    ) -> Iterator[Record]:
        end_offsets = np.cumsum([len(record["places"]) // 2 for record in records])
        if branch is None:
            values = np.full(end_offsets[-1], records[0]["value"], np.float32)
        else:
            ranks = unpack_bins(
                b"".join(record["ranks"] for record in records), len(thresholds)
            )
            values = branch["value"][find_leaves(branch, ranks)]
        for record, leaf_values in zip(
            records, np.split(values, end_offsets[:-1]), strict=True
        ):
            keys = {name: record[name] for name in ("block", "tree_no", "places")}
            yield keys | {"values": leaf_values.tobytes()}

    def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for _, records in itertools.groupby(
            iter_records(batches), operator.itemgetter(*_BRANCH_KEY)
        ):
            branch, chunk, num_rows = None, [], 0
            for record in records:
                if record["nodes"]:
                    branch = _rank_encode_tree(
                        np.frombuffer(record["nodes"], NODE_DTYPE), thresholds
                    )
                    continue
                chunk.append(record)
                if (
                    num_rows := num_rows + len(record["places"]) // 2
                ) >= _ROWS_PER_CHUNK:
                    yield from evaluate_chunk(chunk, branch)
                    chunk, num_rows = [], 0
            if chunk:
                yield from evaluate_chunk(chunk, branch)

    partitioned = (
        routed_rows.unionByName(
            branches.select(*_BRANCH_KEY, "nodes"), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(routed_rows.sparkSession), *_BRANCH_KEY)
        .sortWithinPartitions(*_BRANCH_KEY, F.col("nodes").isNull())
    )
    schema = "block long, tree_no long, places binary, values binary"
    return map_to_records(partitioned, evaluate_partition, schema)
