"""Finish deep forests by partitioning games by tree and node and growing each branch in one task.

Deep in a tree, per-node histograms would be larger than the games they summarize. Level-wise passes
therefore stop at nodes whose games fit in one task. The part above those nodes is the *trunk*.

Each tree partitions the games differently. To limit shuffle size, games are packed into five bits
per feature and shuffled for one *wave* (batch of trees) at a time. Each wave's shuffle data is
freed before the next wave starts.
"""

import itertools
import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.functions.records import (
    Record,
    map_to_records,
    iter_records,
    deserialize_batches,
)
from courtcast.learning.binning import iter_games_by_fit
from courtcast.learning.branch_growth import grow_subtrees
from courtcast.learning.levels import Ensemble, split_into_broadcast_batches
from courtcast.learning.trees import (
    BINS,
    GROWING_NODE_DTYPE,
    NODE_DTYPE,
    TreeParams,
    finalize_tree,
    group_indices,
    leaf_count,
    find_leaves,
)
from courtcast.operators.joins import union_all
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize_with_shuffle_cleanup

WAVE_BYTES = 1 << 30

_BITS = (BINS - 1).bit_length()
_GAMES_GROWN_TOGETHER = 50_000
_BRANCH = ("fit_no", "tree_no", "node")
_BRANCH_COLUMNS = "fit_no long, tree_no long, node long"


def grow_branches(
    games: DataFrame, ensembles: Mapping[int, Ensemble], cuts: np.ndarray
) -> DataFrame:
    """Grow a branch per open trunk `node`, returning a row with its `depth`, `leaves` and `nodes`.

    `games` must be binned and serialized with `serialize_batches`.
    """
    waves = (
        wave
        for batch in split_into_broadcast_batches(ensembles)
        for wave in _split_into_waves(batch, len(cuts))
    )
    return union_all(
        materialize_with_shuffle_cleanup(_grow_wave(games, wave, cuts))
        for wave in waves
    )


def plan_waves(games: Sequence[float], features: int) -> Iterator[list[int]]:
    """Group tree indices into waves that shuffle about `WAVE_BYTES`, given per-tree game counts."""
    shuffle_bytes = np.multiply(games, _BITS * math.ceil(features / 8) + 1)
    return (
        wave.tolist()
        for _, wave in group_indices(np.cumsum(shuffle_bytes) // WAVE_BYTES)
    )


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Bit-pack each row of bin indices, using `_BITS` bits per index."""
    bins = np.ascontiguousarray(bins)
    return np.hstack(
        [np.packbits(bins & np.uint8(1 << bit), axis=1) for bit in range(_BITS)]
    )


def unpack_bins(data: bytes, features: int) -> np.ndarray:
    """Decode the output of `pack_bins` into a column-major matrix of bin indices."""
    planes = (
        np.frombuffer(data, np.uint8)
        .reshape(-1, _BITS, math.ceil(features / 8))
        .T.copy()
    )
    columns = np.zeros((features, planes.shape[2]), np.uint8)
    for feature, column in enumerate(columns):
        for bit, plane in enumerate(planes[feature // 8]):
            column += (plane & np.uint8(128 >> feature % 8) > 0).view(
                np.uint8
            ) * np.uint8(1 << bit)
    return columns.T


def _split_into_waves(
    ensembles: Mapping[int, Ensemble], features: int
) -> Iterator[dict[int, Ensemble]]:
    trunks = [
        (fit_no, *entry)
        for fit_no, ensemble in ensembles.items()
        for entry in ensemble.trees.items()
    ]
    for wave in plan_waves(
        [trunk["weight"][trunk["is_open"]].sum() for *_, trunk in trunks], features
    ):
        trees_by_fit = defaultdict(dict)
        for fit_no, tree_no, trunk in (trunks[i] for i in wave):
            trees_by_fit[fit_no][tree_no] = trunk
        yield {
            fit_no: replace(ensembles[fit_no], trees=trees)
            for fit_no, trees in trees_by_fit.items()
        }


def _grow_wave(
    games: DataFrame, ensembles: Mapping[int, Ensemble], cuts: np.ndarray
) -> DataFrame:
    params_by_fit = {fit_no: ensemble.rules for fit_no, ensemble in ensembles.items()}

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for fit_no, fit_games in iter_games_by_fit(
            deserialize_batches(batches), ensembles
        ):
            ensemble = ensembles[fit_no]
            packed = pack_bins(fit_games.bins)
            labels = fit_games.labels.astype(np.uint8)
            for tree_no, trunk in ensemble.trees.items():
                leaves = find_leaves(trunk, fit_games.bins).astype(
                    np.min_scalar_type(len(trunk))
                )
                counts = ensemble.learner.bootstrap_counts(fit_games.draws(trunk))
                sampled_indices = np.flatnonzero(
                    trunk["is_open"].take(leaves) & (counts > 0)
                )
                for node, indices in group_indices(leaves[sampled_indices]):
                    row_indices = sampled_indices[indices]
                    yield {"fit_no": fit_no, "tree_no": tree_no, "node": node} | {
                        "bud": trunk[node].tobytes(),
                        "bins": packed.take(row_indices, axis=0).tobytes(),
                        "terms": (
                            2 * counts[row_indices] + labels[row_indices]
                        ).tobytes(),
                    }

    def grow_partition_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for params, records in itertools.groupby(
            iter_records(batches), lambda row: params_by_fit[row["fit_no"]]
        ):
            for branch_batch in _batch_branches(records):
                yield from _grow_branch_batch(branch_batch, params, cuts)

    routed_rows = map_to_records(
        games,
        route_partition,
        f"{_BRANCH_COLUMNS}, bud binary, bins binary, terms binary",
    )
    partitioned = routed_rows.repartition(
        get_shuffle_partitions(games.sparkSession), *_BRANCH
    )
    schema = f"{_BRANCH_COLUMNS}, depth long, leaves long, nodes binary"
    return map_to_records(
        partitioned.sortWithinPartitions(*_BRANCH), grow_partition_branches, schema
    )


def _batch_branches(records: Iterable[Record]) -> Iterator[list[list[Record]]]:
    """Group records by branch and yield batches of one large branch or several small ones."""
    branch_batch, num_games = [], 0
    for _, branch_records in itertools.groupby(records, operator.itemgetter(*_BRANCH)):
        branch_batch.append(list(branch_records))
        num_games += sum(len(record["terms"]) for record in branch_batch[-1])
        if num_games >= _GAMES_GROWN_TOGETHER:
            yield branch_batch
            branch_batch, num_games = [], 0
    if branch_batch:
        yield branch_batch


def _grow_branch_batch(
    branch_batch: Sequence[Sequence[Record]], params: TreeParams, cuts: np.ndarray
) -> Iterator[Record]:
    def concat_field(name: str) -> bytes:
        return b"".join(record[name] for records in branch_batch for record in records)

    roots = np.frombuffer(
        b"".join(records[0]["bud"] for records in branch_batch), GROWING_NODE_DTYPE
    )
    games_per_branch = [
        sum(len(record["terms"]) for record in records) for records in branch_batch
    ]
    counts, labels = np.divmod(np.frombuffer(concat_field("terms"), np.uint8), 2)
    bins = unpack_bins(concat_field("bins"), params.features)
    branches = grow_subtrees(roots, games_per_branch, bins, counts, labels, params)
    for records, branch in zip(branch_batch, branches, strict=True):
        yield {name: records[0][name] for name in _BRANCH} | {
            "depth": branch["depth"].max(),
            "leaves": leaf_count(branch),
            "nodes": finalize_tree(branch, cuts).tobytes(),
        }


def attach_branches(
    trunks: Sequence[np.ndarray], branches: DataFrame
) -> list[np.ndarray]:
    """Assemble one fit's complete trees. The caller must ensure the branches fit in driver memory."""
    tree_parts = [[trunk.copy()] for trunk in trunks]
    node_counts = list(map(len, trunks))
    table = branches.select("tree_no", "node", "nodes").toArrow()
    for tree_no, node, data in sorted(zip(*table.to_pydict().values(), strict=True)):
        branch = np.frombuffer(data, NODE_DTYPE).copy()
        if len(branch) > 1:
            branch["left"] += node_counts[tree_no] - 1
            tree_parts[tree_no][0][node] = branch[0]
            tree_parts[tree_no].append(branch[1:])
            node_counts[tree_no] += len(branch) - 1
    return [np.concatenate(parts, dtype=NODE_DTYPE) for parts in tree_parts]
