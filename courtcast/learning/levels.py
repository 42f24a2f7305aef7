"""Level-wise tree growth: one aggregation over the games adds a level to all trees of all fits.

Each task sums its games' terms by fit, tree, node, feature and bin. Spark shuffles these partial
histograms by node slice, and the reducers merge them and choose the splits. Only the splits are
collected to the driver. See Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles
with MapReduce" (2009).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.records import (
    PACKED_COLUMNS,
    Record,
    map_to_records,
    pack,
    reduce_groups,
    deserialize_batches,
)
from courtcast.learning.binning import (
    FitGames,
    BinnedPartition,
    pack_rows,
    read_totals,
    unpack_rows,
)
from courtcast.learning.bundles import Bundle, bundle_features
from courtcast.learning.learners import Learner
from courtcast.learning.shared_sums import (
    GAMES_WORTH_BUNDLING,
    BoostedHistogramBuilder,
    ForestHistogramBuilder,
)
from courtcast.learning.trees import (
    BINS,
    SPLIT_DTYPE,
    NodeSlice,
    TreeParams,
    find_best_splits,
    find_leaves,
    nodes_per_slice,
    plan_broadcast_batches,
    iter_node_slices,
    predict_tree,
)

# Maximum number of upstream tasks whose partial histograms one reducer merges.
FAN_IN = 64
# Minimum games per pending node for a task to share histogram computation across trees.
GAMES_WORTH_SHARING = 1024

_SLICE = ("fit_no", "tree_no", "first_node")
_SLICE_COLUMNS = "fit_no long, tree_no long, first_node long"
_PIECE_COLUMNS = "nodes binary, slots binary, bins binary, terms binary, sums binary"
_KIND_BY_BYTES = {2: np.int16, 4: np.int32, 8: np.float64}


@dataclass
class Ensemble:
    """The trees of one fit that tasks still need, keyed by tree number.

    Each pass splits the open nodes whose weight exceeds `branch_rows` and leaves the others open.
    """

    learner: Learner
    rules: TreeParams
    branch_rows: int = 0
    trees: dict[int, np.ndarray] = field(default_factory=dict)

    def waiting(self, tree: np.ndarray) -> np.ndarray:
        """Return a mask of the pending nodes, which the next pass should split."""
        return tree["is_open"] & (tree["weight"] > self.branch_rows)

    def for_next_pass(self) -> "Ensemble":
        """Return the ensemble with only the trees that are growing or that others depend on."""
        if self.learner.builds_on_earlier_trees:
            return self
        growing = {
            tree_no: tree
            for tree_no, tree in self.trees.items()
            if self.waiting(tree).any()
        }
        return replace(self, trees=growing)


def split_into_broadcast_batches(
    ensembles: Mapping[int, Ensemble],
) -> Iterator[dict[int, Ensemble]]:
    """Split the trees into batches that are small enough to broadcast.

    The boosted trees of a fit stay in one batch; their hyperparameters bound their size.
    """
    tree_groups = []
    for fit_no, ensemble in ensembles.items():
        if ensemble.learner.builds_on_earlier_trees:
            tree_groups.append((fit_no, ensemble.trees))
        else:
            tree_groups += [
                (fit_no, {tree_no: tree}) for tree_no, tree in ensemble.trees.items()
            ]
    for batch in plan_broadcast_batches(
        [sum(tree.nbytes for tree in group.values()) for _, group in tree_groups]
    ):
        trees = defaultdict(dict)
        for fit_no, group in (tree_groups[index] for index in batch):
            trees[fit_no] |= group
        yield {
            fit_no: replace(ensembles[fit_no], trees=group)
            for fit_no, group in trees.items()
        }


def compute_partial_histograms(
    games: DataFrame, ensembles: Mapping[int, Ensemble]
) -> DataFrame:
    """Compute one partial histogram per partition and slice of pending nodes.

    `games` must be binned and serialized with `serialize_batches`. Each boosted tree fits the
    residuals of the preceding trees, as grown so far.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        if batches := list(deserialize_batches(batches)):
            yield from compute_partition_partials(BinnedPartition(batches), ensembles)

    partials = map_to_records(
        games, aggregate_partition, f"{_SLICE_COLUMNS}, {_PIECE_COLUMNS}"
    )
    return partials.withColumn("source", F.spark_partition_id().cast("long"))


def compute_partition_partials(
    partition: BinnedPartition, ensembles: Mapping[int, Ensemble]
) -> Iterator[Record]:
    """Yield the rows of `compute_partial_histograms` for one partition."""
    forests, bundles = defaultdict(dict), []
    for fit_no, ensemble in ensembles.items():
        if not partition.seen[:, fit_no].any():
            continue
        max_pending = max(
            (ensemble.waiting(tree).sum() for tree in ensemble.trees.values()),
            default=0,
        )
        if (
            ensemble.rules.in_forest
            and len(partition.seen) >= max_pending * GAMES_WORTH_SHARING
        ):
            forests[ensemble.learner][fit_no] = ensemble
        elif (
            _can_share_histograms(ensemble.rules)
            and len(partition.seen) >= 4 * GAMES_WORTH_BUNDLING
        ):
            bundles = bundles or bundle_features(partition.games.bins)
            rows = np.flatnonzero(partition.seen[:, fit_no])
            fit_bundles = [bundle.of(rows) for bundle in bundles]
            yield from _compute_fit_partials(
                partition.seen_by(fit_no), fit_no, ensemble, fit_bundles
            )
        else:
            yield from _compute_fit_partials(
                partition.seen_by(fit_no), fit_no, ensemble
            )
    for ensembles_by_fit in forests.values():
        yield from _compute_forest_partials(partition, ensembles_by_fit)


def choose_splits(
    partials: DataFrame, num_sources: int, params_by_fit: Mapping[int, TreeParams]
) -> dict[tuple[int, int], np.ndarray]:
    """Merge the partials from `num_sources` tasks and return the best splits by fit and tree."""

    def merge_group(group: list[Record]) -> Record:
        params = params_by_fit[group[0]["fit_no"]]
        return _serialize_histograms(*_merge_partials(group, params), params)

    def find_group_splits(group: list[Record]) -> Record:
        params = params_by_fit[group[0]["fit_no"]]
        return {
            "splits": find_best_splits(
                *_merge_partials(group, params), params
            ).tobytes()
        }

    while num_sources > FAN_IN:
        num_tasks = num_sources
        num_sources = math.ceil(num_sources / FAN_IN)
        bucketed = partials.withColumn("source", F.col("source") % num_sources)
        schema = f"{_SLICE_COLUMNS}, source long, {_PIECE_COLUMNS}"
        partials = reduce_groups(
            bucketed, [*_SLICE, "source"], merge_group, schema, num_tasks
        )
    best_splits = reduce_groups(
        partials,
        _SLICE,
        find_group_splits,
        f"{_SLICE_COLUMNS}, splits binary",
        num_sources,
    )
    by_tree = defaultdict(list)
    for fit_no, tree_no, _, splits in sorted(best_splits.collect()):
        by_tree[fit_no, tree_no].append(splits)
    return {
        key: np.frombuffer(b"".join(parts), SPLIT_DTYPE)
        for key, parts in by_tree.items()
    }


def add_to_totals(
    games: DataFrame, trees: Mapping[int, Sequence[np.ndarray]]
) -> DataFrame:
    """Add the predictions of each fit's finished trees to the `totals` of the serialized games."""

    def update_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.asfortranarray(unpack_rows(batch["bins"], np.uint8))
            totals = read_totals(batch).copy()
            for fit_no, fit_trees in trees.items():
                for tree in fit_trees:
                    totals[:, fit_no] += predict_tree(tree, bins)
            yield batch.drop_columns("totals").append_column(
                "totals", pack_rows(totals)
            )

    return map_to_records(
        games,
        lambda batches: pack(update_totals(deserialize_batches(batches))),
        PACKED_COLUMNS,
    )


def _can_share_histograms(params: TreeParams) -> bool:
    return not params.in_forest and params.tried_features == params.features


def _compute_fit_partials(
    games: FitGames, fit_no: int, ensemble: Ensemble, bundles: Sequence[Bundle] = ()
) -> Iterator[Record]:
    learner = ensemble.learner
    params = ensemble.rules
    terms = None
    builder = _can_share_histograms(params) and BoostedHistogramBuilder(games, bundles)
    for tree_no, tree in ensemble.trees.items():
        leaves = find_leaves(tree, games.bins)
        pending = ensemble.waiting(tree)
        if pending.any():
            key = {"fit_no": fit_no, "tree_no": tree_no}
            if terms is None or learner.draws_rows:
                terms = games.terms(learner, tree)
            if builder and len(terms) >= pending.sum() * GAMES_WORTH_SHARING:
                (sampled_features,) = params.draw_features(tree["key"][:1])
                histograms = builder.histograms(pending, leaves, terms).take(
                    sampled_features, axis=1
                )
                yield from _iter_slice_partials(key, pending, histograms, params)
            else:
                for node_slice in iter_node_slices(
                    tree, pending, leaves, games.bins, terms, params
                ):
                    yield key | {"first_node": node_slice.nodes[0]} | _serialize_slice(
                        node_slice, params
                    )
        if learner.builds_on_earlier_trees and tree["value"].any():
            games.totals += tree["value"].astype(np.float64).take(leaves)
            terms = None


def _compute_forest_partials(
    partition: BinnedPartition, ensembles_by_fit: Mapping[int, Ensemble]
) -> Iterator[Record]:
    """Yield the partial histograms of fits that use the same random forest learner."""
    games = partition.games
    ensembles = list(ensembles_by_fit.values())
    learner = ensembles[0].learner
    params = ensembles[0].rules
    builder = ForestHistogramBuilder(
        games, partition.seen[:, list(ensembles_by_fit)], params
    )
    for tree_no, tree in {
        no: tree for ensemble in ensembles for no, tree in ensemble.trees.items()
    }.items():
        trees = [ensemble.trees.get(tree_no, tree[:0]) for ensemble in ensembles]
        node_masks = list(map(Ensemble.waiting, ensembles, trees))
        fit_histograms = builder.histograms(
            trees, node_masks, learner.bootstrap_counts(games.draws(tree))
        )
        for fit_no, node_mask, histograms in zip(
            ensembles_by_fit, node_masks, fit_histograms, strict=True
        ):
            yield from _iter_slice_partials(
                {"fit_no": fit_no, "tree_no": tree_no}, node_mask, histograms, params
            )


def _iter_slice_partials(
    key: Record, node_mask: np.ndarray, histograms: np.ndarray, params: TreeParams
) -> Iterator[Record]:
    """Yield one partial histogram for each non-empty slice of the nodes in `node_mask`."""
    nodes = np.flatnonzero(node_mask)
    size = nodes_per_slice(params)
    for start in range(0, len(nodes), size):
        slice_nodes = nodes[start : start + size]
        sums = histograms[start : start + size]
        if sums.any():
            yield key | {"first_node": slice_nodes[0]} | _serialize_histograms(
                slice_nodes, sums, params
            )


def _serialize_slice(node_slice: NodeSlice, params: TreeParams) -> dict[str, bytes]:
    """Serialize a task's part of a node slice as histograms, or as raw rows if that is smaller."""
    num_values = 2 * node_slice.nodes.size * len(node_slice.bins) * BINS
    if sum(array.nbytes for array in node_slice) < num_values * (
        2 if params.in_forest else 8
    ):
        return {name: array.tobytes() for name, array in node_slice._asdict().items()}
    return _serialize_histograms(node_slice.nodes, node_slice.histograms(), params)


def _serialize_histograms(
    nodes: np.ndarray, histograms: np.ndarray, params: TreeParams
) -> dict[str, bytes]:
    """Serialize histograms, downcasting a forest's counts to int16 or int32 when they fit."""
    values = histograms.view(np.float64)
    if params.in_forest and (max_count := histograms.imag.max()) < 2**31:
        values = values.astype(np.int16 if max_count < 2**15 else np.int32)
    return {"nodes": nodes.tobytes(), "sums": values.tobytes()}


def _merge_partials(
    partials: Sequence[Record], params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the partials of one slice and return its nodes and their histograms."""

    def decode_field(name: str, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(partial[name] or b"", dtype) for partial in partials]

    node_slice = NodeSlice(
        decode_field("nodes", np.int64)[0],
        np.concatenate(decode_field("slots", np.int16)),
        np.hstack(
            [
                bins.reshape(params.tried_features, -1)
                for bins in decode_field("bins", np.uint8)
            ]
        ),
        np.concatenate(decode_field("terms", complex)),
    )
    histograms = node_slice.histograms()
    values = histograms.view(np.float64).ravel()
    for sums in filter(None, (partial["sums"] for partial in partials)):
        values += np.frombuffer(sums, _KIND_BY_BYTES[len(sums) // len(values)])
    return node_slice.nodes, histograms
