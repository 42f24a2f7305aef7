"""Array-backed decision trees and the routines that grow them level by level.

Splits and leaf values are computed from sums of gradients and weights, as in Chen and Guestrin,
"XGBoost: A Scalable Tree Boosting System" (2016). With squared-error gradients and no
regularization, this is equivalent to a random forest's Gini criterion. A sample's *term* packs its
gradient and weight into one complex number, so both sums are computed in a single pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from courtcast.functions.kernels import random_bits

BINS = 32

# Approximate cap on tree data sent to a task, as the upper levels of deep trees grow with the data.
MAX_BROADCAST_BYTES = 64 << 20

# A row goes to node `left`, or to `left + 1` if its `feature` exceeds `threshold`. A leaf points
# to itself.
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("threshold", "f4"), ("left", "i4"), ("value", "f4")]
)
# During training, thresholds are bin indices and open leaves may still be split. A node's `key`
# seeds its feature sampling, so every task samples the same features for that node.
GROWING_NODE_DTYPE = np.dtype(
    [
        *NODE_DTYPE.descr,
        ("key", "u8"),
        ("weight", "f8"),
        ("depth", "i4"),
        ("is_open", "?"),
    ],
    align=True,
)
# A node's best split: the index into its sampled features, the last left bin, and the summed terms.
SPLIT_DTYPE = np.dtype(
    [
        ("node", int),
        ("drawn", int),
        ("bin", int),
        ("gain", float),
        ("left", "c16"),
        ("all", "c16"),
    ]
)

_MIN_LEAF_WEIGHT = 1.0
_MIN_SPLIT_GAIN = 1e-9
_HISTOGRAMS_PER_SLICE = 4096
_CELLS_IN_CACHE = 16_384
_MIN_ROWS_PER_SCAN = 64
_ONES = np.ones(BINS, complex)


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters: maximum depth, feature subsampling and regularization.

    In a forest, features are sampled per split and pure leaves are not split. A split of n samples
    scales the change in value by n / (n + shrinkage), as in Agarwal et al., "Hierarchical
    Shrinkage" (2022). Outside a forest, features are sampled once per tree.
    """

    max_depth: int | None
    features: int
    tried_features: int
    min_gain: float = 0.0
    l2_penalty: float = 0.0
    l1_penalty: float = 0.0
    learning_rate: float = 1.0
    in_forest: bool = False
    shrinkage: float = 0.0

    def draw_features(self, keys: np.ndarray) -> np.ndarray:
        """Sample the candidate features for each node, seeded by its key."""
        return random_bits(keys, self.features).argsort()[:, : self.tried_features]

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Compute each leaf's step towards the minimum regularized loss from its summed terms."""
        denominator = np.maximum(sums.imag + self.l2_penalty, _MIN_SPLIT_GAIN)
        return -self.learning_rate * self._shrunk(sums.real) / denominator

    def merit(self, gradients: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each leaf's gain at its optimal value from its gradient and weight sums."""
        denominator = np.maximum(weights, _MIN_LEAF_WEIGHT)
        denominator += self.l2_penalty
        return np.divide(
            np.square(self._shrunk(gradients)), denominator, out=denominator
        )

    def may_split(self, sums: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return whether each leaf can be split further, given its summed terms and depth."""
        is_pure = self.in_forest & ((sums.real == 0) | (sums.real == -sums.imag))
        in_limits = (sums.imag >= 2 * _MIN_LEAF_WEIGHT) & (
            depths < (self.max_depth or math.inf)
        )
        return in_limits & ~is_pure

    def _shrunk(self, gradients: np.ndarray) -> np.ndarray:
        if not self.l1_penalty:
            return gradients
        return gradients - gradients.clip(-self.l1_penalty, self.l1_penalty)


class NodeSlice(NamedTuple):
    """A bounded batch of a tree's open `nodes` and the samples assigned to them.

    Sample `i` is at `nodes[slots[i]]`, and `bins[:, i]` holds its bins for that node's sampled
    features.
    """

    nodes: np.ndarray
    slots: np.ndarray
    bins: np.ndarray
    terms: np.ndarray

    def histograms(self) -> np.ndarray:
        """Sum the terms by node, sampled feature and bin.

        If samples outnumber the cells of a joint histogram, features are processed in pairs: one
        pass builds the joint histogram, and its marginals give both features' histograms.
        """
        sums = np.zeros((len(self.nodes), len(self.bins), BINS), complex)
        slots = self.slots.astype(np.intp)
        num_joint_cells = len(self.nodes) * BINS**2
        num_paired = len(self.bins) // 2 * 2 if len(slots) > num_joint_cells else 0
        joint_bins = (
            self.bins[:num_paired:2] * np.int16(BINS) + self.bins[1:num_paired:2]
        )
        offsets = slots * BINS**2
        for i, pair_bins in enumerate(joint_bins):
            hist = np.zeros((len(self.nodes), BINS, BINS), complex)
            np.add.at(hist.ravel(), offsets + pair_bins, self.terms)
            sums[:, 2 * i], sums[:, 2 * i + 1] = hist @ _ONES, _ONES @ hist
        # Store each feature's histogram contiguously for CPU cache locality.
        unpaired_hists = np.zeros(
            (len(self.bins) - num_paired, len(self.nodes), BINS), complex
        )
        offsets = slots * BINS
        for hist, bins in zip(unpaired_hists, self.bins[num_paired:], strict=True):
            np.add.at(hist.ravel(), offsets + bins, self.terms)
        sums[:, num_paired:] = unpaired_hists.swapaxes(0, 1)
        return sums


def init_tree(tree_no: int, seed: int) -> np.ndarray:
    """Create a tree with a single open leaf whose weight is not yet known."""
    root = _make_leaves(0, 1)
    root["key"] = np.random.SeedSequence([seed, tree_no]).generate_state(1, np.uint64)
    root["weight"], root["is_open"] = np.inf, True
    return root


def nodes_per_slice(params: TreeParams) -> int:
    """Return the maximum number of open nodes in a `NodeSlice`."""
    return max(1, _HISTOGRAMS_PER_SLICE // params.tried_features)


def iter_node_slices(
    tree: np.ndarray,
    node_mask: np.ndarray,
    leaves: np.ndarray,
    bins: np.ndarray,
    terms: np.ndarray,
    params: TreeParams,
) -> Iterator[NodeSlice]:
    """Yield the nodes selected by `node_mask` in slices, each with the samples at those nodes."""
    nodes = np.flatnonzero(node_mask)
    size = nodes_per_slice(params)
    active_rows = np.flatnonzero(node_mask[leaves] & (terms != 0))
    positions = (np.cumsum(node_mask) - 1)[leaves[active_rows]]
    fits_one_slice = len(nodes) <= size and len(active_rows)
    for i, indices in (
        [(0, slice(None))] if fits_one_slice else group_indices(positions // size)
    ):
        slice_nodes = nodes[i * size :][:size]
        rows = active_rows[indices]
        slots = positions[indices] - i * size
        keys = tree["key"][slice_nodes]
        if (keys == keys[0]).all():
            slice_bins = bins.T[params.draw_features(keys[:1])[0]]
            if len(rows) < len(bins):
                slice_bins = slice_bins.take(rows, axis=1)
        else:
            offsets = params.draw_features(keys).T * len(bins)
            slice_bins = bins.ravel("F").take(offsets.take(slots, axis=1) + rows)
        yield NodeSlice(slice_nodes, slots.astype(np.int16), slice_bins, terms[rows])


def find_best_splits(
    nodes: np.ndarray, histograms: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Return each node's highest-gain split as a `SPLIT_DTYPE` record.

    Ties go to the first sampled feature. The threshold is placed midway through any empty bins
    between the two sides, so unseen values go to the nearer side.
    """
    splits = np.zeros(len(nodes), SPLIT_DTYPE)
    step = max(1, _CELLS_IN_CACHE // histograms[0].size)
    splits["node"], splits["all"] = nodes, histograms[:, 0].sum(axis=1)
    for start in range(0, len(nodes), step):
        batch = splits[start : start + step]
        sums = histograms[start : start + step].cumsum(axis=2).reshape(len(batch), -1)
        left = sums.real.copy(), sums.imag.copy()
        right = [component[:, -1:] - component for component in left]
        gains = params.merit(*left)
        gains += params.merit(*right)
        gains *= np.minimum(left[1], right[1]) >= _MIN_LEAF_WEIGHT
        best = np.arange(len(batch)), gains.argmax(axis=1)
        batch["drawn"], batch["bin"] = np.divmod(best[1], BINS)
        batch["gain"], batch["left"] = gains[best], sums[best]
        weights = left[1].reshape(len(batch), -1, BINS)[best[0], batch["drawn"]]
        batch["bin"] += (weights == left[1][best][:, None]).sum(axis=1) // 2
    splits["gain"] -= params.merit(splits["all"].real, splits["all"].imag)
    return splits


def apply_splits(
    tree: np.ndarray,
    splits: np.ndarray,
    params: TreeParams,
    features: np.ndarray | None = None,
) -> np.ndarray:
    """Return the tree with splits above the minimum gain applied; rejected nodes become leaves.

    Pass `features` to reuse the features already sampled for the nodes in `splits`.
    """
    exceeds_min_gain = splits["gain"] > params.min_gain + _MIN_SPLIT_GAIN
    accepted = splits.compress(exceeds_min_gain)
    parents = accepted["node"]
    keys = tree["key"][accepted["node"]]
    features = (
        params.draw_features(keys) if features is None else features[exceeds_min_gain]
    )
    sums = np.column_stack(
        [accepted["left"], accepted["all"] - accepted["left"]]
    ).ravel()
    children = _make_leaves(len(tree), len(sums))
    resample_features = params.in_forest and params.tried_features < params.features
    children["key"] = (
        random_bits(~keys, 2).ravel() if resample_features else keys.repeat(2)
    )
    children["depth"] = tree["depth"][parents].repeat(2) + 1
    children["value"], children["weight"] = params.leaf_values(sums), sums.imag
    children["is_open"] = params.may_split(sums, children["depth"])

    # Concatenate as raw bytes, since NumPy would otherwise copy the nodes field by field.
    raw_nodes = np.concatenate(
        [arr.view(f"V{GROWING_NODE_DTYPE.itemsize}") for arr in (tree, children)]
    )
    first_child, tree = len(tree), raw_nodes.view(GROWING_NODE_DTYPE)
    to_update = (
        splits[tree["depth"][splits["node"]] == 0] if params.in_forest else splits
    )
    tree["value"][to_update["node"]] = params.leaf_values(to_update["all"])
    if params.in_forest:
        parent_sums = accepted["all"].repeat(2)
        deltas = (
            children["value"] - params.leaf_values(parent_sums)
        ) * parent_sums.imag
        deltas /= parent_sums.imag + params.shrinkage
        tree["value"][first_child:] = (tree["value"][parents].repeat(2) + deltas).clip(
            0, 1
        )
    tree["is_open"][splits["node"]] = False
    tree["feature"][parents] = features[np.arange(len(accepted)), accepted["drawn"]]
    tree["threshold"][parents], tree["left"][parents] = (
        accepted["bin"],
        children["left"][::2],
    )
    return tree


def grow_subtree(
    root: np.ndarray, bins: np.ndarray, terms: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Grow the full subtree below an open node from the samples that reach it."""
    tree, leaves = root.copy(), np.zeros(len(terms), np.intp)
    tree["left"] = 0
    while splits := [
        find_best_splits(node_slice.nodes, node_slice.histograms(), params)
        for node_slice in iter_node_slices(
            tree, tree["is_open"], leaves, bins, terms, params
        )
    ]:
        rows = np.flatnonzero(tree["is_open"][leaves])
        tree, nodes = (
            apply_splits(tree, np.concatenate(splits, dtype=SPLIT_DTYPE), params),
            leaves[rows],
        )
        goes_right = bins[rows, tree["feature"][nodes]] > tree["threshold"][nodes]
        leaves[rows] = tree["left"][nodes] + goes_right
    return tree


def finalize_tree(tree: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Convert a trained tree to `NODE_DTYPE`, using the upper bin edges as thresholds."""
    nodes = tree[list(NODE_DTYPE.names)].astype(NODE_DTYPE)
    internal_nodes = nodes[nodes["threshold"] < BINS]
    thresholds = bin_edges[
        internal_nodes["feature"], internal_nodes["threshold"].astype(np.intp)
    ]
    nodes["threshold"][nodes["threshold"] < BINS] = thresholds
    return nodes


def find_leaves(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of a feature matrix. Column-major input is fastest."""
    if len(tree) <= min(np.iinfo(np.uint8).max, len(matrix) // _MIN_ROWS_PER_SCAN):
        return _find_leaves_by_column_scan(tree, matrix)
    offsets = tree["feature"].astype(np.intp) * len(matrix)
    lefts = tree["left"].astype(np.intp)
    thresholds = tree["threshold"].copy()
    flat = matrix.ravel("F")
    leaves = nodes = lefts[0] + (matrix[:, tree["feature"][0]] > thresholds[0])
    rows = np.arange(len(matrix))
    while len(tree) > 3 and len(rows):
        for _ in range(2):
            feature_values = flat.take(offsets.take(nodes) + rows)
            nodes = lefts.take(nodes) + (feature_values > thresholds.take(nodes))
        leaves[rows] = nodes
        active = np.flatnonzero(lefts.take(nodes) != nodes)
        rows = rows.take(active)
        nodes = nodes.take(active)
    return leaves


def predict_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row of a feature matrix."""
    return tree["value"].astype(np.float64).take(find_leaves(tree, matrix))


def tree_depth(tree: np.ndarray) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    depth, level = 0, np.zeros(1, np.intp)
    while len(lefts := tree["left"][level[tree["left"][level] != level]]):
        depth = depth + 1
        level = np.concatenate([lefts, lefts + 1])
    return depth


def leaf_count(tree: np.ndarray) -> int:
    """Return the number of leaves, given that every internal node has two children."""
    return (len(tree) + 1) // 2


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)
    return ((int(keys[indices[0]]), indices) for indices in groups if len(indices))


def plan_broadcast_batches(sizes: Sequence[int]) -> Iterator[list[int]]:
    """Group consecutive item indices by byte size into batches of about `MAX_BROADCAST_BYTES`."""
    return (
        batch.tolist()
        for _, batch in group_indices(np.cumsum(sizes) // MAX_BROADCAST_BYTES)
    )


def _find_leaves_by_column_scan(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Implement `find_leaves` for small trees, where column scans beat per-row traversal."""
    leaves = np.zeros(len(matrix), np.uint8)
    for node, (feature, threshold, left) in enumerate(
        tree[list(NODE_DTYPE.names[:3])].tolist()
    ):
        if left != node:
            cutoff = (
                math.floor(threshold)
                if matrix.dtype == np.uint8
                else np.float32(threshold)
            )
            child_offsets = (matrix[:, feature] > cutoff).view(np.uint8) + (left - node)
            leaves += child_offsets * (leaves == node).view(np.uint8)
    return leaves.astype(np.intp)


def _make_leaves(start: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, GROWING_NODE_DTYPE)
    leaves["threshold"], leaves["left"] = np.inf, np.arange(start, start + count)
    return leaves
