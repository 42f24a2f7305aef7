"""Per-task histograms for nodes with many games, sharing computation across trees.

The results match those of `trees.iter_node_slices`, which suits many nodes with few games each.
"""

import functools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from courtcast.learning.binning import FitGames
from courtcast.learning.bundles import Bundle, sums_by_bundles
from courtcast.learning.paths import MAX_LAYOUT_DEPTH, TreeRouter, build_layout
from courtcast.learning.trees import BINS, TreeParams

# Minimum games per node for feature bundles to pay off, as their tables are larger than for pairs.
GAMES_WORTH_BUNDLING = 24_000

_GAMES_IN_CACHE = 32_768
_WHOLE_ROWS_IN_CACHE = 4096
_GAMES_WORTH_PAIRING = 2048
_DEPTHS_BY_PATHS = range(4, MAX_LAYOUT_DEPTH + 1)
_ONES = np.ones(BINS, complex)


def encode_bin_pairs(bins: np.ndarray) -> np.ndarray:
    """Encode the two bins of each feature pair as one integer, with one output row per pair."""
    columns = np.pad(bins.T, [(0, bins.shape[1] % 2), (0, 0)])
    return columns[::2] * np.uint16(BINS) + columns[1::2]


def sums_by_pairs(
    pairs: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    slots: np.ndarray,
    count: int,
) -> np.ndarray:
    """Sum the weights of `rows` by feature, slot (below `count`) and bin, in one scan per pair."""
    sums = np.empty((len(pairs), 2, count, BINS), weights.dtype)
    table = np.empty((count, BINS, BINS), weights.dtype)
    offsets = slots.astype(np.intp) * BINS**2
    for pair_codes, pair_sums in zip(pairs, sums, strict=True):
        table.fill(0)
        np.add.at(table.ravel(), offsets + pair_codes.take(rows), weights)
        pair_sums[0], pair_sums[1] = np.einsum("sab->sa", table), np.einsum(
            "sab->sb", table
        )
    return sums.reshape(-1, count, BINS)


class ForestHistogramBuilder:
    """Builds histograms for forests that differ only in training games, such as stacking folds.

    Trees with the same number sample the same bootstrap counts and features, and with many games
    they mostly choose the same splits. Each node is therefore aggregated once, by label and *group*,
    for all forests that contain it. Games are in the same group if the same forests train on them.

    At deeper levels the splits differ, but most games still take the same path and so use the same
    features. There, one reference tree is aggregated, and its counts are corrected for each other
    tree using only the games whose paths diverge.
    """

    def __init__(self, games: FitGames, seen: np.ndarray, params: TreeParams):
        group_ids = np.zeros(len(seen), np.intp)
        for column in seen.T:
            refined_ids = 2 * group_ids + column
            group_ids = (np.cumsum(np.bincount(refined_ids) > 0) - 1).take(refined_ids)
        self._sees = np.zeros((seen.shape[1], group_ids.max() + 1))
        self._sees.T[group_ids] = seen
        self._cells = (2 * group_ids + games.labels.astype(np.intp)) * BINS
        self._cells = self._cells.astype(np.min_scalar_type(self._cells.max() + BINS))
        self._columns = games.bins.T
        self._is_seen = seen.any(axis=1)
        self._rules = params
        self._pairs = (
            encode_bin_pairs(games.bins)
            if params.tried_features == params.features
            else None
        )
        self._router = TreeRouter(games.bins)
        self._labels = games.labels.astype(np.uint8) * BINS
        self._seen = np.ascontiguousarray(seen.T)
        self._sizes = seen.sum(axis=0)

    def histograms(
        self,
        trees: Sequence[np.ndarray],
        node_masks: Sequence[np.ndarray],
        counts: np.ndarray,
    ) -> list[np.ndarray]:
        """Return histograms by selected node, sampled feature and bin for one tree per forest."""
        node_depths = [
            tree["depth"][mask] for tree, mask in zip(trees, node_masks, strict=True)
        ]
        depths = np.unique(np.concatenate(node_depths))
        if self._pairs is None and len(depths) == 1 and depths[0] in _DEPTHS_BY_PATHS:
            return self._by_paths(trees, node_masks, counts, int(depths[0]))
        return self._by_nodes(trees, node_masks, counts)

    @functools.cached_property
    def _by_row(self) -> np.ndarray:
        return self._columns.T.ravel()

    def _by_paths(
        self,
        trees: Sequence[np.ndarray],
        node_masks: Sequence[np.ndarray],
        counts: np.ndarray,
        depth: int,
    ) -> list[np.ndarray]:
        layouts = {
            no: build_layout(trees[no], depth)
            for no, mask in enumerate(node_masks)
            if mask.any()
        }
        keys = np.zeros(1 << depth, np.uint64)
        node_paths = {}
        for forest, layout in layouts.items():
            sort_order = layout.ends.argsort()
            node_paths[forest] = sort_order[node_masks[forest][layout.ends[sort_order]]]
            keys[node_paths[forest]] = trees[forest]["key"][node_masks[forest]]
        sampled_features = self._rules.draw_features(keys).T.copy()
        count = functools.partial(self._count_paths, sampled_features, counts)

        paths = {
            forest: self._router.paths(layout) for forest, layout in layouts.items()
        }
        reference_paths = paths[max(paths, key=self._sizes.__getitem__)]
        in_bag = counts > 0
        by_group = count(
            self._is_seen & in_bag, reference_paths, self._cells, self._sees.shape[1]
        )
        by_forest = self._sees @ by_group
        sums = [np.zeros((0, self._rules.tried_features, BINS), complex)] * len(trees)
        for forest, forest_paths in paths.items():
            games = self._seen[forest] & in_bag
            diverged = games & (forest_paths != reference_paths)
            if 2 * np.count_nonzero(diverged) < np.count_nonzero(games):
                delta = count(diverged, forest_paths, self._labels) - count(
                    diverged, reference_paths, self._labels
                )
                label_counts = by_forest[:, :, forest] + delta[:, :, 0]
            else:
                label_counts = count(games, forest_paths, self._labels)[:, :, 0]
            sums[forest] = _label_counts_to_terms(
                label_counts.swapaxes(0, 1).take(node_paths[forest], axis=0)
            )
        return sums

    def _count_paths(
        self,
        sampled_features: np.ndarray,
        counts: np.ndarray,
        games: np.ndarray,
        paths: np.ndarray,
        cell_offsets: np.ndarray,
        num_groups: int = 1,
    ) -> np.ndarray:
        """Sum `counts` over the `games` mask by sampled feature, path, group and (label, bin)."""
        tables = np.zeros((*sampled_features.shape, num_groups, 2 * BINS))
        selected_rows = np.flatnonzero(games)
        for start in range(0, len(selected_rows), _WHOLE_ROWS_IN_CACHE):
            rows = selected_rows[start : start + _WHOLE_ROWS_IN_CACHE]
            row_paths = paths.take(rows).astype(np.intp)
            weights = counts.take(rows).astype(np.float64)
            flat_indices = sampled_features.take(row_paths, axis=1)
            flat_indices += rows * len(self._columns)
            offsets = row_paths * (num_groups * 2 * BINS) + cell_offsets.take(rows)
            for table, bins in zip(
                tables, self._by_row.take(flat_indices), strict=True
            ):
                np.add.at(table.ravel(), offsets + bins, weights)
        return tables

    def _by_nodes(
        self,
        trees: Sequence[np.ndarray],
        node_masks: Sequence[np.ndarray],
        counts: np.ndarray,
    ) -> list[np.ndarray]:
        sums = [
            np.zeros((mask.sum(), self._rules.tried_features, BINS), complex)
            for mask in node_masks
        ]
        slots = [np.cumsum(mask) - 1 for mask in node_masks]
        nodes = [tree[["feature", "threshold", "left"]].tolist() for tree in trees]
        sampled_features = [self._rules.draw_features(tree["key"]) for tree in trees]
        roots = [(forest, 0) for forest, mask in enumerate(node_masks) if mask.any()]
        stack = [(np.flatnonzero(self._is_seen & (counts > 0)), roots)]
        while stack:
            rows, forest_nodes = stack.pop()
            by_forest, by_split = None, defaultdict(list)
            for forest, node in forest_nodes:
                feature, threshold, left = nodes[forest][node]
                if left != node:
                    by_split[feature, int(threshold)].append((forest, left))
                elif node_masks[forest][node]:
                    if by_forest is None:
                        by_forest = self._count(
                            rows, counts, sampled_features[forest][node]
                        )
                    sums[forest][slots[forest][node]] = by_forest[forest]
            for (feature, threshold), left_children in by_split.items():
                goes_right = self._columns[feature].take(rows) > threshold
                right_children = [(forest, left + 1) for forest, left in left_children]
                stack += [
                    (rows.compress(~goes_right), left_children),
                    (rows.compress(goes_right), right_children),
                ]
        return sums

    def _count(
        self, rows: np.ndarray, counts: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        cell_offsets = self._cells.take(rows)
        weights = counts.take(rows).astype(np.float64)
        num_slots = self._sees.shape[1] * 2
        if self._pairs is not None and len(rows) >= num_slots * _GAMES_WORTH_PAIRING:
            tables = sums_by_pairs(
                self._pairs, rows, weights, cell_offsets // BINS, num_slots
            )[features]
        else:
            feature_bins = (self._columns[feature].take(rows) for feature in features)
            tables = [
                np.bincount(cell_offsets + bins, weights, num_slots * BINS)
                for bins in feature_bins
            ]
        by_label = (
            self._sees @ np.reshape(tables, (len(features), -1, 2 * BINS))
        ).swapaxes(0, 1)
        return _label_counts_to_terms(by_label)


def _label_counts_to_terms(by_label: np.ndarray) -> np.ndarray:
    losses = by_label[..., :BINS]
    wins = by_label[..., BINS:]
    return 1j * (losses + wins) - wins


class BoostedHistogramBuilder:
    """Builds histograms for the boosted trees of one fit without feature subsampling.

    Features are paired once for all trees, and trees that start in the same pass share their root
    histogram. Nodes with very many games are aggregated using feature `bundles`, if provided.
    """

    def __init__(self, games: FitGames, bundles: Sequence[Bundle] = ()):
        self._bins, self._bundles = games.bins, bundles
        self._slots = self._terms = self._sums = None

    def histograms(
        self, node_mask: np.ndarray, leaves: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Sum `terms` by node, feature and bin for the nodes in `node_mask`."""
        nodes = int(node_mask.sum())
        slots = np.where(node_mask, np.cumsum(node_mask) - 1, nodes) * BINS**2
        slots = slots.astype(np.min_scalar_type((nodes + 1) * BINS**2)).take(leaves)
        is_cached = np.array_equal(slots, self._slots) and np.array_equal(
            terms, self._terms
        )
        if not is_cached or len(self._sums) != nodes:
            self._slots, self._terms, self._sums = (
                slots,
                terms,
                self._sum(slots, terms, nodes),
            )
        return self._sums

    @functools.cached_property
    def _pairs(self) -> np.ndarray:
        return encode_bin_pairs(self._bins)

    def _sum(self, slots: np.ndarray, terms: np.ndarray, nodes: int) -> np.ndarray:
        if self._bundles and len(terms) >= nodes * GAMES_WORTH_BUNDLING:
            return sums_by_bundles(self._bundles, slots // BINS**2, terms, nodes)
        sums = np.zeros((nodes, 2 * len(self._pairs), BINS), complex)
        table = np.zeros((nodes + 1, BINS, BINS), complex)
        for pair_no, pair_codes in enumerate(self._pairs):
            table.view(np.float64).fill(0)
            for start in range(0, len(terms), _GAMES_IN_CACHE):
                chunk = slice(start, start + _GAMES_IN_CACHE)
                np.add.at(
                    table.ravel(),
                    (slots[chunk] + pair_codes[chunk]).astype(np.intp),
                    terms[chunk],
                )
            sums[:, 2 * pair_no] = (table[:nodes].reshape(-1, BINS) @ _ONES).reshape(
                -1, BINS
            )
            sums[:, 2 * pair_no + 1] = _ONES @ table[:nodes]
        return sums
