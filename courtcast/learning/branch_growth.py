"""Grow a batch of random forest subtrees within a single task.

Produces the same subtrees as `trees.grow_subtree`. Most nodes have few games and most levels have
few nodes, so each step is vectorized across subtrees and only non-empty bins are evaluated.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from courtcast.learning.shared_sums import encode_bin_pairs, sums_by_pairs
from courtcast.learning.trees import (
    BINS,
    GROWING_NODE_DTYPE,
    SPLIT_DTYPE,
    TreeParams,
    apply_splits,
)

_CELLS_IN_CACHE = 65_536
# Reuse histograms of all features across levels while nodes average at least this many games.
_GAMES_WORTH_KEEPING = 128
# A packed count stores the number of games in its low 32 bits and home wins in its high 32 bits.
_HALF = 32


def grow_subtrees(
    roots: np.ndarray,
    sizes: Sequence[int],
    bins: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    params: TreeParams,
) -> list[np.ndarray]:
    """Grow the full subtree below each open node in `roots`.

    `sizes` gives the number of consecutive games per root. Each game is sampled at least once.
    """
    packed = counts * (1 + (labels.astype(np.int64) << _HALF))
    level = roots.copy()
    subtree_ids = [np.arange(len(roots))]
    finished_levels = []
    offset = 0
    level["left"] = subtree_ids[0]
    rows, places, flat_bins = (
        np.arange(len(bins)),
        subtree_ids[0].repeat(sizes),
        bins.ravel("F"),
    )
    reuse_hists = params.tried_features == params.features
    pairs, cached_hists = encode_bin_pairs(bins) if reuse_hists else None, None
    while len(nodes := np.flatnonzero(level["is_open"])):
        if (
            reuse_hists := reuse_hists
            and len(rows) >= len(level) * _GAMES_WORTH_KEEPING
        ):
            cached_hists = _build_level_histograms(
                level, cached_hists, places, pairs, rows, packed
            )
        active = np.flatnonzero(level["is_open"].take(places))
        rows, places, packed = (
            rows.take(active),
            places.take(active),
            packed.take(active),
        )
        slots = (np.cumsum(level["is_open"]) - 1).take(places)
        feature_ids = params.draw_features(level["key"][nodes])
        if reuse_hists:
            hists = (
                cached_hists[chunk, nodes]
                for chunk in _iter_feature_chunks(feature_ids)
            )
        else:
            starts = _iter_feature_chunks(feature_ids * len(bins))
            hists = (
                _build_node_histograms(chunk, slots, flat_bins, rows, packed)
                for chunk in starts
            )
        totals = np.zeros(len(nodes), np.int64)
        np.add.at(totals, slots, packed)
        splits = _find_best_splits_chunked(hists, totals, params)
        splits["node"] = nodes
        parents, level = np.split(
            apply_splits(level, splits, params, feature_ids), [len(level)]
        )
        level["left"] -= len(parents)

        row_bins = flat_bins.take(
            (parents["feature"].astype(np.intp) * len(bins)).take(places) + rows
        )
        left_children = parents["left"].astype(np.intp) - len(parents)
        places = left_children.take(places) + (
            row_bins > parents["threshold"].take(places)
        )
        if len(level) < 2 * len(nodes):
            rows, packed, places = (
                arr.compress(places >= 0) for arr in (rows, packed, places)
            )
        cached_hists = (
            cached_hists.compress(left_children >= 0, axis=1) if reuse_hists else None
        )
        subtree_ids.append(subtree_ids[-1][left_children >= 0].repeat(2))
        parents["left"] += offset
        offset += len(parents)
        finished_levels.append(parents)
    level["left"] += offset
    nodes = np.frombuffer(b"".join([*finished_levels, level]), GROWING_NODE_DTYPE)
    return _split_by_owner(nodes, np.concatenate(subtree_ids))


def _iter_feature_chunks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield transposed, cache-sized column chunks of a (node, sampled feature) matrix."""
    step = max(1, _CELLS_IN_CACHE // (len(matrix) * BINS))
    return (
        matrix.T[start : start + step].copy()
        for start in range(0, matrix.shape[1], step)
    )


def _build_node_histograms(
    starts: np.ndarray,
    slots: np.ndarray,
    flat_bins: np.ndarray,
    rows: np.ndarray,
    packed: np.ndarray,
) -> np.ndarray:
    """Sum packed counts by sampled feature, node and bin.

    `starts` holds the offset of each sampled feature in `flat_bins`.
    """
    hists = np.zeros((*starts.shape, BINS), np.int64)
    node_offsets = slots * BINS
    for hist, offsets in zip(hists, starts, strict=True):
        np.add.at(
            hist.ravel(),
            node_offsets + flat_bins.take(offsets.take(slots) + rows),
            packed,
        )
    return hists


def _build_level_histograms(
    level: np.ndarray,
    parent_hists: np.ndarray | None,
    places: np.ndarray,
    pairs: np.ndarray,
    rows: np.ndarray,
    packed: np.ndarray,
) -> np.ndarray:
    """Sum packed counts by feature, node and bin.

    Given `parent_hists`, scan only the sibling with the smaller weight and derive the other by
    histogram subtraction.
    """
    if parent_hists is None:
        return sums_by_pairs(pairs, rows, packed, places, len(level))
    sides = level["weight"].reshape(-1, 2).argmin(axis=1)
    is_smaller = (sides[:, None] == [0, 1]).ravel()
    games = np.flatnonzero(is_smaller.take(places))
    smaller_hists = sums_by_pairs(
        pairs, rows[games], packed[games], places[games] // 2, len(sides)
    )
    hists = np.empty((len(parent_hists), len(level), BINS), np.int64)
    hists[:, is_smaller], hists[:, ~is_smaller] = (
        smaller_hists,
        parent_hists - smaller_hists,
    )
    return hists


def _find_best_splits_chunked(
    chunks: Iterable[np.ndarray], totals: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Find splits like `trees.find_best_splits`, from histogram chunks and packed node totals."""
    num_nodes, feature_offset = len(totals), 0
    splits = np.zeros(num_nodes, SPLIT_DTYPE)
    best_scores = np.zeros(num_nodes)
    for hists in chunks:
        nonempty_bins = np.flatnonzero(hists != 0)
        cumulative = hists.take(nonempty_bins).cumsum()
        hist_ids = nonempty_bins // BINS

        # Candidate splits lie between consecutive non-empty bins of the same histogram.
        candidates = np.flatnonzero(hist_ids[1:] == hist_ids[:-1])
        hist_ids = hist_ids.take(candidates)
        node_ids = np.tile(np.arange(num_nodes), len(hists)).take(hist_ids)
        right = np.tile(totals, len(hists)).cumsum().take(hist_ids) - cumulative.take(
            candidates
        )
        left = totals.take(node_ids) - right
        scores = params.merit(*_sums(left)) + params.merit(*_sums(right))
        prev_best = best_scores.copy()
        np.maximum.at(best_scores, node_ids, scores)
        best = np.flatnonzero(
            scores == np.where(best_scores > prev_best, best_scores, -1).take(node_ids)
        )
        improved, first_indices = np.unique(node_ids.take(best), return_index=True)
        best = best.take(first_indices)
        low = nonempty_bins.take(candidates[best])
        high = nonempty_bins.take(candidates[best] + 1)
        splits["drawn"][improved] = feature_offset + low // (num_nodes * BINS)
        splits["bin"][improved], splits["left"][improved] = (
            low + high
        ) // 2 % BINS, _terms(left[best])
        feature_offset += len(hists)
    splits["all"], splits["gain"] = _terms(totals), best_scores - params.merit(
        *_sums(totals)
    )
    return splits


def _sums(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (packed >> _HALF).astype(np.float64), (packed & (1 << _HALF) - 1).astype(
        np.float64
    )


def _terms(packed: np.ndarray) -> np.ndarray:
    wins, games = _sums(packed)
    return 1j * games - wins


def _split_by_owner(nodes: np.ndarray, subtree_ids: np.ndarray) -> list[np.ndarray]:
    """Split the nodes into one array per subtree, remapping child indices."""
    order = np.argsort(subtree_ids, kind="stable")
    sizes = np.bincount(subtree_ids)
    local_indices = np.empty(len(nodes), np.intp)
    ends = sizes.cumsum()
    local_indices[order] = np.arange(len(nodes)) - (ends - sizes).repeat(sizes)
    nodes = nodes.take(order)
    nodes["left"] = local_indices.take(nodes["left"])
    return np.split(nodes, ends[:-1])
