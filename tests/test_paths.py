"""Tests for bit-packed path scoring against per-tree traversal, using synthetic data."""

from unittest import mock

import numpy as np
import pytest

from courtcast.learning import paths, trees

NUM_FEATURES = 5


def make_random_trees(depths):
    rng = np.random.default_rng(0)
    bins = rng.integers(trees.BINS, size=(3000, NUM_FEATURES), dtype=np.uint8)
    bin_edges = np.sort(rng.normal(size=(NUM_FEATURES, trees.BINS - 1))).astype(
        np.float32
    )
    for tree_id, depth in enumerate(depths):
        row_stats = rng.normal(bins.sum(axis=1) / 20) + 1j
        params = trees.TreeParams(
            depth, NUM_FEATURES, NUM_FEATURES, min_gain=0 if depth else np.inf
        )
        yield trees.finalize_tree(
            trees.grow_subtree(trees.init_tree(tree_id, 0), bins, row_stats, params),
            bin_edges,
        )


@pytest.mark.parametrize("rows", [1, 8, 1003])
def test_tree_evaluator_matches_predict_tree_across_depths(rows):
    fitted_trees = list(make_random_trees([0, 1, 3, 8, 9]))
    rng = np.random.default_rng(1)
    value_pool = [
        *fitted_trees[3]["threshold"][:40],
        *rng.normal(size=40),
        np.nan,
        np.inf,
        -np.inf,
    ]
    feature_matrix = rng.choice(np.float32(value_pool), (rows, NUM_FEATURES))
    assert list(map(trees.tree_depth, fitted_trees)) == [0, 1, 3, 8, 9]
    for tree, predictions in zip(
        fitted_trees,
        paths.make_tree_evaluator(fitted_trees)(feature_matrix),
        strict=True,
    ):
        assert predictions.tolist() == trees.predict_tree(tree, feature_matrix).tolist()


def test_shared_split_conditions_are_evaluated_once():
    (tree,) = make_random_trees([4])
    with mock.patch.object(np, "packbits", side_effect=np.packbits) as packbits_spy:
        list(
            paths.make_tree_evaluator([tree] * 20)(
                np.zeros((9, NUM_FEATURES), np.float32)
            )
        )
    assert 0 < packbits_spy.call_count < 2**4
