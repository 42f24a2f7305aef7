import numpy as np
import pytest

from courtcast.learning import trees


def grow_test_tree(bins, gradients, weights, params):
    terms = gradients + 1j * weights
    return trees.grow_subtree(
        trees.init_tree(0, 0), bins.astype(np.uint8), terms, params
    )


@pytest.mark.parametrize("penalties", [(0.0, 0.0, 0.0), (3.0, 2.0, 0.5)])
def test_splits_match_exhaustive_search(penalties):
    rng = np.random.default_rng(3)
    values = rng.integers(8, size=(400, 5)).astype(np.float32)
    gradients = rng.normal(values[:, 0] / 8 - 0.5)
    weights = rng.uniform(0.2, 1, 400)
    min_gain, l2, l1 = penalties

    def score_node(rows):
        return max(abs(gradients[rows].sum()) - l1, 0) ** 2 / (weights[rows].sum() + l2)

    def build_reference_leaves(rows, depth):
        left_masks = (column <= cut for column in values[rows].T for cut in range(7))
        splits = [(rows[mask], rows[~mask]) for mask in left_masks]
        splits = [
            split
            for split in splits
            if min(weights[child].sum() for child in split) >= 1
        ]
        best = max(splits, key=lambda split: sum(map(score_node, split)), default=None)
        if (
            not depth
            or not best
            or sum(map(score_node, best)) - score_node(rows) <= min_gain
        ):
            return {tuple(rows)}
        return build_reference_leaves(best[0], depth - 1) | build_reference_leaves(
            best[1], depth - 1
        )

    tree = grow_test_tree(
        values, gradients, weights, trees.TreeParams(4, 5, 5, *penalties)
    )
    leaf_ids = trees.find_leaves(tree, values)
    expected = build_reference_leaves(np.arange(400), 4)
    assert {tuple(np.flatnonzero(leaf_ids == leaf)) for leaf in leaf_ids} == expected
    assert (trees.leaf_count(tree), trees.tree_depth(tree)) == (len(expected), 4)


def test_unpruned_tree_has_pure_leaves():
    rng = np.random.default_rng(4)
    values = rng.integers(trees.BINS, size=(500, 9))
    labels = rng.integers(2, size=500)
    tree = grow_test_tree(
        values, -labels, np.ones(500), trees.TreeParams(None, 9, 4, in_forest=True)
    )
    leaf_ids = trees.find_leaves(tree, values)
    assert all(len(set(labels[leaf_ids == leaf])) == 1 for leaf in set(leaf_ids))


def test_unseen_values_are_split_at_midpoint():
    tree = grow_test_tree(
        np.array([[3], [20]]), np.array([0, -1]), np.ones(2), trees.TreeParams(1, 1, 1)
    )
    assert list(trees.predict_tree(tree, np.array([[4], [11], [12], [19]]))) == [
        0,
        0,
        1,
        1,
    ]


def test_empty_input_produces_single_leaf():
    tree = grow_test_tree(
        np.empty((0, 3), np.float32),
        np.empty(0),
        np.empty(0),
        trees.TreeParams(3, 3, 3),
    )
    assert (trees.leaf_count(tree), trees.tree_depth(tree)) == (1, 0)


@pytest.mark.parametrize("games", [50, 9000])
def test_histograms_sum_terms_by_node_feature_and_bin(games):
    rng = np.random.default_rng(5)
    slots = rng.integers(3, size=games)
    bins = rng.integers(trees.BINS, size=(5, games))
    terms = rng.integers(-9, 9, games) / 8 + 1j * rng.integers(9, size=games)
    node_slice = trees.NodeSlice(
        np.arange(3), slots.astype(np.int16), bins.astype(np.uint8), terms
    )
    for (slot, feature_idx, bin_idx), total in np.ndenumerate(node_slice.histograms()):
        assert total == terms[(slots == slot) & (bins[feature_idx] == bin_idx)].sum()


def test_leaf_assignment_is_independent_of_batch_size():
    rng = np.random.default_rng(6)
    values = rng.integers(trees.BINS, size=(9000, 4))
    tree = grow_test_tree(
        values, rng.normal(size=9000), np.ones(9000), trees.TreeParams(6, 4, 4)
    )
    batched_leaf_ids = np.concatenate(
        [trees.find_leaves(tree, batch) for batch in np.split(values, 300)]
    )
    assert (
        trees.tree_depth(tree) == 6
        and (trees.find_leaves(tree, values) == batched_leaf_ids).all()
    )
