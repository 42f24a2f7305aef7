"""Compare bundled histogram sums with per-feature sums on synthetic games."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from courtcast.learning import levels, shared_sums
from courtcast.learning.binning import BinnedPartition, pack_rows
from courtcast.learning.bundles import bundle_features, sums_by_bundles
from courtcast.learning.learners import BoostedTrees
from courtcast.learning.trees import BINS, init_tree

NUM_GAMES = 100_000


@pytest.fixture(scope="module")
def bins():
    home, away, *independent = np.random.default_rng(0).integers(
        BINS, size=(6, NUM_GAMES)
    )
    correlated = home, away, (home - away + BINS) // 2, BINS * home // (home + away + 1)
    return np.array([*correlated, *independent, np.zeros(NUM_GAMES)], np.uint8).T


@pytest.mark.parametrize(("features", "nodes"), [(1, 1), (3, 2), (8, 7), (9, 9)])
def test_bundled_sums_match_per_feature_sums_exactly(bins, features, nodes):
    rng = np.random.default_rng(1)
    slots = rng.integers(nodes + 1, size=NUM_GAMES)
    terms = rng.integers(-9, 9, NUM_GAMES) / 8 + 1j
    expected = np.zeros((nodes + 1, features, BINS), complex)
    for feature in range(features):
        np.add.at(expected, (slots, feature, bins[:, feature]), terms)
    actual = sums_by_bundles(bundle_features(bins[:, :features]), slots, terms, nodes)
    np.testing.assert_array_equal(actual, expected[:nodes])


def test_only_correlated_feature_pairs_are_bundled(bins):
    first, *others = bundle_features(bins[:, :8])
    assert sorted(first.pairs.flat) == [0, 1, 2, 3]
    assert [bundle.pairs.size for bundle in others] == [2, 2]


def test_large_partition_uses_bundles_with_identical_partials(bins, monkeypatch):
    columns = {
        "key": np.arange(NUM_GAMES),
        "label": (bins[:, 0] > bins[:, 5]).astype(np.int8),
        "seen": [[game % 5 > 0] for game in range(NUM_GAMES)],
        "bins": pack_rows(bins),
        "totals": [b""] * NUM_GAMES,
    }
    partition = BinnedPartition([pa.record_batch(columns)])
    learner = BoostedTrees(1)
    ensembles = {0: levels.Ensemble(learner, learner.rules(9), 0, {0: init_tree(0, 1)})}
    with mock.patch.object(
        shared_sums, "sums_by_bundles", side_effect=sums_by_bundles
    ) as spy:
        partials = list(levels.compute_partition_partials(partition, ensembles))
    monkeypatch.setattr(levels, "GAMES_WORTH_BUNDLING", NUM_GAMES)
    assert spy.called and partials == list(
        levels.compute_partition_partials(partition, ensembles)
    )
