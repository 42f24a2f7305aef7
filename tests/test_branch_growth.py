"""Compare batched fitting and subtree growth with sequential execution on synthetic games."""

from unittest import mock

import numpy as np
import pytest

from courtcast.learning import branch_growth, fitting, levels, trees
from courtcast.learning.binning import FitSpec
from courtcast.learning.branch_growth import grow_subtrees
from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.sources.scratch import checkpoint

BRANCH_SIZES = [900, 1, 2, 3000, 40]


def make_batched_and_sequential_growers(learner, distinct_bins):
    """Return two callables that grow the same subtrees, one batched and one sequential."""
    rng = np.random.default_rng(0)
    params = learner.rules(9)
    num_games = sum(BRANCH_SIZES)
    bins = rng.integers(distinct_bins, size=(num_games, 9), dtype=np.uint8)
    counts, labels = rng.integers([1, 0], [5, 2], size=(num_games, 2), dtype=np.uint8).T
    roots = [trees.init_tree(tree_no, 1) for tree_no in range(len(BRANCH_SIZES))]
    roots[0]["depth"], roots[0]["value"] = 3, 0.4
    indices = np.split(np.arange(num_games), np.cumsum(BRANCH_SIZES)[:-1])
    terms = counts * (1j - labels)
    root_batch = np.concatenate(roots, dtype=trees.GROWING_NODE_DTYPE)
    return (
        lambda: grow_subtrees(root_batch, BRANCH_SIZES, bins, counts, labels, params),
        lambda: [
            trees.grow_subtree(root, bins[idx], terms[idx], params)
            for root, idx in zip(roots, indices)
        ],
    )


@pytest.mark.parametrize("distinct_bins", [1, 2, trees.BINS])
@pytest.mark.parametrize(
    "learner",
    [RandomForest(), RandomForest(1, 9, "log2", 0.0), RandomForest(1, None, "all")],
)
def test_batched_growth_matches_sequential_growth(learner, distinct_bins, monkeypatch):
    monkeypatch.setattr(branch_growth, "_CELLS_IN_CACHE", 4096)
    batched, sequential = make_batched_and_sequential_growers(learner, distinct_bins)
    assert [subtree.tolist() for subtree in batched()] == [
        subtree.tolist() for subtree in sequential()
    ]


def test_split_search_skips_empty_bins():
    def count_evaluations(grow):
        merit = trees.TreeParams.merit
        with mock.patch.object(
            trees.TreeParams, "merit", autospec=True, side_effect=merit
        ) as spy:
            grow()
        return sum(call.args[1].size for call in spy.call_args_list)

    batched, sequential = map(
        count_evaluations,
        make_batched_and_sequential_growers(RandomForest(), trees.BINS),
    )
    assert batched < sequential / 2


def test_only_smaller_sibling_is_aggregated_when_using_all_features():
    batched, _ = make_batched_and_sequential_growers(
        RandomForest(1, 5, "all"), trees.BINS
    )
    original_sums = branch_growth.sums_by_pairs
    with mock.patch.object(
        branch_growth, "sums_by_pairs", side_effect=original_sums
    ) as spy:
        batched()
    root_rows, *child_rows = (len(call.args[1]) for call in spy.call_args_list)
    assert (
        root_rows == sum(BRANCH_SIZES)
        and child_rows
        and max(child_rows) < root_rows / 2
    )


def test_boosted_fits_run_in_parallel_on_idle_cores_with_identical_trees(
    spark, monkeypatch
):
    features_df = spark.range(0, 16_000, 1, 1).selectExpr(
        "id AS game_no", "array(rand(1), rand(2), rand(3)) AS features"
    )
    games = checkpoint(
        features_df.selectExpr("*", "int(features[0] > rand(4)) AS home_team_won")
    )
    fits = [FitSpec(BoostedTrees(2, 2), f"game_no % 4 <> {fold}") for fold in range(4)]
    fits.append(FitSpec(RandomForest(2, 2)))
    fit_sources = set()

    def record_partials(partials, *args):
        fit_sources.update(partials.select("fit_no", "source").collect())
        return levels.choose_splits(partials, *args)

    def fit_trees(task_rows):
        models = fitting.fit_models(games, fits, limits=fitting.GrowthLimits(task_rows))
        return [tree.tolist() for model in models for tree in model.trees]

    expected = fit_trees(2000)
    monkeypatch.setattr(fitting, "choose_splits", record_partials)
    assert fit_trees(8000) == expected
    assert np.bincount([row.fit_no for row in fit_sources]).tolist() == [2, 2, 2, 2, 8]
