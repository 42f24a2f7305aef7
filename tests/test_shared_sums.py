"""Compare shared histograms with per-tree histograms on synthetic games."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtcast.learning import levels, shared_sums, trees
from courtcast.learning.binning import (
    FitGames,
    BinnedPartition,
    pack_rows,
    quantile_cuts,
)
from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.learning.shared_sums import (
    BoostedHistogramBuilder,
    ForestHistogramBuilder,
)

GAMES, FEATURES, FITS = 9000, 7, 4


@pytest.fixture(scope="module")
def partition():
    rng = np.random.default_rng(0)
    bins = rng.integers(trees.BINS, size=(GAMES, FEATURES), dtype=np.uint8)
    columns = {
        "key": rng.integers(2**62, size=GAMES),
        "label": (bins[:, 0] + rng.normal(0, 9, GAMES) > bins[:, 1]).astype(np.int8),
        "seen": [[game % 3 != fit - 1 for fit in range(FITS)] for game in range(GAMES)],
        "bins": pack_rows(bins),
        "totals": [b""] * GAMES,
    }
    return BinnedPartition([pa.record_batch(columns)])


def grow_ensemble_trees(partition, learner, num_passes):
    params = learner.rules(FEATURES)
    ensembles = {
        fit: levels.Ensemble(
            learner, params, 0, {i: trees.init_tree(i, 1) for i in range(3)}
        )
        for fit in range(FITS)
    }
    for _ in range(num_passes):
        for partial in list(levels.compute_partition_partials(partition, ensembles)):
            padded_partial = dict.fromkeys(["slots", "bins", "terms", "sums"]) | partial
            splits = trees.find_best_splits(
                *levels._merge_partials([padded_partial], params), params
            )
            fit_trees = ensembles[partial["fit_no"]].trees
            tree_no = partial["tree_no"]
            fit_trees[tree_no] = trees.apply_splits(fit_trees[tree_no], splits, params)
    return [
        tree.tolist()
        for ensemble in ensembles.values()
        for tree in ensemble.trees.values()
    ]


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(3),
        RandomForest(3, 4, "all"),
        BoostedTrees(3),
        BoostedTrees(3, row_share=0.7),
    ],
)
def test_histogram_sharing_produces_identical_trees(partition, learner, monkeypatch):
    with_sharing = grow_ensemble_trees(partition, learner, 4)
    monkeypatch.setattr(levels, "GAMES_WORTH_SHARING", GAMES + 1)
    assert (
        with_sharing == grow_ensemble_trees(partition, learner, 4)
        and min(map(len, with_sharing)) > 15
    )


@pytest.mark.parametrize(
    ("learner", "kind", "step", "sweeps"),
    [
        (RandomForest(3), ForestHistogramBuilder, "_count", 3),
        (BoostedTrees(3), BoostedHistogramBuilder, "_sum", FITS),
    ],
)
def test_equivalent_root_histograms_are_computed_once(
    partition, learner, kind, step, sweeps
):
    with mock.patch.object(
        kind, step, autospec=True, side_effect=getattr(kind, step)
    ) as histogram_spy:
        grow_ensemble_trees(partition, learner, 1)
    assert histogram_spy.call_count == sweeps


def test_forests_using_all_features_aggregate_feature_pairs(partition, monkeypatch):
    expected = grow_ensemble_trees(partition, RandomForest(3, 4, "all"), 4)
    monkeypatch.setattr(shared_sums, "_GAMES_WORTH_PAIRING", 100)
    original = shared_sums.sums_by_pairs
    with mock.patch.object(
        shared_sums, "sums_by_pairs", side_effect=original
    ) as pairs_spy:
        assert grow_ensemble_trees(partition, RandomForest(3, 4, "all"), 4) == expected
    assert pairs_spy.call_count > 3


def test_quantile_cuts_from_sorted_runs_match_percentile_approx(spark):
    games = spark.range(0, 70_000, 1, 1).selectExpr(
        "array(rand(1), double(id % 5)) AS features"
    )
    quantiles = [edge / trees.BINS for edge in range(1, trees.BINS)]
    reference_cols = (
        F.percentile_approx(F.col("features")[i].cast("float"), quantiles, 1000)
        for i in (0, 1)
    )
    assert quantile_cuts(games).tolist() == list(games.select(*reference_cols).first())


def test_deeper_levels_use_path_counts_and_produce_identical_trees(
    partition, monkeypatch
):
    monkeypatch.setattr(levels, "GAMES_WORTH_SHARING", GAMES + 1)
    expected = grow_ensemble_trees(partition, RandomForest(3), 10)
    monkeypatch.setattr(levels, "GAMES_WORTH_SHARING", 1)
    assert grow_ensemble_trees(partition, RandomForest(3), 10) == expected

    def count_node_scans(num_passes):
        original = ForestHistogramBuilder._count
        with mock.patch.object(
            ForestHistogramBuilder, "_count", autospec=True, side_effect=original
        ) as count_spy:
            grow_ensemble_trees(partition, RandomForest(3), num_passes)
        return count_spy.call_count

    assert count_node_scans(6) == count_node_scans(4)


@pytest.mark.parametrize(("row_share", "terms"), [(1.0, FITS), (0.7, 3 * FITS)])
def test_roots_share_gradient_terms_unless_rows_are_subsampled(
    partition, row_share, terms
):
    with (
        mock.patch.object(
            FitGames, "terms", autospec=True, side_effect=FitGames.terms
        ) as terms_spy,
        mock.patch.object(
            FitGames, "draws", autospec=True, side_effect=FitGames.draws
        ) as draws_spy,
    ):
        grow_ensemble_trees(partition, BoostedTrees(3, row_share=row_share), 1)
    assert (terms_spy.call_count, draws_spy.called) == (terms, row_share < 1)


@pytest.mark.parametrize("features", [16, 19])
def test_quantile_sketch_input_packs_multiple_features_per_row(spark, features):
    feature_exprs = ", ".join(f"float(rand({i}) + {i})" for i in range(features))
    games = spark.range(0, 3000, 1, 1).selectExpr(f"array({feature_exprs}) AS features")
    df_class = type(games)
    quantiles = [edge / trees.BINS for edge in range(1, trees.BINS)]
    with mock.patch.object(
        df_class, "groupBy", autospec=True, side_effect=df_class.groupBy
    ) as group_by_spy:
        cuts = quantile_cuts(games)
    reference_cols = (
        F.percentile_approx(F.col("features")[i], quantiles, 1000)
        for i in range(features)
    )
    assert cuts.tolist() == list(games.select(*reference_cols).first())
    assert group_by_spy.call_args.args[0].count() <= 2 * 3000
