"""Compare distributed tree training in Spark with in-memory reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from courtcast.learning import fitting, levels, paths, trees
from courtcast.learning.binning import (
    FitSpec,
    bin_games,
    iter_games_by_fit,
    quantile_cuts,
)
from courtcast.learning.fitting import GrowthLimits, fit_model, fit_models
from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.learning.stacking import fit_stack, out_of_fold_scores
from courtcast.learning.trees import leaf_count, predict_tree
from courtcast.sources.scratch import checkpoint

NUM_GAMES = 2400
SMALL_TASK_LIMITS = GrowthLimits(task_rows=300, branch_rows=100)


def make_synthetic_games(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(NUM_GAMES, 6)).astype(np.float32)
    latent_score = (
        values[:, 0] + values[:, 1] * values[:, 2] + rng.logistic(size=NUM_GAMES)
    )
    return values, (latent_score > 0).astype(np.int32)


VALUES, LABELS = make_synthetic_games(0)


@pytest.fixture(scope="module")
def train(spark):
    row_idx = np.arange(NUM_GAMES)
    columns = {
        "game_no": 2 * row_idx + LABELS,
        "home_team_won": LABELS,
        "features": list(VALUES.astype(float)),
        "stack_fold": row_idx * 5 // NUM_GAMES,
        "search_fold": row_idx * 3 // NUM_GAMES,
    }
    return checkpoint(spark.createDataFrame(pa.table(columns)))


@pytest.fixture
def passes(monkeypatch):
    """Record the partial results that tasks emit in each training pass."""
    partials_by_pass = []

    def record_partials(partials, *args):
        partials_by_pass.append(
            partials.select("fit_no", "tree_no", "source").collect()
        )
        return levels.choose_splits(partials, *args)

    monkeypatch.setattr(fitting, "choose_splits", record_partials)
    return partials_by_pass


def totals(model, values=VALUES):
    return sum(predict_tree(tree, values) for tree in model.trees)


def reference_tree_predictions(values, cuts, gradients, weights, depth, penalty):
    """Return each row's leaf value, evaluating every candidate split on the unbinned rows."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (weights[mask].sum() + penalty)

    splits = (
        column <= cut
        for column, col_cuts in zip(values.T, cuts, strict=True)
        for cut in col_cuts
    )
    valid_splits = [
        left for left in splits if min(weights[left].sum(), weights[~left].sum()) >= 1
    ]
    best = max(
        valid_splits,
        key=lambda left: score_node(left) + score_node(~left),
        default=None,
    )
    predictions = np.full(len(values), -gradients.sum() / (weights.sum() + penalty))
    if (
        depth
        and best is not None
        and score_node(best) + score_node(~best) > score_node(...) + 1e-9
    ):
        for child_mask in (best, ~best):
            child_args = (
                values[child_mask],
                cuts,
                gradients[child_mask],
                weights[child_mask],
            )
            predictions[child_mask] = reference_tree_predictions(
                *child_args, depth - 1, penalty
            )
    return predictions


def test_distributed_boosting_matches_reference(train, passes):
    limits = GrowthLimits(task_rows=300, open_trees=1)
    model = fit_model(train, BoostedTrees(5, 3), limits=limits)
    expected = np.zeros(NUM_GAMES)
    cuts = quantile_cuts(train)
    for _ in range(5):
        prob = 1 / (1 + np.exp(-expected))
        expected += 0.3 * reference_tree_predictions(
            VALUES, cuts, prob - LABELS, prob * (1 - prob), 3, 1.0
        )
    assert totals(model) == pytest.approx(expected, abs=1e-6)
    assert [len({row.source for row in partials}) for partials in passes] == [8] * (
        5 * 3
    )


def test_forest_without_shrinkage_matches_gini_trees_on_bootstrap_samples(train):
    fits = [FitSpec(RandomForest(3, 3, "all", shrinkage)) for shrinkage in (0.0, 50.0)]
    (unshrunk, shrunk), cuts = fit_models(
        train, fits, 7, SMALL_TASK_LIMITS
    ), quantile_cuts(train)
    _, games = next(
        iter_games_by_fit(bin_games(train, cuts, fits, 7).toArrow().to_batches(), [0])
    )
    for tree_no, tree in enumerate(unshrunk.trees):
        counts = games.terms(unshrunk.learner, trees.init_tree(tree_no, 7)).imag.astype(
            int
        )
        values = VALUES.repeat(counts, axis=0)
        labels = LABELS.repeat(counts)
        expected = reference_tree_predictions(
            values, cuts, -labels, np.ones(len(labels)), 3, 0.0
        )
        assert predict_tree(tree, values) == pytest.approx(expected, abs=1e-6)
        assert np.mean(counts == 0) == pytest.approx(1 / np.e, abs=0.03)
    assert (
        shrunk.shapes() == unshrunk.shapes()
        and totals(shrunk).std() < totals(unshrunk).std()
    )


def test_unpruned_forest_size_scales_with_data_beyond_task_row_limit(train):
    fits = [
        FitSpec(RandomForest(20), predicate) for predicate in ("stack_fold = 0", "true")
    ]
    fold_model, full_model = fit_models(train, fits, limits=SMALL_TASK_LIMITS)
    assert min(map(leaf_count, full_model.trees)) > 3 * max(
        map(leaf_count, fold_model.trees)
    )
    assert min(map(leaf_count, full_model.trees)) > SMALL_TASK_LIMITS.task_rows
    assert np.mean((totals(full_model) / 20 - LABELS) ** 2) < 0.05


def test_out_of_fold_models_train_on_all_other_folds(train):
    learner = BoostedTrees(1, 1)
    cuts = quantile_cuts(train)
    scores = out_of_fold_scores(
        train, {"prob": learner}, limits=SMALL_TASK_LIMITS
    ).orderBy("game_no")
    probs, folds = np.array(scores.select("prob", "stack_fold").collect()).T
    for fold in range(5):
        train_mask = folds != fold
        step = reference_tree_predictions(
            VALUES, cuts, (0.5 - LABELS) * train_mask, 0.25 * train_mask, 1, 1.0
        )
        assert probs[~train_mask] == pytest.approx(
            1 / (1 + np.exp(-0.3 * step[~train_mask]))
        )


def test_empty_training_set_yields_single_leaf_trees(train):
    fits = [FitSpec(BoostedTrees(2), "false"), FitSpec(RandomForest(2), "NULL")]
    assert [model.shapes() for model in fit_models(train, fits)] == [[(0, 1)] * 2] * 2


def test_forest_counts_are_correct_for_very_large_bins(spark):
    games = spark.range(900_000).selectExpr(
        "id AS game_no",
        "int(id % 8 < 3) AS home_team_won",
        "array(double(id % 2)) AS features",
    )
    model = fit_model(games, RandomForest(1, 1))
    assert totals(model, np.float32([[0], [1]])) == pytest.approx([0.5, 0.25], abs=0.01)
