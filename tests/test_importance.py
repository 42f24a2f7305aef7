"""Tests for permutation importance against a NumPy reference, using synthetic games."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.learning.binning import FitSpec
from courtcast.learning.blending import Blender
from courtcast.learning.fitting import GrowthLimits, fit_models
from courtcast.learning.importance import permutation_importance
from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.learning.stacking import StackedModel
from courtcast.learning.training_data import build_training_set, with_feature_vector
from courtcast.learning.trees import predict_tree
from courtcast.operators.features import FeatureSet
from courtcast.schemas import LABEL, SEED
from courtcast.sources.scratch import materialize
from tests.support import collect_by_key, pairwise_auc

FEATURES = FeatureSet(stats=())


@pytest.fixture(scope="module")
def games(spark):
    feature_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURES.base)
    )
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS game_no", "'train' AS split", *feature_exprs
    )
    label_expr = F.expr("int(home_team_win_pct + rand(99) > away_team_win_pct + 0.5)")
    return materialize(df.withColumn(LABEL, label_expr))


def fit_stacked_model(games_df, limits=GrowthLimits()):
    fit_specs = [FitSpec(BoostedTrees(2, 2)), FitSpec(RandomForest(2))]
    boosted, forest = fit_models(
        build_training_set(games_df, FEATURES), fit_specs, limits=limits
    )
    blender = Blender(-1.5, {"boosted": 2.0, "forest": 1.0})
    return StackedModel(FEATURES, {"boosted": boosted, "forest": forest}, blender)


def reference_metrics(model, feature_matrix, labels):
    boosted_prob, forest_prob = (
        base_model.learner.probability(
            sum(predict_tree(tree, feature_matrix) for tree in base_model.trees), 2
        )
        for base_model in model.base_models.values()
    )
    prob = 1 / (1 + np.exp(1.5 - 2 * boosted_prob - forest_prob))
    log_loss = -np.log(np.where(labels, prob, 1 - prob)).mean()
    return np.array(
        [log_loss, np.mean((prob - labels) ** 2), -pairwise_auc(prob, labels)]
    )


def test_permutations_expand_to_rows_only_for_table_backed_models(games):
    model = fit_stacked_model(games)
    table_backed_model = fit_stacked_model(games, GrowthLimits(driver_bytes=0))
    with mock.patch.object(StackedModel, "score_vectors", side_effect=AssertionError):
        in_memory_importance = collect_by_key(
            permutation_importance(model, games), "feature"
        )
    table_backed_importance = collect_by_key(
        permutation_importance(table_backed_model, games), "feature"
    )

    rows = (
        with_feature_vector(games, FEATURES)
        .orderBy(F.xxhash64(F.lit(SEED), "game_no"))
        .collect()
    )
    feature_matrix = np.float32([row.features for row in rows])
    labels = np.array([row[LABEL] for row in rows])
    assert (
        set(in_memory_importance) == set(table_backed_importance) == set(FEATURES.names)
    )
    for i, name in enumerate(FEATURES.names):
        permuted = feature_matrix.copy()
        permuted[:, i] = np.roll(feature_matrix[:, i], 1)
        expected = (
            i,
            *(
                reference_metrics(model, permuted, labels)
                - reference_metrics(model, feature_matrix, labels)
            ),
        )
        assert in_memory_importance[name][1:5] == pytest.approx(expected, abs=1e-12)
        assert table_backed_importance[name][1:5] == pytest.approx(expected, abs=1e-12)
