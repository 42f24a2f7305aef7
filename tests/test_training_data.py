"""Test that training checkpoints only the data it needs, without affecting the fitted models."""

from unittest import mock

import pytest

from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.learning.margins import predict_margins
from courtcast.learning.stacking import fit_stack
from courtcast.learning.training_data import build_training_set
from courtcast.operators.features import FeatureSet
from courtcast.operators.profiles import team_profiles
from courtcast.plans import train
from courtcast.sources.datasets import read_dataset

LEARNERS = {"boosted_prob": BoostedTrees(2, 2), "forest_prob": RandomForest(2, 2)}


@pytest.fixture
def rows(spark, odd_dir):
    return read_dataset(spark, odd_dir, "team_games")


@pytest.fixture
def checkpoints(rows):
    df_class = type(rows)
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        yield checkpoint_spy


def test_training_without_tuning_checkpoints_bins_but_not_vectors(
    spark, rows, checkpoints, tmp_path
):
    options = train.TrainingOptions(learners=LEARNERS)
    result = train.train(spark, rows, str(tmp_path), False, options)
    assert [call.args[0].columns for call in checkpoints.call_args_list] == [["batch"]]

    actual = result.model
    expected = fit_stack(build_training_set(result.games), learners=LEARNERS)
    for name in LEARNERS:
        actual_trees, expected_trees = (
            model.base_models[name].trees for model in (actual, expected)
        )
        assert [tree.tolist() for tree in actual_trees] == [
            tree.tolist() for tree in expected_trees
        ]
    assert actual.blender.weights == pytest.approx(expected.blender.weights)


def test_margin_model_checkpoints_only_label_and_base_features(rows, checkpoints):
    predict_margins(rows, team_profiles(rows), trees=1, max_depth=1)
    (call,) = checkpoints.call_args_list
    assert call.args[0].columns == ["point_diff", *FeatureSet().base]
