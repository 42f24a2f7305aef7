"""Test resuming interrupted fits from snapshots, using synthetic games."""

from contextlib import contextmanager
from unittest import mock

import pytest

from courtcast.learning import fitting, levels
from courtcast.learning.binning import FitSpec
from courtcast.learning.fitting import GrowthLimits, fit_models
from courtcast.learning.learners import BoostedTrees, RandomForest
from courtcast.learning.snapshots import SnapshotConfig
from courtcast.learning.stacking import BOOSTED_PROB, FOREST_PROB
from courtcast.plans.train import TrainingOptions, train
from courtcast.sources.scratch import checkpoint
from tests.support import stop_before_commit

STUMP_FITS = [FitSpec(BoostedTrees(2, 1))]


@pytest.fixture(scope="module")
def games(spark):
    features_df = spark.range(0, 600, 1, 1).selectExpr(
        "id", "array(rand(1), rand(2)) AS features"
    )
    label_expr = "int(features[0] + features[1] + rand(3) > 1.5) AS home_team_won"
    return checkpoint(features_df.selectExpr("id AS game_no", "features", label_expr))


@contextmanager
def counted_passes(stop_after=None):
    def choose_splits_or_interrupt(*args):
        if splits_spy.call_count - 1 == stop_after:
            raise InterruptedError
        return levels.choose_splits(*args)

    with mock.patch.object(
        fitting, "choose_splits", side_effect=choose_splits_or_interrupt
    ) as splits_spy:
        yield splits_spy


def nodes(models):
    return [[tree.tolist() for tree in model.trees] for model in models]


def test_fit_interrupted_twice_skips_saved_passes_and_matches_uninterrupted_fit(
    games, tmp_path
):
    fits = [
        FitSpec(BoostedTrees(6, 2, row_share=0.8), "game_no % 5 > 0"),
        FitSpec(RandomForest(2)),
    ]
    snapshot_config = SnapshotConfig(str(tmp_path), seconds=0)
    with counted_passes() as uninterrupted_spy:
        expected = fit_models(games, fits)

    with counted_passes(stop_after=3), pytest.raises(InterruptedError):
        fit_models(games, fits, progress=snapshot_config)
    with stop_before_commit(tmp_path):
        fit_models(games, fits, progress=snapshot_config)
    with counted_passes() as resumed_spy:
        resumed = fit_models(
            games, fits, limits=GrowthLimits(task_rows=150), progress=snapshot_config
        )
    assert resumed_spy.call_count == uninterrupted_spy.call_count - 3
    assert nodes(resumed) == nodes(expected)


def test_fit_resumes_only_when_data_and_settings_match(games, tmp_path):
    def run_fit(df, fits=STUMP_FITS, seed=1):
        with counted_passes() as splits_spy:
            models = fit_models(
                df, fits, seed, progress=SnapshotConfig(str(tmp_path), seconds=0)
            )
        return splits_spy.call_count, nodes(models)

    _, initial_nodes = run_fit(games)
    assert (
        run_fit(games, seed=2)[0]
        == run_fit(games, [FitSpec(BoostedTrees(2, 1, 0.5))])[0]
        == 2
    )
    assert run_fit(games) == (0, initial_nodes)
    flipped_label_expr = (
        "if(game_no = 7, 1 - home_team_won, home_team_won) AS home_team_won"
    )
    assert run_fit(games.selectExpr("game_no", "features", flipped_label_expr))[0] == 2


def test_short_fit_writes_no_snapshot(games, tmp_path):
    fit_models(games, STUMP_FITS, progress=SnapshotConfig(str(tmp_path)))
    assert not list(tmp_path.iterdir())
