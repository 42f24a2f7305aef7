"""Tests for the shuffle usage of forests too large for driver memory, using synthetic games."""

import time
from pathlib import Path

import numpy as np
import pytest

from courtcast.learning import branches
from courtcast.learning.fitting import GrowthLimits, fit_model
from courtcast.learning.learners import RandomForest
from courtcast.learning.tree_model import with_probability
from courtcast.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    checkpoint,
    materialize_with_shuffle_cleanup,
)
from tests.support import measure_shuffle_bytes

GAMES, TREES = 6000, 10
SPILL_TO_TABLE_LIMITS = GrowthLimits(driver_bytes=0)


@pytest.fixture(scope="module")
def games(spark):
    features_expr = "transform(sequence(1, 64), n -> hash(id, n) / 2e9) AS features"
    features_df = spark.range(0, GAMES, 1, 1).selectExpr("id AS game_no", features_expr)
    return checkpoint(
        features_df.selectExpr("*", "int(features[0] + randn(1) > 0) AS home_team_won")
    )


@pytest.mark.parametrize("features", [1, 8, 13, 64])
def test_pack_bins_round_trip(features):
    bins = np.random.default_rng(0).integers(32, size=(99, features), dtype=np.uint8)
    assert (
        branches.unpack_bins(branches.pack_bins(bins).tobytes(), features) == bins
    ).all()


def test_batched_forest_matches_in_memory_scores_with_bounded_shuffle(
    spark, games, monkeypatch
):
    non_finite_expr = "transform(features, x -> CASE WHEN x > 0.9 THEN double('NaN') WHEN x > 0.8 THEN "
    non_finite_expr += "double('inf') WHEN x < -0.9 THEN double('-inf') ELSE x END)"
    non_finite_df = games.filter("game_no < 50").selectExpr(
        "game_no", non_finite_expr, "home_team_won"
    )
    scoring_df = games.union(non_finite_df).union(non_finite_df)

    def collect_scores(model):
        return sorted(with_probability(scoring_df, model).drop("features").collect())

    expected = collect_scores(fit_model(games, RandomForest(TREES)))
    monkeypatch.setattr(branches, "WAVE_BYTES", 41 * GAMES * 6)
    table_backed_model, training_bytes = measure_shuffle_bytes(
        spark,
        lambda: fit_model(games, RandomForest(TREES), limits=SPILL_TO_TABLE_LIMITS),
    )
    actual, scoring_bytes = measure_shuffle_bytes(
        spark, lambda: collect_scores(table_backed_model)
    )
    assert actual == expected
    assert training_bytes < 64 * GAMES * TREES and scoring_bytes < 64 * GAMES * TREES


def test_materialize_with_shuffle_cleanup_removes_shuffle_files(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    materialized_df = materialize_with_shuffle_cleanup(spark.range(999).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        materialized_df.count() == 999
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )
