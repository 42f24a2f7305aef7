"""Test that wide plans skip whole-stage codegen and that the session config is restored."""

import pytest

from courtcast.learning import binning, fitting
from courtcast.learning.learners import BoostedTrees
from courtcast.sources.scratch import CODEGEN_MAX_FIELDS_KEY, limit_whole_stage_codegen
from tests.support import get_physical_plan, settings


def uses_whole_stage_codegen(spark, num_columns):
    df = spark.range(1).selectExpr(*(f"id + {i}" for i in range(num_columns)))
    return get_physical_plan(df).startswith("*")


def test_codegen_limit_survives_nested_context_and_is_restored_on_error(spark):
    with settings(spark, {CODEGEN_MAX_FIELDS_KEY: "77"}):
        with pytest.raises(InterruptedError), limit_whole_stage_codegen(spark):
            with limit_whole_stage_codegen(spark):
                assert uses_whole_stage_codegen(spark, 10)
            assert not uses_whole_stage_codegen(spark, 40)
            raise InterruptedError
        assert spark.conf.get(CODEGEN_MAX_FIELDS_KEY) == "77"


def test_fit_limits_whole_stage_codegen_while_reading_features(spark, monkeypatch):
    codegen_states = []

    def quantile_cuts_spy(train_df):
        codegen_states.append(uses_whole_stage_codegen(spark, 40))
        return binning.quantile_cuts(train_df)

    monkeypatch.setattr(fitting, "quantile_cuts", quantile_cuts_spy)
    games = spark.range(20).selectExpr(
        "id game_no", "id % 2 home_team_won", "array(id) features"
    )
    fitting.fit_model(games, BoostedTrees(1, 1))
    assert codegen_states == [False] and uses_whole_stage_codegen(spark, 40)
