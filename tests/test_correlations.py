import numpy as np
import pytest

from courtcast.operators.correlations import pairwise_correlations
from tests.support import collect_by_key, make_df

FEATURE_NAMES = ["z", "a", "huge", "flat", "unknown"]
FEATURE_SCHEMA = dict.fromkeys(FEATURE_NAMES, "double") | {"copies": "bigint"}


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 5)).cumsum(axis=1) + [0, 0, 1e7, 0, np.nan]
    values[rng.random(values.shape) < 0.2] = np.nan
    values[~np.isnan(values[:, 0]), 3] = 2.0
    weights = rng.integers(1, 4, size=300)
    rows = [
        (*np.where(np.isnan(row), None, row), n)
        for row, n in zip(values, weights, strict=True)
    ]
    result_df = pairwise_correlations(
        make_df(spark, FEATURE_SCHEMA, rows).repartition(5), FEATURE_NAMES
    )

    actual = collect_by_key(result_df, "feature_a", "feature_b")
    repeated = values.repeat(weights, axis=0)
    assert len(actual) == 10
    for (first, second), row in actual.items():
        pair = repeated[:, [FEATURE_NAMES.index(first), FEATURE_NAMES.index(second)]]
        pair = pair[~np.isnan(pair).any(axis=1)]
        assert FEATURE_NAMES.index(first) < FEATURE_NAMES.index(
            second
        ) and row.games == len(pair)
        if second == "unknown" or (first, second) == ("z", "flat"):
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-8)


def test_empty_input_returns_all_feature_pairs(spark):
    rows = pairwise_correlations(
        make_df(spark, FEATURE_SCHEMA, []), FEATURE_NAMES
    ).collect()
    assert [row[2:] for row in rows] == [(0, None)] * 10
