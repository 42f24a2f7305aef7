import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.functions import kernels
from courtcast.functions.dates import parse_game_date, get_season
from courtcast.functions.numbers import correlation, finite_or_null
from courtcast.functions.probability import probability_bin
from tests.support import make_df, reference_isotonic_fit, settings


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parses_only_valid_month_first_dates(spark, policy):
    valid = {
        "2/29/2024": (date(2024, 2, 29), 2024),
        "06/30/2024": (date(2024, 6, 30), 2024),
        "7/01/2024": (date(2024, 7, 1), 2025),
    }
    invalid = [
        "2/29/2023",
        "13/1/2024",
        "0/1/2024",
        "1/1/24",
        "1/1/2024\n",
        "2024-01-01",
        "",
        None,
    ]
    date_col = parse_game_date(F.col("text"))
    df = make_df(spark, {"text": "string"}, [(text,) for text in [*valid, *invalid]])
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        parsed = {
            row[0]: row[1:]
            for row in df.select("text", date_col, get_season(date_col)).collect()
        }
    assert parsed == valid | dict.fromkeys(invalid, (None, None))


def test_non_finite_values_become_null(spark):
    df = make_df(
        spark, {"x": "double"}, zip([-2.0, math.nan, math.inf, -math.inf, None])
    )
    assert [row[0] for row in df.select(finite_or_null("x")).collect()] == [
        -2.0,
        *[None] * 4,
    ]


def test_correlation_with_a_constant_is_null(spark):
    df = make_df(
        spark, {"x": "double", "y": "double"}, [(0.1, float(y)) for y in range(30)]
    )
    assert df.repartition(4).agg(correlation("x", "y")).first()[0] is None


@pytest.mark.parametrize("bins", [10, 20])
def test_probability_bins_match_numpy_at_and_near_edges(spark, bins):
    grid = np.arange(101) / 100
    probs = np.concatenate([grid, np.nextafter(grid, 0), np.nextafter(grid, 1)])
    binned = make_df(spark, {"p": "double"}, zip(probs)).select(
        probability_bin(F.col("p"), bins)
    )
    expected = np.searchsorted(np.linspace(0, 1, bins + 1), probs, side="right") - 1
    assert [row[0] for row in binned.collect()] == expected.tolist()


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 4)), min_size=1, max_size=12)
)
def test_pool_adjacent_violators_matches_reference_isotonic_fit(points):
    wins, losses = np.array(points).T
    starts = kernels.pool_adjacent_violators(wins + losses, wins)
    pooled = [
        wins[starts == s].sum() / (wins + losses)[starts == s].sum() for s in starts
    ]
    assert pooled == pytest.approx(reference_isotonic_fit(wins + losses, wins))


@pytest.mark.parametrize("mean", [1, 3, 400, 10**9])
def test_poisson_samples_have_expected_mean_and_variance(mean):
    samples = kernels.sample_poisson(np.full(100, mean), np.arange(-50, 50), 1000)
    assert samples.mean() == pytest.approx(mean, abs=0.02 * math.sqrt(mean))
    assert samples.var() == pytest.approx(mean, rel=0.03)


def test_poisson_samples_do_not_depend_on_other_rows():
    batched = kernels.sample_poisson(np.array([0, 2, 5]), np.array([7, 8, 9]), 20)
    assert not batched[0].any()
    assert (
        batched[2] == kernels.sample_poisson(np.array([5]), np.array([9]), 20)[0]
    ).all()
