import math

import numpy as np
import pytest

from courtcast.operators.drift import feature_drift
from courtcast.operators.features import FeatureSet
from courtcast.queries import features
from tests.support import assert_same_rows, make_df, measure_shuffle_bytes


def reference_drift(train, matchup):
    samples = [np.array(values, dtype=float) for values in (train, matchup)]
    null_rates = [
        float(np.isnan(values).mean()) if len(values) else None for values in samples
    ]
    non_null = [
        np.sort([round(v, 9) for v in values[~np.isnan(values)].tolist()])
        for values in samples
    ]
    baseline, current = non_null
    out_of_range = ks_distance = None
    if len(baseline) and len(current):
        out_of_range = int(((current < baseline[0]) | (current > baseline[-1])).sum())
        cdfs = [
            np.searchsorted(sample, np.concatenate(non_null), "right") / len(sample)
            for sample in non_null
        ]
        ks_distance = float(np.abs(cdfs[0] - cdfs[1]).max())

    deciles = [
        baseline[math.ceil(k * len(baseline) / 10) - 1]
        for k in range(1, 10)
        if len(baseline)
    ]
    histograms = [
        np.append(
            np.bincount(np.searchsorted(deciles, sample), minlength=10),
            np.isnan(values).sum(),
        )
        for sample, values in zip(non_null, samples, strict=True)
    ]
    baseline_freq, current_freq = (
        (counts + 0.5) / (counts.sum() + 5.5) for counts in histograms
    )
    psi = ((current_freq - baseline_freq) * np.log(current_freq / baseline_freq))[
        sum(histograms) > 0
    ].sum()
    return *null_rates, out_of_range, ks_distance, float(psi)


def assert_matches_reference(drift, train, matchups, names):
    train, matchups = train.toPandas(), matchups.toPandas()
    assert_same_rows(
        drift.collect(), [(n, *reference_drift(train[n], matchups[n])) for n in names]
    )


@pytest.mark.usefixtures("many_partitions")
def test_matchup_drift_matches_reference(spark, odd_dir):
    required_cols = ["home_team_win_pct", "away_team_win_pct"]
    matchups = features.matchup_features(spark, odd_dir).dropna(subset=required_cols)
    train = features.training_features(spark, odd_dir)
    drift = features.feature_drift(spark, odd_dir)
    assert_matches_reference(drift, train, matchups, FeatureSet().names)


@pytest.mark.parametrize(
    ("train_rows", "matchup_rows"), [(3, 2), (0, 2), (3, 0), (0, 0)]
)
def test_drift_handles_empty_tables_and_all_null_columns(
    spark, train_rows, matchup_rows
):
    feature_set = FeatureSet(stats=())
    schema = dict.fromkeys(feature_set.names, "double")
    train = make_df(
        spark, schema, [{"home_rest_days": 1.0, "home_team_sos": 0.5}] * train_rows
    )
    matchups = make_df(
        spark, schema, [{"home_rest_days": 2.0, "away_team_sos": 0.5}] * matchup_rows
    )
    assert_matches_reference(
        feature_drift(train, matchups, feature_set), train, matchups, feature_set.names
    )


def test_drift_shuffles_each_value_once(spark):
    feature_set = FeatureSet(stats=())
    random_exprs = [
        f"rand({seed}) AS {name}" for seed, name in enumerate(feature_set.names)
    ]
    df = spark.range(0, 5000, 1, 1).selectExpr(*random_exprs)
    drift, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: feature_drift(df, df, feature_set).collect()
    )
    assert {row.ks_distance for row in drift} == {0.0}
    assert shuffle_bytes < 2 * 10 * 5000 * len(feature_set.names)
