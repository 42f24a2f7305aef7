import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from courtcast.learning.blending import blend_top_forecasters
from courtcast.operators import curves, metrics
from courtcast.operators.bootstrap import confidence_intervals
from courtcast.operators.forecasters import forecast_cases, monthly_auc
from courtcast.operators.recalibration import isotonic_calibration
from courtcast.operators.summaries import BENCHMARK_COLUMNS
from courtcast.queries import features, forecasts, profiles, sql_parts
from courtcast.schemas import FORECAST_SCHEMA
from courtcast.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    collect_by_key,
    cases,
    make_df,
    reference_isotonic_fit,
    pairwise_auc,
    run_sql,
    settings,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def eight_cases(spark):
    return cases(
        spark, [0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 0.95, 1.0], [0, 0, 1, 0, 1, 1, 0, 1]
    )


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return forecast_cases(read_dataset(spark, odd_dir, "outside_forecasts"))


def test_metrics_match_hand_computed_values(eight_cases):
    row = curves.classification_metrics(eight_cases).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (2, 2, 1, 3)
    actual = (row.accuracy, row.brier, row.log_loss, row.roc_auc)
    assert actual == pytest.approx((0.625, 0.2490625, 0.756004, 0.71875), abs=1e-6)


def test_metrics_are_zero_or_null_for_empty_input(eight_cases):
    assert set(curves.classification_metrics(eight_cases.limit(0)).first()) == {0, None}


def test_probability_of_one_is_excluded_from_calibration_but_not_histogram(eight_cases):
    def get_nonzero_counts(binned):
        return {row.bin: row.cases for row in binned.collect() if row.cases}

    assert get_nonzero_counts(metrics.calibration_bins(eight_cases)) == {
        0: 1,
        1: 1,
        2: 1,
        5: 2,
        6: 1,
        9: 1,
    }
    histogram = get_nonzero_counts(metrics.probability_histogram(eight_cases))
    assert histogram == {0: 1, 2: 1, 5: 1, 10: 2, 13: 1, 18: 1, 19: 1}


def test_classification_report_matches_known_confusion_matrix(spark):
    counts = {(0.2, 0): 262, (0.8, 0): 134, (0.2, 1): 71, (0.8, 1): 516}
    scored = cases(
        spark, *zip(*(case for case, count in counts.items() for _ in range(count)))
    )
    report = {
        row[0]: row[1:] for row in metrics.classification_report(scored).collect()
    }
    assert report == {
        "0": pytest.approx((0.7868, 0.6616, 0.7188, 396), abs=5e-5),
        "1": pytest.approx((0.7938, 0.8790, 0.8343, 587), abs=5e-5),
        "accuracy": pytest.approx((None, None, 0.7915, 983), abs=5e-5),
        "macro avg": pytest.approx((0.7903, 0.7703, 0.7765, 983), abs=5e-5),
        "weighted avg": pytest.approx((0.7910, 0.7915, 0.7878, 983), abs=5e-5),
    }


def test_roc_thinning_drops_collinear_points_across_partitions(spark):
    separable_df = cases(spark, np.arange(40) / 40, [0] * 20 + [1] * 20)
    points = (
        curves.roc_curve(separable_df).orderBy("point_no").select("fp", "tp").collect()
    )
    assert points == [(0, 0), (0, 1), (0, 20), (20, 20)]
    assert curves.roc_curve(separable_df, thin=False).count() == 41


@pytest.mark.parametrize(
    "name", ["roc_auc", "roc_curve", "precision_recall_curve", "probability_vs_margin"]
)
def test_rank_metrics_are_exact_when_forecasters_span_partitions(spark, odd_dir, name):
    _, expected = run_sql(odd_dir, getattr(forecasts, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(forecasts, name)(spark, odd_dir).collect(), expected)


def test_recalibration_matches_isotonic_fit_regardless_of_merge_fan_in(
    spark, odd_dir, published
):
    query = "SELECT forecaster, p, count(*), sum(y) FROM cases GROUP BY ALL ORDER BY p"
    points_by_forecaster = defaultdict(list)
    for point in run_sql(odd_dir, f"WITH {sql_parts.FORECAST_OUTCOMES_CTE} {query}")[1]:
        points_by_forecaster[point[0]].append(point)
    expected = []
    for points in points_by_forecaster.values():
        fit = reference_isotonic_fit(
            [point[2] for point in points], [point[3] for point in points]
        )
        expected += [
            (*point, float(value)) for point, value in zip(points, fit, strict=True)
        ]

    assert_same_rows(
        forecasts.recalibrate_forecasts(spark, odd_dir).collect(), expected
    )
    pairwise = isotonic_calibration(
        published, ["forecaster"], slices_per_merge=2, slice_rows=50
    )
    assert_same_rows(pairwise.collect(), expected)


def test_monthly_auc_is_within_tolerance_even_when_scores_share_one_bin(
    spark, published
):
    low_variance_rows = [
        (n, "timid", "g", datetime(2024, 1 + n % 3, 1), 0.5 + n * 1e-9, n, 25)
        for n in range(60)
    ]
    all_cases = published.unionByName(
        forecast_cases(make_df(spark, FORECAST_SCHEMA, low_variance_rows))
    )
    by_month = defaultdict(list)
    for row in all_cases.collect():
        month = row.issued_at.date().replace(day=1)
        by_month[row.forecaster, month].append((row.home_win_prob, row.home_team_won))

    estimates = collect_by_key(monthly_auc(all_cases), "forecaster", "month_start")
    assert estimates.keys() == by_month.keys()
    for (name, month), row in estimates.items():
        cumulative = [
            c
            for (n, m), group in by_month.items()
            if n == name and m <= month
            for c in group
        ]
        assert row.cases == len(by_month[name, month])
        assert row.month_auc == pytest.approx(
            pairwise_auc(*zip(*by_month[name, month])), abs=0.004
        )
        assert row.running_auc == pytest.approx(
            pairwise_auc(*zip(*cumulative)), abs=0.004
        )


def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(spark):
    rng = np.random.default_rng(2)
    probs = rng.random(300).round(2)
    labels = (rng.random(300) < probs).astype(int)

    def compute_metrics(p, y):
        return [np.mean((p >= 0.5) == y), np.mean((p - y) ** 2), pairwise_auc(p, y)]

    resampled = np.array(
        [
            compute_metrics(probs[i], labels[i])
            for i in rng.integers(300, size=(2000, 300))
        ]
    )
    intervals = collect_by_key(
        confidence_intervals(cases(spark, probs, labels), slice_rows=10), "metric"
    )
    names = ("accuracy", "brier", "roc_auc")
    for name, exact, values in zip(
        names, compute_metrics(probs, labels), resampled.T, strict=True
    ):
        row = intervals[name]
        assert (row.cases, row.estimate) == pytest.approx((300, exact))
        bounds = np.percentile(values, [2.5, 97.5])
        assert [row.ci_low, row.ci_high] == pytest.approx(bounds, abs=values.std() / 2)

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = confidence_intervals(
            cases(spark, probs, labels)
        ).collect()
    assert_same_rows(single_partition_rows, intervals.values())


def test_confidence_intervals_require_both_classes(spark, odd_dir):
    _, aucs = run_sql(
        odd_dir, f"SELECT forecaster, roc_auc FROM ({forecasts.ROC_AUC_SQL})"
    )
    non_null_aucs = [row for row in aucs if row[1] is not None]
    rows = forecasts.metric_confidence_intervals(spark, odd_dir).collect()
    assert len(rows) == 3 * len(non_null_aucs) < 3 * len(aucs)
    assert_same_rows(
        [(r.forecaster, r.estimate) for r in rows if r.metric == "roc_auc"],
        non_null_aucs,
    )


def test_blend_matches_l2_regularized_logistic_regression(spark, small_dir):
    (blend,) = forecasts.logistic_blender(spark, small_dir).collect()
    _, top_forecasters = run_sql(
        small_dir,
        f"""WITH {sql_parts.FORECAST_OUTCOMES_CTE} SELECT forecaster FROM cases
        GROUP BY ALL ORDER BY count(DISTINCT forecast_id) DESC LIMIT 2""",
    )
    assert [(blend.forecaster_a,), (blend.forecaster_b,)] == top_forecasters
    _, joined_rows = run_sql(
        small_dir,
        f"""WITH {sql_parts.FORECAST_OUTCOMES_CTE}, calls AS (
            SELECT DISTINCT ON (forecaster, game_id) * FROM cases ORDER BY forecast_id DESC)
        SELECT 1, a.p, b.p, a.y FROM calls a JOIN calls b USING (game_id)
        WHERE a.forecaster = '{blend.forecaster_a}' AND b.forecaster = '{blend.forecaster_b}'""",
    )
    inputs = np.array(joined_rows)[:, :3]
    labels = np.array(joined_rows)[:, 3]
    weights = np.zeros(3)
    penalty = np.diag([0.0, 1.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * p * (1 - p)) @ inputs + penalty
        weights -= np.linalg.solve(hessian, inputs.T @ (p - labels) + penalty @ weights)
    loss = -np.mean(np.log(np.where(labels == 1, p, 1 - p)))
    assert blend[2:] == pytest.approx((len(joined_rows), *weights, loss), abs=1e-3)


@pytest.mark.parametrize("names", ["aa", "ab"], ids=["one forecaster", "one outcome"])
def test_blend_requires_two_forecasters_and_both_classes(spark, names):
    rows = [
        (n, name, "g", datetime(2024, 1, 1), 0.6, 2, 1) for n, name in enumerate(names)
    ]
    assert blend_top_forecasters(
        forecast_cases(make_df(spark, FORECAST_SCHEMA, rows))
    ).isEmpty()


def test_data_leakage_inflates_baseline_auc(spark, small_dir):
    report = collect_by_key(features.leakage_report(spark, small_dir), "profiles")
    _, scored = run_sql(
        small_dir,
        f"""SELECT {sql_parts.baseline_probability_sql("home_", "away_", context=True)}, home_team_won
        FROM ({features.PREGAME_FEATURES_SQL})""",
    )
    assert report["pregame"].games == report["whole_table"].games == len(scored)
    assert report["pregame"].roc_auc == pytest.approx(pairwise_auc(*zip(*scored)))
    assert report["pregame"].roc_auc < report["whole_table"].roc_auc


def test_season_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    columns, rows = run_sql(
        odd_dir, f"WITH {sql_parts.DATED_BOX_SCORES_CTE} FROM dated"
    )
    values = defaultdict(list)
    for row in (dict(zip(columns, row, strict=True)) for row in rows):
        for name in BENCHMARK_COLUMNS:
            if row[name] is not None and math.isfinite(row[name]):
                values[row["season"], name].append(row[name])

    quantiles = collect_by_key(
        profiles.approx_stat_quantiles(spark, odd_dir), "season", "statistic", "pct"
    )
    assert len(quantiles) == 5 * len(values)
    for (season, name, pct), row in quantiles.items():
        observed = np.array(values[season, name])
        assert row.known == len(observed) and row.stat_value in observed
        assert (observed < row.stat_value).sum() <= (pct / 100 + 0.001) * len(
            observed
        ) + 1
        assert (observed <= row.stat_value).sum() >= (pct / 100 - 0.001) * len(
            observed
        ) - 1
