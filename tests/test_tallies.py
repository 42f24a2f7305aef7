"""Test multi-column running counts and ROC AUCs on synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators.tallies import roc_aucs, running_counts
from tests.support import assert_same_rows, make_df, pairwise_auc, measure_shuffle_bytes


@pytest.mark.parametrize("slice_rows", [300, 10**6])
def test_running_counts_are_exact_across_slices_and_tasks(spark, slice_rows):
    rows = [
        (
            [n * 7 % 101 / 4, None if n % 3 else float(n % 2), None],
            n % 5 < 2,
            1 + n % 4 * 2**33,
        )
        for n in range(2000)
    ]
    df = make_df(
        spark, {"xs": "array<double>", "second": "boolean", "copies": "bigint"}, rows
    )

    def count_by_group(col_idx, subset):
        return [
            sum(
                weight
                for xs, group, weight in rows
                if group == g and xs[col_idx] in subset
            )
            for g in (0, 1)
        ]

    expected = []
    for col_idx in range(3):
        values = {xs[col_idx] for xs, _, _ in rows}
        non_null = values - {None}
        for value in values:
            at_or_below = {x for x in non_null if value is not None and x <= value}
            counts = (
                n
                for subset in ({value}, at_or_below, non_null)
                for n in count_by_group(col_idx, subset)
            )
            expected.append((col_idx, value, *counts))
    actual = running_counts(
        df.repartition(3), F.col("xs"), F.col("second"), "ab", slice_rows
    )
    assert_same_rows(actual.collect(), expected)


def test_multi_column_aucs_have_low_shuffle_overhead(spark):
    probs_expr = (
        "transform(sequence(1, 20), n -> hash(id, n) / 5e9 + id % 2 * n / 99) AS probs"
    )
    predictions = spark.range(0, 3000, 1, 2).selectExpr(
        "int(id % 2) AS home_team_won", probs_expr
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: roc_aucs(predictions, F.col("probs")).collect()
    )
    labels, probs = zip(*predictions.collect(), strict=True)
    assert_same_rows(
        actual, enumerate(pairwise_auc(column, labels) for column in np.array(probs).T)
    )
    assert 0 < shuffle_bytes < 12 * 20 * 3000
