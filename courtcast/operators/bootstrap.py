"""Bootstrap confidence intervals for accuracy, Brier score and ROC AUC."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.kernels import sample_poisson
from courtcast.functions.probability import THRESHOLD
from courtcast.operators.curves import class_counts
from courtcast.operators.ordering import SLICE_COLUMN, SlicedWindow
from courtcast.schemas import PROB, SEED

NUM_RESAMPLES = 400
SLICE_ROWS = 50_000

_SUM_COLUMNS = ("positives", "negatives", "correct", "squared_error", "ordered_pairs")
_BATCH_ROWS = 1024


def confidence_intervals(
    cases: DataFrame,
    by: Sequence[str] = (),
    num_resamples: int = NUM_RESAMPLES,
    confidence_level: float = 0.95,
    seed: int = SEED,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the exact `estimate` and its `ci_low` and `ci_high` bounds per group and metric.

    Groups without both classes are omitted. Uses the Poisson bootstrap, in which n identical cases
    appear Poisson(n) times in a resample. The draws depend only on the seed and the cases. Rows are
    never replicated: each slice of the distinct probabilities yields one row of sums per resample.
    """
    sliced = SlicedWindow(by, [PROB]).slice(class_counts(cases, by), slice_rows)
    sums = _resample_slices(sliced, by, num_resamples, seed)
    slice_window = Window.partitionBy(*by, "resample").orderBy(SLICE_COLUMN)
    prior_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    num_cases = F.sum("positives") + F.sum("negatives")
    concordant_pairs = F.sum(
        F.col("ordered_pairs") + F.col("positives") * F.col("negatives_below")
    )
    metrics = {
        "accuracy": F.try_divide(F.sum("correct"), num_cases),
        "brier": F.try_divide(F.sum("squared_error"), num_cases),
        "roc_auc": F.try_divide(
            concordant_pairs, F.sum("positives") * F.sum("negatives")
        ),
    }
    per_resample = (
        sums.withColumn(
            "negatives_below", F.zeroifnull(F.sum("negatives").over(prior_window))
        )
        .groupBy(*by, "resample")
        .agg(
            num_cases.cast("long").alias("cases"),
            *(v.alias(name) for name, v in metrics.items()),
        )
        .withColumn("both_classes", F.col("roc_auc").isNotNull())
    )
    resampled_value = F.when(F.col("resample") > 0, F.col("value"))
    return (
        per_resample.unpivot(
            [*by, "resample", "cases", "both_classes"], None, "metric", "value"
        )
        .groupBy(*by, "metric")
        .agg(
            F.min_by("both_classes", "resample").alias("both_classes"),
            F.min_by("cases", "resample").alias("cases"),
            F.min_by("value", "resample").alias("estimate"),
            F.percentile(resampled_value, (1 - confidence_level) / 2).alias("ci_low"),
            F.percentile(resampled_value, (1 + confidence_level) / 2).alias("ci_high"),
        )
        .where("both_classes")
        .drop("both_classes")
    )


def _resample_slices(
    sliced: DataFrame, by: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Compute `_SUM_COLUMNS` per slice and resample. Resample 0 is the original sample."""
    keys = [*by, SLICE_COLUMN]

    def draw_weights(batch: pd.DataFrame, name: str) -> np.ndarray:
        observed = batch[name].to_numpy()
        draws = sample_poisson(
            observed, batch[f"{name}_seed"].to_numpy(), num_resamples
        )
        return np.column_stack([observed, draws])

    def aggregate_slice(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(PROB)
        sums = {name: np.zeros(num_resamples + 1) for name in _SUM_COLUMNS}
        for start in range(0, len(pdf), _BATCH_ROWS):
            batch = pdf.iloc[start : start + _BATCH_ROWS]
            prob = batch[PROB].to_numpy()
            positives = draw_weights(batch, "positives")
            negatives = draw_weights(batch, "negatives")
            negatives_below = (
                sums["negatives"] + negatives.cumsum(axis=0) - negatives / 2
            )
            sums["ordered_pairs"] += (positives * negatives_below).sum(axis=0)
            sums["correct"] += (prob >= THRESHOLD) @ positives + (
                prob < THRESHOLD
            ) @ negatives
            sums["squared_error"] += (1 - prob) ** 2 @ positives + prob**2 @ negatives
            sums["positives"] += positives.sum(axis=0)
            sums["negatives"] += negatives.sum(axis=0)
        key_values = dict(zip(keys, key, strict=True))
        return pd.DataFrame(
            {**key_values, "resample": range(num_resamples + 1), **sums}
        )

    seeds = {
        f"{name}_seed": F.xxhash64(F.lit(seed), F.lit(name), *by, PROB)
        for name in ("positives", "negatives")
    }
    schema = sliced.selectExpr(
        *keys, "0 AS resample", *(f"0D AS {name}" for name in _SUM_COLUMNS)
    ).schema
    return (
        sliced.withColumns(seeds).groupBy(*keys).applyInPandas(aggregate_slice, schema)
    )
