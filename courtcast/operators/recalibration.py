"""Isotonic recalibration: a monotonic mapping from predicted probabilities to observed rates."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.kernels import pool_adjacent_violators
from courtcast.operators.joins import skew_join
from courtcast.operators.ordering import SLICE_COLUMN, SlicedWindow
from courtcast.schemas import LABEL, PROB
from courtcast.sources.scratch import materialize

SLICES_PER_MERGE = 32
SLICE_ROWS = 200_000


def isotonic_calibration(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    slices_per_merge: int = SLICES_PER_MERGE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each distinct probability with its `cases`, `home_wins` and `calibrated_prob`.

    Fits the non-decreasing function of the probability that minimises squared error. Pool adjacent
    violators (PAVA) gives the same result in any merge order, so each slice is pooled on its own,
    then the much smaller sets of pools from adjacent slices are merged in a tree reduction.
    """
    points = predictions.groupBy(*group_cols, PROB).agg(
        F.count("*").alias("cases"), F.sum(LABEL).alias("home_wins")
    )
    sliced = SlicedWindow(group_cols, [PROB]).slice(points, slice_rows)
    max_slice_id = sliced.agg(F.max(SLICE_COLUMN)).first()[0] or 0
    return _calibrate(sliced, group_cols, max_slice_id, slices_per_merge).drop(
        SLICE_COLUMN
    )


def _calibrate(
    points: DataFrame, group_cols: Sequence[str], max_slice_id: int, fan_in: int
) -> DataFrame:
    def assign_pools(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(PROB)
        pool_starts = pool_adjacent_violators(
            pdf["cases"].to_numpy(), pdf["home_wins"].to_numpy()
        )
        return pdf.assign(pool=pdf[PROB].to_numpy()[pool_starts])

    schema = points.withColumn("pool", F.col(PROB)).schema
    pooled_points = materialize(
        points.groupBy(*group_cols, SLICE_COLUMN).applyInPandas(assign_pools, schema)
    )
    pools = pooled_points.groupBy(
        *group_cols,
        F.floor(F.col(SLICE_COLUMN) / fan_in).alias(SLICE_COLUMN),
        F.col("pool").alias(PROB),
    ).agg(*(F.sum(name).alias(name) for name in ("cases", "home_wins")))

    if max_slice_id == 0:
        fitted = pools.withColumn(
            "calibrated_prob", F.col("home_wins") / F.col("cases")
        )
    else:
        fitted = _calibrate(pools, group_cols, max_slice_id // fan_in, fan_in)
    rates = fitted.select(*group_cols, F.col(PROB).alias("pool"), "calibrated_prob")
    return skew_join(pooled_points, rates, [*group_cols, "pool"], "inner").drop("pool")
