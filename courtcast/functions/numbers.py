"""Numeric expressions that return null instead of an error or NaN for undefined results."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null.

    Spark sorts NaN above every number and propagates it through sums, so treat it as missing.
    """
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def difference(left: str, right: str) -> Column:
    """Compute `left - right` as a double to avoid integer overflow."""
    return F.col(left).cast("double") - F.col(right)


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def row_weight(df: DataFrame) -> Column:
    """Return each row's frequency weight: the `copies` column if present, otherwise 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("long")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group's non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(col_name) < F.max(col_name)


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
