"""Running sums and row numbers over groups that are too large for one task.

A standard window sends a whole group to one task. Here rows are range-partitioned into slices of
similar size, windows run within each slice, and a small table propagates totals across slices.
"""

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A window over range-partitioned groups. `order` must be unique within each group."""

    groups: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame, slice_rows: int | None = None) -> DataFrame:
        """Range-partition the rows and add `SLICE_COLUMN`, which is non-decreasing in sort order.

        The slice count defaults to the session's shuffle partition count. Callers that load a slice
        into memory can pass `slice_rows` to set the approximate number of rows per slice instead.
        Range boundaries are sampled, so the result is materialized to keep them stable downstream.
        """
        if slice_rows is None:
            partitioned = df.repartitionByRange(*self.groups, *self.order)
        else:
            materialized = materialize(df)
            num_slices = max(1, math.ceil(materialized.count() / slice_rows))
            partitioned = materialized.repartitionByRange(
                num_slices, *self.groups, *self.order
            )
        return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def running_sums(self, sliced: DataFrame, **measures: Column) -> DataFrame:
        """Add each measure's running sum as `<name>` and its group total as `all_<name>`."""
        slice_totals = sliced.groupBy(*self.groups, SLICE_COLUMN).agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )
        prior_window = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = _with_unbounded_frame(self._within_slice())

        cross_slice, sums = {}, {}
        for name, measure in measures.items():
            offset_col = f"_before_{name}"
            total_col = f"_total_{name}"
            cross_slice[offset_col] = F.sum(name).over(prior_window)
            cross_slice[total_col] = F.sum(name).over(
                _with_unbounded_frame(self._across_slices())
            )
            sums[name] = F.zeroifnull(offset_col) + F.sum(measure).over(running_window)
            sums[f"all_{name}"] = F.coalesce(
                total_col, F.sum(measure).over(slice_window)
            )
        return (
            self._carry(sliced, slice_totals, cross_slice)
            .withColumns(sums)
            .drop(*cross_slice)
        )

    def look_ahead(self, sliced: DataFrame, value: Column) -> DataFrame:
        """Add `is_first` and `next_value`, the group's next `value`. `value` must be non-null."""
        row_number = F.row_number().over(self._within_slice())
        first_rows = top_n_per_group(
            sliced, [*self.groups, SLICE_COLUMN], self.order, 1, "_place"
        )
        cross_slice = {
            "_slice_before": F.lag(SLICE_COLUMN).over(self._across_slices()),
            "_value_after": F.lead(value).over(self._across_slices()),
        }
        new_cols = {
            "is_first": (row_number == 1) & F.col("_slice_before").isNull(),
            "next_value": F.coalesce(
                F.lead(value).over(self._within_slice()), "_value_after"
            ),
        }
        return (
            self._carry(sliced, first_rows, cross_slice)
            .withColumns(new_cols)
            .drop(*cross_slice)
        )

    def accumulate(self, df: DataFrame, **measures: Column) -> DataFrame:
        """Compute `running_sums` for a DataFrame that has not been sliced yet."""
        return self.running_sums(self.slice(df), **measures).drop(SLICE_COLUMN)

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group as `output_col`."""
        return self.accumulate(df, **{output_col: F.lit(1)}).drop(f"all_{output_col}")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(SLICE_COLUMN)

    def _carry(
        self, df: DataFrame, per_slice: DataFrame, values: dict[str, Column]
    ) -> DataFrame:
        """Join the cross-slice `values` to each row; they are null for single-slice groups.

        At most one group spans each boundary, so the broadcast has at most two rows per slice.
        """
        keys = (*self.groups, SLICE_COLUMN)
        slice_lookup = (
            per_slice.withColumns(values)
            .withColumn(
                "_slices",
                F.count("*").over(_with_unbounded_frame(self._across_slices())),
            )
            .filter(F.col("_slices") > 1)
            .select(*(F.col(key).alias(f"_of_{key}") for key in keys), *values)
        )
        conditions = (F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys)
        # Keep one slice per task; hash partitioning could put several in the same partition.
        repartitioned = df.repartitionById(
            get_shuffle_partitions(df.sparkSession), SLICE_COLUMN
        )
        joined = repartitioned.join(
            F.broadcast(slice_lookup),
            functools.reduce(operator.and_, conditions),
            "left",
        )
        return joined.drop(*(f"_of_{key}" for key in keys))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit within each task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
