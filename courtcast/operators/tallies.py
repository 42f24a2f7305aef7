"""Exact cumulative counts of two classes over many columns, using a single compact shuffle.

A `SlicedWindow` shuffles one row per value three times. Here each task sorts a batch of rows and
emits the distinct values in each slice of a column as one packed array. Each record also includes
the batch's counts below that slice and its totals, so no offsets need propagating between slices.
"""

import itertools
import math
import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import row_weight
from courtcast.functions.records import Record, rebatch, map_to_records, iter_records
from courtcast.schemas import LABEL, SEED
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

SLICE_ROWS = 1_000_000

_BLOCK_ROWS = 50_000
_SAMPLE_FRACTION = 0.01
_COUNT_COLUMN_TEMPLATES = ("{}", "{}_so_far", "all_{}_so_far")
_SLICE_KEYS = ("slot", "slice")
_PARTIAL_COUNTS_SCHEMA = (
    "slot int, slice int, values binary, counts binary, totals binary"
)


def running_counts(
    df: DataFrame,
    values: Column,
    is_second_class: Column,
    classes: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return cumulative class counts per array index (`slot`) and distinct `value`, including null.

    The arrays in `values` must have equal length. For each of the two `classes`, `<name>` counts
    the rows with that value, `<name>_so_far` those with a value less than or equal to it, and
    `all_<name>_so_far` those with any non-null value. Rows are weighted by `copies`. The input is
    read twice: a sample determines the slice boundaries, which do not affect the result.
    """
    weighted_df = df.select(
        values.cast("array<double>"), is_second_class, row_weight(df).cast("long")
    )
    weighted_df = weighted_df.toDF("values", "is_second", "copies")
    boundaries = _compute_slice_boundaries(
        df.sample(_SAMPLE_FRACTION, SEED).select(values.alias("values")), slice_rows
    )
    count_columns = [
        template.format(name)
        for template in _COUNT_COLUMN_TEMPLATES
        for name in classes
    ]

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in rebatch(batches, _BLOCK_ROWS):
            yield from _pieces(batch, boundaries)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, partials in itertools.groupby(
            iter_records(batches), operator.itemgetter(*_SLICE_KEYS)
        ):
            yield pa.record_batch(
                _merge_partial_counts(list(partials)), ["slot", "value", *count_columns]
            )

    return (
        map_to_records(weighted_df, compute_partial_counts, _PARTIAL_COUNTS_SCHEMA)
        .repartition(get_shuffle_partitions(df.sparkSession), *_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
        .mapInArrow(
            merge_counts,
            ", ".join(
                ["slot int, value double", *(f"{n} long" for n in count_columns)]
            ),
        )
    )


def roc_aucs(scored_df: DataFrame, probabilities: Column) -> DataFrame:
    """Return `roc_auc` for each `slot` of a probability array, or null if a class is absent."""
    counts_df = running_counts(
        scored_df, probabilities, F.col(LABEL) == 1, ("losses", "wins")
    )
    concordant_pairs = F.sum(
        F.col("wins") * (F.col("losses_so_far") - F.col("losses") / 2)
    )
    total_pairs = F.sum("wins").cast("double") * F.sum("losses")
    return counts_df.groupBy("slot").agg(
        F.try_divide(concordant_pairs, total_pairs).alias("roc_auc")
    )


def _compute_slice_boundaries(
    sample_df: DataFrame, slice_rows: int
) -> dict[int, np.ndarray]:
    """Estimate the values at which a new slice begins, for each slot."""
    sample_df = materialize(sample_df)
    num_slices = math.ceil(sample_df.count() / _SAMPLE_FRACTION / slice_rows)
    if num_slices < 2:
        return {}
    quantiles = F.percentile_approx(
        "col", [i / num_slices for i in range(1, num_slices)]
    )
    quantiles_df = (
        sample_df.select(F.posexplode("values")).dropna().groupBy("pos").agg(quantiles)
    )
    return {slot: np.unique(boundaries) for slot, boundaries in quantiles_df.collect()}


def _sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the per-class sum of `counts` for each."""
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    sums = np.zeros((2, len(distinct_values)), np.int64)
    for class_sums, class_counts in zip(sums, counts.T, strict=True):
        np.add.at(class_sums, inverse_indices, class_counts)
    return distinct_values, sums.T


def _pieces(
    batch: pa.RecordBatch, boundaries: dict[int, np.ndarray]
) -> Iterator[Record]:
    """Yield a batch's partial counts for every slot and slice.

    `totals` holds the class counts of values below the slice, of all non-null values, and of nulls.
    """
    flat_values = batch["values"].flatten()
    is_second_class = batch["is_second"].to_numpy(zero_copy_only=False)
    values, is_valid = (
        array.to_numpy(zero_copy_only=False).reshape(len(batch), -1).T
        for array in (flat_values, flat_values.is_valid())
    )
    weights = (
        np.column_stack([~is_second_class, is_second_class])
        * batch["copies"].to_numpy()[:, None]
    )
    total_counts = weights.sum(axis=0)
    for slot, valid_indices in enumerate(map(np.flatnonzero, is_valid)):
        distinct_values, counts = _sum_counts_by_value(
            values[slot, valid_indices], weights.take(valid_indices, axis=0)
        )
        prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        offsets = [
            0,
            *np.searchsorted(distinct_values, boundaries.get(slot, [])),
            len(distinct_values),
        ]
        for slice_id, (start, end) in enumerate(itertools.pairwise(offsets)):
            null_counts = (total_counts - prefix_sums[-1]) * (slice_id == 0)
            yield {
                "slot": slot,
                "slice": slice_id,
                "values": distinct_values[start:end].tobytes(),
                "counts": counts[start:end].tobytes("F"),
                "totals": np.array(
                    [prefix_sums[start], prefix_sums[-1], null_counts]
                ).tobytes(),
            }


def _merge_partial_counts(partials: Sequence[Record]) -> list[np.ndarray | pa.Array]:
    """Merge one slice's partial counts into the output columns of `running_counts`."""
    totals = sum(np.frombuffer(record["totals"], np.int64) for record in partials)
    counts_below, non_null_counts, null_counts = totals.reshape(3, 2)
    counts = [np.zeros((2, 0), np.int64)]
    for record in partials:
        if num_values := len(record["values"]) // 8:
            packed_counts = np.frombuffer(
                record["counts"], f"u{len(record['counts']) // (2 * num_values)}"
            )
            counts.append(packed_counts.reshape(2, num_values).astype(np.int64))
    values = np.frombuffer(b"".join(record["values"] for record in partials))
    values, counts = _sum_counts_by_value(values, np.hstack(counts).T)
    cumulative_counts, values = counts_below + counts.cumsum(axis=0), pa.array(values)
    if null_counts.any():
        values = pa.concat_arrays([pa.nulls(1, values.type), values])
        counts = np.vstack([null_counts, counts])
        cumulative_counts = np.vstack([counts_below, cumulative_counts])
    slots = np.full(len(values), partials[0]["slot"], np.int32)
    return [
        slots,
        values,
        *counts.T,
        *cumulative_counts.T,
        *(np.full(len(values), total) for total in non_null_counts),
    ]
