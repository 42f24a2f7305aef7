"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    Streaming deduplication shuffles all duplicates of a row to one task without partial
    aggregation, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()
