"""Arrow helpers for tasks that consume or produce a few large rows, such as serialized arrays."""

import functools
import gc
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

PACKED_COLUMNS = "batch binary"

_BATCH_BYTES = 1 << 20


def map_to_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields single records. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        buffer, size = [], 0
        for record in func(batches):
            buffer.append(record)
            size += sum(
                len(value) if isinstance(value, bytes) else 8
                for value in record.values()
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[Record]], Record],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Reduce each group to one row that includes its key columns. Group size must be bounded.

    Unlike `applyInArrow`, many groups share one Arrow stream, reducing overhead for small groups.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for _, records in itertools.groupby(
            iter_records(batches), operator.itemgetter(*keys)
        ):
            group = list(records)
            yield {name: group[0][name] for name in keys} | func(group)

    return map_to_records(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        reduce,
        schema,
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `min_rows` to `2 * min_rows - 1` rows. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), min_rows):
            buffer.append(batch.slice(offset, min_rows))
            if sum(map(len, buffer)) >= min_rows:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to one row to speed up repeated reads. See `deserialize_batches`.

    Spark then transfers a few binary values instead of decoding and converting every field.
    """
    return map_to_records(df, pack, PACKED_COLUMNS)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield one record of Arrow IPC bytes per non-empty batch."""
    for batch in filter(len, batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield {"batch": sink.getvalue().to_pybytes()}


def deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore the original Arrow batches from the output of `serialize_batches`."""
    for row in iter_records(batches):
        yield from pa.ipc.open_stream(row["batch"])


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Iterate over the rows of Arrow batches as dictionaries."""
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


@functools.cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run GC after each task, and scanning all modules can take longer than a short task.
    """
    gc.freeze()
