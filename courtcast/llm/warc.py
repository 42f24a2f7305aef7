"""Write web pages to WARC archives, and read archives that may contain segmented records."""

import contextlib
import gzip
import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtcast.llm import warc_format
from courtcast.llm.columns import to_utf8_bytes
from courtcast.llm.warc_format import CorruptRecordError, parse_int_field
from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# Output columns that are copied directly from WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_FIELD_COLUMNS, "http_head", "payload_digest", "error"], pa.string()
    )
    | {"payload": pa.binary(), "segments": pa.int32()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_MEMBER_SCHEMA = pa.schema({"payload": pa.binary()})


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits that cap each file, at 32 MiB of content by default, regardless of page size."""

    chunk_bytes: int = 2048
    segment_bytes: int = 8192
    records_per_file: int = 4096


def write_archives(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to a new directory as individually gzipped records.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes
    a `response`, and the others a `revisit` of it. Null HTML becomes an empty payload, and a null
    URL "about:blank". A page without an ID is always a response, and duplicate rows are all
    written. Output goes through Spark's text writer, whose commit protocol tolerates task failures,
    so file names end in ".txt".
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def to_gzip_members(page: dict) -> Iterator[dict]:
        fields, block = _build_page_record(page, date, layout.chunk_bytes)
        for record in warc_format.serialise_record(fields, block, layout.segment_bytes):
            yield {"payload": _gzip_member_without_last_zero(record)}

    payloads_df = pages_df.select(
        "page_id",
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    payloads_df = payloads_df.withColumn("content", F.sha2("payload", 256))
    originals_df = (
        payloads_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    joined_df = skew_join(payloads_df, materialize(originals_df), ["content"], "left")
    output_df = _flat_map(joined_df, to_gzip_members, _GZIP_MEMBER_SCHEMA).select(
        F.col("payload").cast("string")
    )
    output_df.write.option("maxRecordsPerFile", layout.records_per_file).text(
        path, "none", "\0"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per logical record.

    Segments may be spread across files in any order. They are grouped by origin, sorted, validated
    against the declared total length and concatenated; other records are not shuffled. `payload`
    is dechunked and verified against `payload_digest`. A revisit has only the digest.

    A corrupt record has a null payload and an `error`. If the next record boundary cannot be found,
    one such row covers the rest of the file. Each task holds one whole file in memory at a time.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    series_df = (
        _flat_map(files_df, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "fields", "payload"))).alias(
                "segments"
            ),
            F.count_if(F.col("number") == 1).alias("copies"),
        )
    )
    unsegmented_df = _flat_map(files_df, _read_unsegmented_records, _RECORD_SCHEMA)
    records_df = unsegmented_df.unionByName(
        _flat_map(series_df, _reassemble_segments, _RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, and add that `page_id` as `refers_to`.

    These values are null if the referenced response is not in `records_df`.
    """
    responses_df = (
        records_df.where("record_type = 'response'")
        .dropDuplicates(["record_id"])
        .select("record_id", F.struct("page_id", *columns))
        .toDF("refers_to_record", "response")
    )
    is_revisit = F.col("record_type") == "revisit"
    response = F.col("response")
    resolved_columns = {
        name: F.when(is_revisit, response[name]).otherwise(F.col(name))
        for name in columns
    }
    joined_df = skew_join(records_df, responses_df, ["refers_to_record"], "left")
    return joined_df.withColumns(
        {**resolved_columns, "refers_to": response.page_id}
    ).drop("response")


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Map each row to zero or more rows, limiting output batches by their `payload` size."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for row in itertools.chain.from_iterable(map(func, input_rows)):
            buffer.append(row)
            buffered_bytes += 512 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _build_page_record(page: dict, date: str, chunk_bytes: int) -> tuple[dict, bytes]:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page['content']}/{page['url'].hex() if page_id is None else page_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None or page["page_id"] in (None, page["original"]):
        return fields, _HTTP_HEADER + warc_format.encode_chunked(
            page["payload"], chunk_bytes
        )
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return fields | revisit_fields, _HTTP_HEADER


def _gzip_member_without_last_zero(record: bytes) -> bytes:
    """Gzip a record without its final NUL, which the text writer's mandatory separator restores.

    That byte is the most significant byte of the record length, which is 0 below 16 MiB. If it is
    nonzero, an empty gzip member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the record ID of the first segment in the series, or None if unsegmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id", fields.get("warc-record-id"))


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for fields, block in warc_format.iter_records(file["content"]):
            if _segment_origin_id(fields) is None:
                yield _decode_record([fields], block)
    except CorruptRecordError as error:
        yield {"error": f"{file['path']}: {error}"}


def _read_segments(file: dict) -> Iterator[dict]:
    # File corruption is already reported by `_read_unsegmented_records`.
    with contextlib.suppress(CorruptRecordError):
        for fields, block in warc_format.iter_records(file["content"]):
            if (origin_id := _segment_origin_id(fields)) is not None:
                number, fields_json = parse_int_field(
                    fields, "warc-segment-number"
                ), json.dumps(fields)
                yield {
                    "origin": origin_id,
                    "number": number,
                    "fields": fields_json,
                    "payload": block,
                }


def _reassemble_segments(series: dict) -> Iterable[dict]:
    """Reassemble a segmented record and emit it once per copy of its first segment."""
    unique_segments = {
        (segment["number"], segment["payload"]): segment["fields"]
        for segment in series["segments"]
    }
    headers = [json.loads(fields_json) for fields_json in unique_segments.values()]
    record = _decode_record(headers, b"".join(block for _, block in unique_segments))
    return itertools.repeat(record, max(series["copies"], 1))


def _decode_record(headers: list[dict[str, str]], block: bytes) -> dict:
    """Decode a logical record into a row, given its segment headers and full content block."""
    fields = headers[0]
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    row = {column: fields.get(name) for column, name in _FIELD_COLUMNS.items()}
    row |= {"segments": len(headers), "payload_digest": expected_digest}
    try:
        if "warc-segment-number" in fields:
            _validate_segments(headers, len(block))
        if fields.get("content-type", "").lower().startswith("application/http"):
            row["http_head"], block = warc_format.parse_http_message(block)
        if row["record_type"] == "revisit":
            return row
        digest = warc_format.payload_digest(block)
        if expected_digest not in (None, digest):
            raise CorruptRecordError("the payload does not have its stated digest")
    except CorruptRecordError as error:
        return row | {"error": str(error)}
    return row | {"payload": block, "payload_digest": digest}


def _validate_segments(headers: list[dict[str, str]], actual_length: int) -> None:
    segment_numbers = [
        parse_int_field(fields, "warc-segment-number") for fields in headers
    ]
    expected_length = parse_int_field(headers[-1], "warc-segment-total-length")
    if expected_length is None or segment_numbers != list(
        range(1, len(segment_numbers) + 1)
    ):
        raise CorruptRecordError("segments are missing or in conflict")
    if expected_length != actual_length:
        raise CorruptRecordError(
            f"the segments hold {actual_length} bytes instead of {expected_length}"
        )
