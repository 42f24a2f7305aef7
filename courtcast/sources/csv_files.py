"""CSV readers that preserve source row order."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtcast.operators.joins import skew_join, union_all
from courtcast.operators.ordering import SlicedWindow
from courtcast.sources.filesystem import escape_glob_path, require_path
from courtcast.sources.listing import Listing
from courtcast.sources.scratch import materialize

# A row's source position: file path, block offset, and an ID that increases within the block.
SOURCE_METADATA_COLUMNS = {
    "_file": "_metadata.file_path",
    "_offset": "_metadata.file_block_start",
    "_serial": "monotonically_increasing_id()",
}

_CORRUPT_RECORD_COLUMN = "_ragged_line"


def read_csv(files: Listing, free_text: bool = True, **options: Any) -> DataFrame:
    """Recursively read CSV files that share a header into string columns named by that header.

    Callers cast by name, so reordered columns are never mislabelled. A mismatched header or a line
    with too many fields raises an error; missing trailing fields are null. The parsed data is
    materialized because jobs scan their inputs several times, reading a few columns each time.

    If `free_text` is set, fields may contain line breaks. Spark cannot split multiline files across
    tasks, so only files that contain such fields are read in `multiLine` mode.
    """
    return read_csv_with_metadata(files, free_text, **options).drop(
        *SOURCE_METADATA_COLUMNS
    )


def read_csv_with_metadata(
    files: Listing, free_text: bool = True, **options: Any
) -> DataFrame:
    """Read CSV files like `read_csv`, also returning the `SOURCE_METADATA_COLUMNS`."""
    options |= {"header": True, "enforceSchema": False, "escape": '"'}
    multiline_files = _find_multiline_files(files) if free_text else []
    header_df = files.without_partitions().read(
        "csv", multiLine=bool(multiline_files), **options
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*header_df.columns, _CORRUPT_RECORD_COLUMN)
        ]
    )

    def scan_files(multiline: bool) -> DataFrame:
        read_options = {
            "multiLine": multiline,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            **options,
        }
        in_multiline_file = F.col(SOURCE_METADATA_COLUMNS["_file"]).isin(
            multiline_files
        )
        return _add_source_metadata(
            files.read("csv", schema, **read_options).filter(
                in_multiline_file if multiline else ~in_multiline_file
            )
        )

    df = union_all(map(scan_files, (False, True) if multiline_files else (False,)))
    delimiter_count = F.regexp_count(
        F.regexp_replace(_CORRUPT_RECORD_COLUMN, '"[^"]*"', ""), F.lit(",")
    )
    error_message = F.format_string(
        "A line of %s has too many fields: %s", "_file", _CORRUPT_RECORD_COLUMN
    )
    field_count_check = F.when(
        delimiter_count >= len(header_df.columns), F.raise_error(error_message)
    ).otherwise(True)
    return materialize(df.filter(field_count_check).drop(_CORRUPT_RECORD_COLUMN))


def _find_multiline_files(files: Listing) -> list[str]:
    """Return the paths of files with a line break inside a quoted field."""
    quote_count = F.regexp_count("value", F.lit('"'))
    unbalanced_lines = files.read("text").filter(quote_count.bitwiseAND(1) == 1)
    return [
        path
        for (path,) in unbalanced_lines.select(SOURCE_METADATA_COLUMNS["_file"])
        .distinct()
        .collect()
    ]


def _add_source_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(expression)
            for name, expression in SOURCE_METADATA_COLUMNS.items()
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under `path` as `line_id` (1-based per file), `file_name` and `line_text`."""
    require_path(spark, path)
    lines = materialize(
        _add_source_metadata(
            spark.read.text(escape_glob_path(path), recursiveFileLookup=True)
        )
    )
    numbered_lines = add_file_row_numbers(lines, "line_id", per_file=True)
    return numbered_lines.selectExpr(
        "line_id", "_file AS file_name", "value AS line_text"
    )


def add_file_row_numbers(
    df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a materialized DataFrame, ordered by `SOURCE_METADATA_COLUMNS`.

    Tasks read large files in blocks. Only the per-block row counts are ordered, which avoids
    sorting the rows themselves. All source metadata columns except `_file` are dropped.
    """
    block_keys = ["_file", "_offset"]
    block_stats = df.groupBy(*block_keys).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    window = (
        SlicedWindow(["_file"], ["_offset"])
        if per_file
        else SlicedWindow([], block_keys)
    )
    cumulative_counts = window.accumulate(block_stats, _end=F.col("_rows"))
    row_offsets = cumulative_counts.selectExpr(*block_keys, "_end - _last AS _shift")
    return (
        skew_join(df, row_offsets, block_keys, "inner")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_offset", "_serial", "_shift")
    )
