"""Readers for job inputs: a DataFrame, or a path to CSV, Parquet or a versioned table.

Directories are read recursively, in file path order. These readers are strict: a missing path,
mixed formats or headers, a missing column, a line with too many fields or an unparseable number
raises an error. Deliveries of mixed quality should go through `courtcast.plans.ingest` first;
these readers accept its output tables.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators.joins import skew_join
from courtcast.operators.ordering import SlicedWindow
from courtcast.operators.profiles import PROFILE_COLUMNS, team_profiles
from courtcast.sources.csv_files import (
    SOURCE_METADATA_COLUMNS,
    add_file_row_numbers,
    read_csv,
    read_csv_with_metadata,
)
from courtcast.sources.deliveries import BOX_SCORE_LAYOUT, MATCHUP_LAYOUT, ROSTER_LAYOUT
from courtcast.sources.filesystem import entry_names, require_path
from courtcast.sources.listing import Listing
from courtcast.sources.reports import require_complete_report
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import VersionedTable
from courtcast.sources.versions import get_current_version

Source = DataFrame | str

# Column metadata that marks a position column generated by the reader.
_ADDED_COLUMN_METADATA = {"added": True}

# Strings that spreadsheets and statistics tools use for missing numeric values.
_NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null", "None")


def read_source(
    spark: SparkSession,
    source: Source,
    csv_reader: Callable[[Listing], DataFrame] = read_csv,
) -> DataFrame:
    """Read any supported source. Files are parsed as CSV unless their names end in ".parquet"."""
    if isinstance(source, DataFrame):
        return source
    require_path(spark, source)
    if _is_stored_table(spark, source):
        return VersionedTable(spark, source).read()
    require_complete_report(spark, source)
    files = Listing.of(spark, source)
    return files.read("parquet") if files.is_parquet() else csv_reader(files)


def read_box_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read box scores, resolving columns by name regardless of order or case."""
    df = _lowercase_column_names(read_source(spark, source, _read_box_score_csv))
    _require_columns(df, BOX_SCORE_LAYOUT.required, "box scores")
    return cast_string_columns(df, schemas.BOX_SCORE_SCHEMA)


def read_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Read precomputed team profiles, or build them if the source contains box scores."""
    df = read_source(spark, source, _read_box_score_csv)
    if {"team", *PROFILE_COLUMNS} <= set(df.columns):
        return cast_string_columns(df, dict.fromkeys(PROFILE_COLUMNS, "double")).select(
            "team", *PROFILE_COLUMNS
        )
    return materialize(team_profiles(read_box_scores(spark, df)))


def read_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Read a box score change feed."""
    df = read_box_scores(spark, source)
    _require_columns(df, ("update_id", "change_kind"), "updates")
    return cast_string_columns(df, schemas.BOX_SCORE_UPDATE_SCHEMA)


def read_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Read matchups with numeric rest and travel columns, and their input order in `matchup_pos`.

    All other columns, including unrecognised ones, pass through unchanged.
    """
    df = read_source(spark, source, _read_matchup_csv)
    _require_columns(df, MATCHUP_LAYOUT.required, "matchups")
    if "matchup_pos" not in df.columns and "row_no" in df.columns:
        df = SlicedWindow([], ["file_name", "row_no"]).number(df, "matchup_pos")
    _require_columns(df, ["matchup_pos"], "matchups")
    numeric_columns = [
        "matchup_pos",
        *(
            f"{name}_{side}"
            for name in schemas.CONTEXT_COLUMNS
            for side in schemas.SIDES
        ),
    ]
    return cast_string_columns(
        df, {name: schemas.MATCHUP_SCHEMA[name] for name in numeric_columns}
    )


def read_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """Read rosters with `roster_pos` and `roster_id`, assigning one ID per file if IDs are absent."""
    df = _lowercase_column_names(read_source(spark, source, _read_roster_csv))
    _require_columns(df, ROSTER_LAYOUT.required, "rosters")
    if "roster_pos" not in df.columns:
        df = df.withColumnRenamed("team_order", "roster_pos")
    if "roster_id" not in df.columns and "file_name" in df.columns:
        file_names = df.select("file_name").distinct()
        roster_ids = SlicedWindow([], ["file_name"]).number(file_names, "roster_id")
        df = skew_join(df, roster_ids, ["file_name"], "inner")
    _require_columns(df, list(schemas.ROSTER_SCHEMA), "rosters")
    return cast_string_columns(df, schemas.ROSTER_SCHEMA).select(*schemas.ROSTER_SCHEMA)


def get_added_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns marked as generated by the reader."""
    return [
        field.name for field in df.schema if field.metadata == _ADDED_COLUMN_METADATA
    ]


def compute_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent digest of the rows, so a rerun can detect identical input."""
    columns = [f"`{name}`" for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join([*columns, *(f"isnull({name})" for name in columns)])
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(20)))"
    ).first()
    return f"{row_count}:{hash_sum}"


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their types in `column_types`. Bigint columns also accept '12.0'."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = column_types.get(name.lower(), source_type)
        if source_type == "string" and target_type != source_type:
            text = (
                F.regexp_replace(name, r"\.0+\z", "")
                if target_type == "bigint"
                else F.col(name)
            )
            error_message = F.concat(
                F.lit(f"Column {name} holds text that is no {target_type}: "), name
            )
            null_or_error = F.when(
                ~text.isin(*_NULL_MARKERS), F.raise_error(error_message)
            )
            casts[name] = F.coalesce(text.try_cast(target_type), null_or_error)
    return df.withColumns(casts)


def _is_stored_table(spark: SparkSession, path: str) -> bool:
    """Check for a versioned table, skipping the full listing if the first entry is a data file."""
    first_entry = next(
        (name for name in entry_names(spark, path) if name[0] not in "._"), ""
    )
    version = (
        None
        if ".csv" in first_entry or first_entry.endswith(".parquet")
        else get_current_version(spark, path)
    )
    return version is not None and "schema" in version.notes


def _read_box_score_csv(files: Listing) -> DataFrame:
    return read_csv(files, free_text=False, ignoreLeadingWhiteSpace=True)


def _read_matchup_csv(files: Listing) -> DataFrame:
    df = read_csv_with_metadata(files)
    if "matchup_pos" in df.columns:
        return df.drop(*SOURCE_METADATA_COLUMNS)
    return (
        add_file_row_numbers(df, "matchup_pos")
        .drop("_file")
        .withMetadata("matchup_pos", _ADDED_COLUMN_METADATA)
    )


def _read_roster_csv(files: Listing) -> DataFrame:
    df = add_file_row_numbers(read_csv_with_metadata(files), "team_order")
    return df.withColumn("file_name", F.col("_file"))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _require_columns(df: DataFrame, required: Sequence[str], dataset_name: str) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(
            f"The {dataset_name} lack the required columns: {', '.join(missing)}"
        )
