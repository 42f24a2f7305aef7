"""Readers for the standard tables in a data directory, each stored as `<name>.parquet`."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from courtcast import schemas
from courtcast.sources.filesystem import is_file

TABLE_SCHEMAS = {
    "team_games": schemas.BOX_SCORE_SCHEMA,
    "box_score_updates": schemas.BOX_SCORE_UPDATE_SCHEMA,
    "matchups": schemas.MATCHUP_SCHEMA,
    "team_regions": schemas.ROSTER_SCHEMA,
    "outside_forecasts": schemas.FORECAST_SCHEMA,
    "csv_lines": schemas.CSV_LINE_SCHEMA,
}

FILES_PER_BATCH = 1000


def read_dataset(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_dataset(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a standard table's existing and newly arriving Parquet files."""
    return stream_parquet(spark, f"{data_dir}/{table}.parquet", table)


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet file or directory using the declared schema of a standard table."""
    if is_file(spark, path):
        # The streaming file source only accepts directories and globs, so match the file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return (
        spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[table]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
