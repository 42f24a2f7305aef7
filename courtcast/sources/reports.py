"""CSV reports published at a fixed path, for tools that cannot read versioned output.

A report is first staged in full as a version under `<path>_history`. The previous report's files
are then archived to their own version directory, and the new files are moved to `<path>`. Nothing
is deleted, and unrelated files at the path are left in place.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.filesystem import create_text, entry_names, exists, move
from courtcast.sources.versions import get_current_version, publishing

# Published files are prefixed with their version. The marker file is published last and archived
# first, so its presence guarantees that the report is complete.
_MARKER = "COMPLETE"
_PUBLISHED_NAME = re.compile(
    rf"_?(v[0-9]{{6,}})-({_MARKER}|part-[-0-9a-f]{{42,}}-c[0-9]+\.csv)"
)


def write_csv(
    df: DataFrame, path: str, order: Sequence[str], omit: Sequence[str] = ()
) -> str:
    """Replace the report at `path` with sorted CSV files with headers, and return the path.

    Rows are globally sorted when the part files are read in name order. Whitespace is preserved.
    A failure while writing leaves the previous report intact; a failure while moving files is
    cleaned up by the next run.
    """
    spark = df.sparkSession
    with publishing(spark, _history(path)) as version_dir:
        df.orderBy(*order).drop(*omit).write.csv(
            version_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        create_text(spark, f"{version_dir}/{_MARKER}", "")
    _unpublish_previous_reports(spark, path)
    for name in sorted(
        name for name in entry_names(spark, version_dir) if name.endswith(".csv")
    ):
        move(
            spark,
            f"{version_dir}/{name}",
            f"{path}/{_get_version_name(version_dir)}-{name}",
        )
    move(spark, f"{version_dir}/{_MARKER}", _get_marker_path(path, version_dir))
    return path


def require_complete_report(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if replacing the report at `path` is in progress or was interrupted."""
    version = get_current_version(spark, _history(path))
    if version and not exists(spark, _get_marker_path(path, version.path)):
        raise ValueError(
            f"The report at {path} is incomplete; run the job that publishes it again"
        )


def _unpublish_previous_reports(spark: SparkSession, path: str) -> None:
    """Move previously published report files back to their version directories."""
    for match in filter(
        None, map(_PUBLISHED_NAME.fullmatch, sorted(entry_names(spark, path)))
    ):
        move(spark, f"{path}/{match[0]}", f"{_history(path)}/{match[1]}/{match[0]}")


def _history(path: str) -> str:
    return f"{path.rstrip('/')}_history"


def _get_version_name(version_dir: str) -> str:
    return version_dir.rpartition("/")[2]


def _get_marker_path(path: str, version_dir: str) -> str:
    return f"{path}/_{_get_version_name(version_dir)}-{_MARKER}"
