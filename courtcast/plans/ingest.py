"""Jobs that ingest delivered files and box scores, and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.concurrency import run_concurrently
from courtcast.operators.audits import with_rule_violations
from courtcast.sources import deliveries
from courtcast.sources.csv_files import read_lines
from courtcast.sources.inputs import Source, read_box_scores
from courtcast.sources.scratch import materialize
from courtcast.sources.tables import VersionedTable, write_table

# Transformation applied to accepted lines before they are stored, keyed by file kind.
_POSTPROCESSORS = {
    deliveries.BOX_SCORE_LAYOUT.kind: lambda df: df,
    deliveries.MATCHUP_LAYOUT.kind: deliveries.number_within_files,
    deliveries.ROSTER_LAYOUT.kind: deliveries.roster_file_teams,
}


def load_files(
    spark: SparkSession, source: Source, layout: deliveries.FileLayout, output: str
) -> DataFrame:
    """Load a folder of CSV files, or a DataFrame of their lines, and return the full target table.

    Typed rows go to `<output>/<kind>`, and rejected lines and files to
    `<output>/quarantine/<kind>`. The manifest `<output>/files/<kind>` records each file's checksum:
    unchanged files are skipped, and a changed file replaces its previously loaded rows. The
    manifest is written last, so an interrupted load is safe to rerun.
    """
    lines_df = source if isinstance(source, DataFrame) else read_lines(spark, source)
    target_table, quarantine_table, manifest_table = (
        VersionedTable(spark, f"{output}/{folder}{layout.kind}")
        for folder in ("", "quarantine/", "files/")
    )
    files_df = deliveries.validate_files(lines_df, layout)
    if manifest_table.exists():
        files_df = files_df.join(
            manifest_table.read(), ["file_name", "checksum"], "anti"
        )
    files_df = materialize(files_df)

    if not manifest_table.exists() or not files_df.isEmpty():
        parsed_df = materialize(deliveries.parse_lines(lines_df, files_df, layout))
        postprocess = _POSTPROCESSORS[layout.kind]
        file_names_df = files_df.select("file_name")
        run_concurrently(
            spark,
            lambda: target_table.upsert(
                postprocess(deliveries.get_accepted_lines(parsed_df)), file_names_df
            ),
            lambda: quarantine_table.upsert(
                deliveries.get_rejected_lines(parsed_df), file_names_df
            ),
        )
        manifest_table.upsert(files_df, file_names_df)
    return target_table.read()


def audit_box_scores(spark: SparkSession, box_scores: Source, output: str) -> DataFrame:
    """Split box scores into `<output>/clean` and `<output>/quarantine`; return the latter."""
    validated_df = with_rule_violations(read_box_scores(spark, box_scores))
    is_valid = F.size("faults") == 0
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(
            validated_df.filter(is_valid).drop("faults"), f"{output}/clean"
        ),
        lambda: write_table(validated_df.filter(~is_valid), f"{output}/quarantine"),
    )
    return quarantined_df
