"""Queries that validate and load delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.joins import union_all
from courtcast.plans.ingest import load_files
from courtcast.queries import sql_parts as sql
from courtcast.schemas import BOX_SCORE_SCHEMA, CONTEXT_COLUMNS, MATCHUP_SCHEMA
from courtcast.sources.datasets import read_dataset
from courtcast.sources.deliveries import (
    BOX_SCORE_LAYOUT,
    LAYOUTS,
    MATCHUP_LAYOUT,
    ROSTER_LAYOUT,
    FileLayout,
    validate_files,
    filter_lines_by_kind,
)
from courtcast.sources.scratch import new_scratch_path

_FILES = f"""
kinds (kind, required) AS (
    VALUES {", ".join(f"('{kind}', {list(layout.required)})" for kind, layout in LAYOUTS.items())}
), headers AS (
    SELECT file_name, kind, required, line_id AS header_id,
        [if(kind = 'games', lower(ltrim(name, ' ')), name) FOR name IN split(line_text, ',')]
            AS names
    FROM csv_lines JOIN kinds ON starts_with(file_name, kind || '/')
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
), files AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing_columns
    FROM headers
), body AS (
    SELECT * FROM csv_lines JOIN files USING (file_name)
    WHERE line_id > header_id AND line_text <> ''
)"""


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, '{header}')], '')"


def _try_cast_sql(name: str, kind: str) -> str:
    patterns = {
        "bigint": r"-?\d+(\.0+)?",
        "double": r"-?\d+(\.\d+)?",
        "boolean": "True|False",
    }
    if kind not in patterns:
        return sql.parse_date_or_null(name) if name == "game_date" else name
    return f"if(regexp_full_match({name}, '{patterns[kind]}'), try_cast({name} AS {kind}), NULL)"


def _all_castable_sql(types: dict[str, str]) -> str:
    return " AND ".join(
        f"({name} IS NULL OR {_try_cast_sql(name, kind)} IS NOT NULL)"
        for name, kind in types.items()
        if kind != "string"
    )


def _load_delivery(spark: SparkSession, data_dir: str, layout: FileLayout) -> DataFrame:
    lines_df = filter_lines_by_kind(read_dataset(spark, data_dir, "csv_lines"), layout)
    return load_files(
        spark, lines_df, layout, new_scratch_path(spark, f"loaded-{layout.kind}")
    )


def missing_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file with its missing required columns."""
    lines_df = read_dataset(spark, data_dir, "csv_lines")
    files_df = union_all(
        validate_files(filter_lines_by_kind(lines_df, layout), layout)
        for layout in LAYOUTS.values()
    )
    return files_df.select(
        "file_name", "kind", "data_lines", "missing_columns", "accepted"
    )


MISSING_FILE_COLUMNS_SQL = f"""
WITH {_FILES}
SELECT file_name, kind, (SELECT count(*) FROM body WHERE file_name = files.file_name) AS data_lines,
    missing_columns, len(missing_columns) = 0 AS accepted
FROM files
"""


def load_box_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed box scores from all valid files."""
    return _load_delivery(spark, data_dir, BOX_SCORE_LAYOUT).drop("file_name")


_BOX_SCORE_TEXTS = ", ".join(
    (
        f"if(list_contains(names, '{name}'), {_field_sql(name)}, '0') AS {name}"
        if name in CONTEXT_COLUMNS
        else f"{_field_sql(name)} AS {name}"
    )
    for name in BOX_SCORE_SCHEMA
)
LOAD_BOX_SCORE_FILES_SQL = f"""
WITH {_FILES}, texts AS (
    SELECT line_id, {_BOX_SCORE_TEXTS}
    FROM (SELECT *, [ltrim(field, ' ') FOR field IN split(line_text, ',')] AS fields FROM body)
    WHERE kind = 'games' AND len(missing_columns) = 0 AND len(fields) <= len(names)
)
SELECT line_id, {", ".join(f"{_try_cast_sql(name, kind)} AS {name}" for name, kind in BOX_SCORE_SCHEMA.items())}
FROM texts WHERE {_all_castable_sql(BOX_SCORE_SCHEMA)}
"""


def load_matchup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the required columns from all valid matchup files, numbering rows within each file."""
    required_columns = (name.lower() for name in MATCHUP_LAYOUT.required)
    return _load_delivery(spark, data_dir, MATCHUP_LAYOUT).select(
        "line_id", "file_name", "row_no", *required_columns
    )


_MATCHUP_TYPES = {
    name: MATCHUP_SCHEMA[name] for name in map(str.lower, MATCHUP_LAYOUT.required)
}
LOAD_MATCHUP_FILES_SQL = f"""
WITH {_FILES}, unquoted AS (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM body WHERE kind = 'matchups' AND len(missing_columns) = 0
), texts AS (
    SELECT line_id, file_name,
        {", ".join(f"{_field_sql(name)} AS {name.lower()}" for name in MATCHUP_LAYOUT.required)}
    FROM unquoted WHERE len(fields) <= len(names)
)
SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS row_no,
    {", ".join(f"{_try_cast_sql(name, kind)} AS {name}" for name, kind in _MATCHUP_TYPES.items())}
FROM texts WHERE {_all_castable_sql(_MATCHUP_TYPES)}
"""


def load_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated teams from each valid roster file, in first-seen order."""
    return _load_delivery(spark, data_dir, ROSTER_LAYOUT)


LOAD_ROSTER_FILES_SQL = f"""
WITH {_FILES}, listings AS (
    SELECT file_name, line_id, {_field_sql("team")} AS team, {_field_sql("region")} AS region
    FROM (SELECT *, split(line_text, ',') AS fields FROM body)
    WHERE kind = 'rosters' AND len(missing_columns) = 0 AND len(fields) <= len(names)
), firsts AS (
    SELECT *, count(*) OVER same_team AS listings FROM listings WHERE team IS NOT NULL
    WINDOW same_team AS (PARTITION BY file_name, team) QUALIFY line_id = min(line_id) OVER same_team
)
SELECT file_name, team, region,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS team_order, listings
FROM firsts
"""
