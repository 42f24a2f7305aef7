"""Parse raw CSV lines from files whose columns and column order may differ.

The input has one row per line: `line_id`, `file_name` and `line_text`. The line with the lowest
`line_id` in each file is its header. Headers are read once per file and joined to the lines, so a
large file can be parsed in parallel across tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.functions.dates import parse_game_date
from courtcast.operators.joins import skew_join
from courtcast.operators.ordering import SlicedWindow

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class FileLayout:
    """Schema, parsing options and validation rules for one kind of CSV file.

    `types` defines the output schema, and `headers` maps column names to source headers where they
    differ. A file must contain the `required` headers. A line is rejected if a `filled` column is
    null or a value outside the `lenient` columns fails to parse. `defaults` supplies values for
    missing columns. `loose` ignores leading spaces and header case, and `quoted` allows
    double-quoted fields.
    """

    kind: str
    types: Mapping[str, str]
    required: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    filled: tuple[str, ...] = ()
    lenient: tuple[str, ...] = ()
    loose: bool = False
    quoted: bool = False


BOX_SCORE_LAYOUT = FileLayout(
    kind="games",
    types={**schemas.BOX_SCORE_SCHEMA, "game_date": "date"},
    required=(
        "game_id",
        "team",
        "home_away",
        "team_score",
        "opponent_team_score",
        *schemas.STATS,
    ),
    defaults={"rest_days": "0", "travel_dist": "0"},
    lenient=("game_date",),
    loose=True,
)

MATCHUP_LAYOUT = FileLayout(
    kind="matchups",
    types={
        name: dtype
        for name, dtype in schemas.MATCHUP_SCHEMA.items()
        if name != "matchup_pos"
    },
    required=(
        "game_id",
        "description",
        "team_home",
        "team_away",
        "rest_days_Home",
        "rest_days_Away",
        "travel_dist_Home",
        "travel_dist_Away",
    ),
    headers={
        "home_away_ns": "home_away_NS",
        "rest_days_home": "rest_days_Home",
        "rest_days_away": "rest_days_Away",
        "travel_dist_home": "travel_dist_Home",
        "travel_dist_away": "travel_dist_Away",
        "winning_pct": "WINNING %",
    },
    lenient=("seed_home", "seed_away", "home_away_ns", "winning_pct"),
    quoted=True,
)

ROSTER_LAYOUT = FileLayout(
    kind="rosters",
    types={"team": "string", "region": "string"},
    required=("team", "region"),
    filled=("team",),
)

LAYOUTS = {
    layout.kind: layout for layout in (BOX_SCORE_LAYOUT, MATCHUP_LAYOUT, ROSTER_LAYOUT)
}


def filter_lines_by_kind(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Filter a mixed delivery to lines from files under the `layout.kind` directory."""
    return lines.filter(F.col("file_name").startswith(f"{layout.kind}/"))


def validate_files(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Check each file's header for the required columns.

    Return one row per file, including `header`, `data_lines`, `checksum`, `missing_columns` and
    `accepted`.
    """
    has_text = F.col("line_text") != ""
    header = F.min_by("line_text", "line_id")
    if layout.loose:
        header = F.lower(F.regexp_replace(header, r"(\A|,) +", "$1"))
    missing_columns = F.array_except(
        F.lit(list(layout.required)), F.split("header", ",")
    )
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            header.alias("header"),
            (F.count_if(has_text) - F.min_by(has_text, "line_id").cast("int")).alias(
                "data_lines"
            ),
            F.bit_xor(F.xxhash64("line_id", "line_text")).alias("checksum"),
        )
        .withColumns({"kind": F.lit(layout.kind), "missing_columns": missing_columns})
        .withColumn("accepted", F.size("missing_columns") == 0)
    )


def parse_lines(
    lines: DataFrame, file_metadata: DataFrame, layout: FileLayout
) -> DataFrame:
    """Parse data lines into typed columns using the `file_metadata` from `validate_files`.

    Rejected lines have a `reason` and retain their `line_text`. If a file is rejected, all its lines
    are returned as rejected, including the header.
    """
    header_fields = _split_fields(F.col("header"), layout)
    expected_headers = F.lit([layout.headers.get(name, name) for name in layout.types])
    column_mappings = file_metadata.select(
        "file_name",
        "header_id",
        "accepted",
        "missing_columns",
        F.size(header_fields).alias("width"),
        F.transform(
            expected_headers,
            lambda name: F.array_position(header_fields, name).cast("int") - 1,
        ).alias("at"),
    )
    is_data_line = (F.col("line_id") != F.col("header_id")) & (F.col("line_text") != "")
    return (
        skew_join(lines, column_mappings, ["file_name"], "inner")
        .filter(is_data_line | ~F.col("accepted"))
        .withColumn("fields", _split_fields(F.col("line_text"), layout))
        .withColumns(
            {f"{name}_text": _get_field_text(name, layout) for name in layout.types}
        )
        .withColumns(
            {
                name: _cast_field(F.col(f"{name}_text"), dtype)
                for name, dtype in layout.types.items()
            }
        )
        .withColumn("reason", _get_rejection_reason(layout))
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select("line_id", "file_name", *layout.types, "line_text", "reason")
    )


def get_accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed rows accepted by `parse_lines`."""
    return parsed_lines.filter(F.col("reason").isNull()).drop("line_text", "reason")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `parse_lines`, with their rejection reasons."""
    rejected_lines = parsed_lines.filter(F.col("reason").isNotNull())
    return rejected_lines.select("line_id", "file_name", "line_text", "reason")


def number_within_files(rows: DataFrame, name: str = "row_no") -> DataFrame:
    """Add consecutive 1-based row numbers within each file, ordered by `line_id`."""
    return SlicedWindow(["file_name"], ["line_id"]).number(rows, name)


def roster_file_teams(rows: DataFrame) -> DataFrame:
    """Deduplicate teams within each roster file.

    `region` and `team_order` come from a team's first occurrence; `listings` counts its occurrences.
    """
    teams = rows.groupBy("file_name", "team").agg(
        F.min_by("region", "line_id").alias("region"),
        F.min("line_id").alias("line_id"),
        F.count("*").alias("listings"),
    )
    return number_within_files(teams, "team_order").select(
        "file_name", "team", "region", "team_order", "listings"
    )


def _split_fields(line: Column, layout: FileLayout) -> Column:
    if not layout.quoted:
        return F.split(line, ",")

    def unquote(text: Column) -> Column:
        unquoted = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(
            text
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return F.transform(fields, unquote)


def _get_field_text(name: str, layout: FileLayout) -> Column:
    field_index = F.col("at")[list(layout.types).index(name)]
    text = F.get("fields", field_index)
    text = F.nullif(F.ltrim(text) if layout.loose else text, F.lit(""))
    if name in layout.defaults:
        return F.when(field_index < 0, layout.defaults[name]).otherwise(text)
    return text


def _cast_field(text: Column, dtype: str) -> Column:
    """Cast a string field to `dtype`, returning null if it cannot be parsed."""
    match dtype:
        case "bigint":
            return F.when(
                text.rlike(_INTEGER_PATTERN),
                F.substring_index(text, ".", 1).try_cast(dtype),
            )
        case "double":
            return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))
        case "boolean":
            return F.when(text.isin("True", "False"), text == "True")
        case "date":
            return parse_game_date(text)
    return text


def _get_rejection_reason(layout: FileLayout) -> Column:
    missing_columns_reason = F.concat(
        F.lit("missing_columns: "), F.array_join("missing_columns", ", ")
    )
    reason = F.when(~F.col("accepted"), missing_columns_reason)
    reason = reason.when(F.size("fields") > F.col("width"), "too_many_fields")
    for name, dtype in layout.types.items():
        is_null = F.col(name).isNull()
        if name in layout.filled:
            reason = reason.when(is_null, f"missing_value: {name}")
        elif dtype != "string" and name not in layout.lenient:
            reason = reason.when(
                is_null & F.col(f"{name}_text").isNotNull(), f"bad_value: {name}"
            )
    return reason
