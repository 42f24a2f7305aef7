"""Test helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from courtcast import schemas
from courtcast.sources import versions
from courtcast.sources.datasets import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_game_rows(
    game_id, home, away, home_score, away_score, date="1/5/2024", **shared_fields
) -> list[dict]:
    """Return the home and away box score rows for one game."""
    sides = (
        ("home", home, home_score, away_score),
        ("away", away, away_score, home_score),
    )
    return [
        {
            "game_id": game_id,
            "game_date": date,
            "team": team,
            "home_away": side,
            "team_score": score,
            "opponent_team_score": opponent_score,
            **shared_fields,
        }
        for side, team, score, opponent_score in sides
    ]


def box_scores(spark: SparkSession, *games: Iterable[dict]) -> DataFrame:
    return make_df(
        spark, schemas.BOX_SCORE_SCHEMA, [row for rows in games for row in rows]
    )


def cases(
    spark: SparkSession, probs: Iterable[float], outcomes: Iterable[int]
) -> DataFrame:
    schema = {schemas.PROB: "double", schemas.LABEL: "int"}
    return make_df(spark, schema, zip(probs, outcomes, strict=True))


def collect_by_key(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict keyed by `key_cols`, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the standard tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        cursor = conn.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(v, 6) + 0.0) if isinstance(v, float) else "" for v in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(left, right, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def pairwise_auc(scores: Iterable[float], outcomes: Iterable[int]) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    scores = np.array(list(scores), dtype=float)
    is_positive = np.array(list(outcomes)) == 1
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def write_stream_file(table: pa.Table, source_dir: Path) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def reference_isotonic_fit(weights: Sequence[int], sums: Sequence[int]) -> list[float]:
    """Compute isotonic regression by brute force using the max-min formula.

    The fit at index i is the maximum over start <= i of the minimum over end >= i of the
    weighted mean from start to end.
    """
    cum_weights, cum_sums = (
        np.concatenate([[0], np.cumsum(values)]) for values in (weights, sums)
    )

    def get_min_mean(start: int, index: int) -> float:
        return (
            (cum_sums[index + 1 :] - cum_sums[start])
            / (cum_weights[index + 1 :] - cum_weights[start])
        ).min()

    return [
        max(get_min_mean(start, i) for start in range(i + 1))
        for i in range(len(weights))
    ]


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_published_csv(output_dir: Path) -> list[dict[str, str]]:
    """Read all CSV records under `output_dir` in file path order, as an external consumer would."""
    records = []
    for part_path in sorted(output_dir.rglob("*.csv")):
        with part_path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


@contextmanager
def stop_before_commit(root: Path | str) -> Iterator[None]:
    """Inject a failure just before a version commit under `root` and assert the block raises."""
    original_create_text = versions.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(f"{root}/"):
            raise InterruptedError("stopped before the commit")
        original_create_text(spark, path, text)

    with (
        mock.patch.object(versions, "create_text", create_text_or_fail),
        pytest.raises(Exception, match="stopped before the commit"),
    ):
        yield


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run `action` and return its result and the number of shuffle bytes it wrote."""
    spark_context = spark._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        # Run a trivial job, since executor metrics are refreshed on stage completion.
        spark.range(0, 1, 1, 1).collect()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return action(), get_shuffle_write_bytes() - bytes_before
