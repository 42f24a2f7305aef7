"""Tests that every query with a SQL equivalent matches DuckDB on edge-case data."""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from courtcast.queries.catalog import EQUIVALENT_SQL, QUERIES
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def plans() -> list[str]:
    """Return the list that `results` fills with the physical plan of each query and intermediate write."""
    return []


@pytest.fixture(scope="module")
def results(spark, odd_dir, plans) -> dict[str, Future]:
    """Run the queries concurrently, since a single query leaves most cores idle."""
    write_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, *args, **options)

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, odd_dir)
        plans.append(get_physical_plan(result_df))
        return result_df.columns, result_df.collect()

    with (
        mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write),
        ThreadPoolExecutor(4) as pool,
    ):
        return {name: pool.submit(run_query, name) for name in EQUIVALENT_SQL}


@pytest.mark.parametrize("name", EQUIVALENT_SQL)
def test_query_matches_equivalent_sql(results, odd_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(odd_dir, EQUIVALENT_SQL[name])
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)


@pytest.mark.usefixtures("results")
@pytest.mark.parametrize(
    "step", ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython"]
)
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(plans, step):
    assert len(plans) > len(EQUIVALENT_SQL)
    assert not [plan for plan in plans if step in plan]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(QUERIES["team_win_pct"](spark, odd_dir))
    assert "PushedFilters: [IsNotNull(team)]" in plan
    assert "struct<team:string,team_score:bigint,opponent_team_score:bigint>" in plan
