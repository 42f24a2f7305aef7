from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from courtcast.sources import versions
from courtcast.sources.filesystem import is_file
from courtcast.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from courtcast.sources.tables import VersionedTable
from tests.support import make_df


@pytest.fixture
def scores(spark):
    return lambda *rows: make_df(spark, {"team": "string", "score": "int"}, rows)


def read_sorted_rows(table: VersionedTable, writes_ago: int = 0) -> list[tuple]:
    return sorted(table.read(writes_ago).collect(), key=repr)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "nothing")).read()


def test_failed_write_preserves_existing_rows_and_unrelated_files(
    spark, tmp_path, scores
):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(scores(("ash", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            scores(("oak", 2)).withColumn("score", F.raise_error("stopped").cast("int"))
        )
    assert read_sorted_rows(table) == [("ash", 1)]

    table.replace(scores(("oak", 2)))
    assert (read_sorted_rows(table), read_sorted_rows(table, writes_ago=1)) == (
        [("oak", 2)],
        [("ash", 1)],
    )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("max_changes", [32, 1])
def test_upsert_replaces_inserts_and_deletes_rows_by_key(
    spark, tmp_path, scores, max_changes
):
    table = VersionedTable(spark, str(tmp_path), max_changes=max_changes)
    table.replace(scores(("ash", 1), ("ash", 2), ("elm", 3), ("fir", 4), (None, 5)))
    keys = scores(("ash", 0), ("elm", 0), ("fir", 0), ("oak", 0)).select("team")
    table.upsert(scores(("ash", 6), ("oak", 7)), keys)
    table.upsert(scores(("elm", 8)), keys.filter("team IN ('elm', 'oak')"))
    assert read_sorted_rows(table) == [("ash", 6), ("elm", 8), (None, 5)]
    assert len(table.note("builds_on")) == min(max_changes, 2)


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, tmp_path, scores
):
    table = VersionedTable(spark, str(tmp_path), max_changes=2)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS team", "int(id) AS score")
    )
    for i in range(6):
        keys = scores((str(i), 0), (str(i + 1), 0)).select("team")
        table.upsert(scores((str(i + 1), -1)), keys)
    assert table.note("builds_on")[0] == "v000001" and len(table.note("builds_on")) <= 2
    assert sorted(table.read().filter("score < 8").collect()) == [("6", -1), ("7", 7)]


def test_write_does_not_list_previous_versions(spark, tmp_path, scores):
    for version in range(1, 500):
        (tmp_path / f"v{version:06d}").mkdir()
    table = VersionedTable(spark, str(tmp_path))
    table.append(scores(("ash", 1)), batch=1)
    with mock.patch.object(versions, "entry_names", side_effect=AssertionError):
        table.append(scores(("oak", 2)), batch=2)
        assert read_sorted_rows(table) == [("ash", 1), ("oak", 2)]
    assert table.note("builds_on") == ["v000500"]


def test_replayed_batch_is_skipped_even_after_full_rewrite(spark, tmp_path, scores):
    table = VersionedTable(spark, str(tmp_path), max_changes=1)
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.append(scores(("ash", batch_id)), batch=batch_id)
    assert read_sorted_rows(table) == [("ash", 0), ("ash", 1), ("ash", 2)]


def test_upserted_table_rejects_appends_and_different_key_columns(
    spark, tmp_path, scores
):
    table = VersionedTable(spark, str(tmp_path))
    df = scores(("ash", 1))
    table.replace(df)
    table.upsert(df, df.select("team"))
    with pytest.raises(ValueError):
        table.append(df)
    with pytest.raises(ValueError):
        table.upsert(df, df.select("score"))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, scores):
    table = VersionedTable(spark, str(tmp_path), partition_by=["team"])
    table.replace(scores())
    assert table.read().dtypes == scores().dtypes and not read_sorted_rows(table)


def test_materialize_writes_to_checkpoint_dir(spark, scores):
    files = materialize(scores(("ash", 1))).inputFiles()
    assert files and all(Path(get_checkpoint_dir(spark)).name in file for file in files)


def test_scratch_scope_drops_only_tables_created_inside_it(spark, scores):
    outer_df = materialize(scores(("ash", 1)))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(is_file(spark, file) for file in scoped_files)
    assert outer_df.count() == materialize(outer_df).count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
