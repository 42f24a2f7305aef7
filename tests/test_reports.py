"""Tests for CSV reports published to a fixed path, as read by external consumers."""

from unittest import mock

import pytest

from courtcast.sources import reports
from courtcast.sources.inputs import read_source
from tests.support import read_published_csv, stop_before_commit, write_lines

pytestmark = pytest.mark.usefixtures("many_partitions")


def publish_id_range(spark, path, start, stop):
    reports.write_csv(spark.range(start, stop).repartition(3), str(path), ["id"])


def read_published_ids(path):
    return [int(record["id"]) for record in read_published_csv(path)]


def test_publish_overwrites_previous_report_and_preserves_unrelated_files(
    spark, tmp_path
):
    path = tmp_path / "report"
    unrelated_files = {
        "notes.txt": "mine",
        "_SUCCESS": "mine",
        "part-00000-of-another-job.csv": "id",
    }
    for name, text in unrelated_files.items():
        write_lines(path / name, text)
    for start, stop in ((0, 90), (90, 90), (5, 12)):
        publish_id_range(spark, path, start, stop)
        assert read_published_ids(path) == list(range(start, stop))
    assert {
        name: (path / name).read_text().strip() for name in unrelated_files
    } == unrelated_files
    assert read_published_ids(tmp_path / "report_history") == list(range(90))


def test_interrupted_publish_keeps_previous_report_or_is_rejected_on_read(
    spark, tmp_path
):
    path = tmp_path / "report"
    original_move = reports.move
    publish_id_range(spark, path, 0, 50)
    with stop_before_commit(tmp_path / "report_history"):
        publish_id_range(spark, path, 50, 99)
    assert (
        read_published_ids(path) == list(range(50))
        and read_source(spark, str(path)).count() == 50
    )

    def move_or_interrupt(spark, source, destination):
        if destination.startswith(f"{path}/v000003-part-00001"):
            raise InterruptedError
        original_move(spark, source, destination)

    with mock.patch.object(reports, "move", move_or_interrupt), pytest.raises(
        InterruptedError
    ):
        publish_id_range(spark, path, 50, 99)
    with pytest.raises(ValueError, match="incomplete"):
        read_source(spark, str(path))
    publish_id_range(spark, path, 50, 99)
    assert (
        read_published_ids(path) == list(range(50, 99))
        and read_source(spark, str(path)).count() == 49
    )
