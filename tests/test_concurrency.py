import time

import pytest

from courtcast.concurrency import map_concurrently, run_concurrently


def test_results_preserve_input_order(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_failure_cancels_running_jobs(spark):
    finished = []

    def fail() -> None:
        time.sleep(0.5)
        raise ValueError("first action failed")

    def run_slow_job() -> None:
        # Use many short tasks, since a running task may still complete after cancellation.
        df = spark.range(2 * 10**8, numPartitions=400)
        finished.append(df.selectExpr("max(md5(string(id)))").first())

    with pytest.raises(ValueError, match="first action failed"):
        run_concurrently(spark, fail, run_slow_job)
    assert not finished
