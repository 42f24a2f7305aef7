import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from courtcast.session import get_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import settings

# Disable timing checks: Spark runs on the same machine, so test durations are unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_local_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small inputs stay partitioned like large tables."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
