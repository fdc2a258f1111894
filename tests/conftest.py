import os
import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from dueboard.session import SHARED_FOLDER_SETTING, build_session, settings_applied
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# The tests run thousands of tiny jobs, and Hadoop spawns a process for every local file it writes.
QUICK_START_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(QUICK_START_OPTIONS),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Use a time zone with daylight saving time to expose any dependence on the session zone.
        "spark.sql.session.timeZone": "Europe/Skopje",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            settings_applied(spark, {name: str(value)})
        )


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the sample data directory, skipping the test if it is not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """Return a data directory with six weeks of data for a dozen desks."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples: str) -> str:
    """Return a data directory with enough rows to evaluate estimates and models."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small data directory of edge cases: ties, nulls, duplicates and corrupt data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )
