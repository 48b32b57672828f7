"""Shared fixtures for the Spark session and test data directories."""

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.sources.catalog import scratch_table
from tests.odd_tables import make_edge_case_tables, write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "4",
    # Use a large UTC offset to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.stage.maxConsecutiveAttempts": "100",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SECONDS_BETWEEN_FAILURES = 0.2
MAX_INJECTED_FAILURES = 60


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*,4]", {**TEST_SETTINGS, **warehouse_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Override a Spark SQL option for one test, then reset it to its default."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(set_option) -> None:
    """Disable AQE coalescing so that small shuffles keep multiple partitions, like large ones."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def losses(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached partitions."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(SECONDS_BETWEEN_FAILURES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    yield
    stop_event.set()
    injector_thread.join()


@pytest.fixture
def table_name(spark) -> Iterator[str]:
    with scratch_table(spark) as name:
        yield name


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
