import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from footfall.session import build_session
from footfall.storage import files
from tests import odd_tables
from tests.support import connect_database


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_folder):
    settings = {
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": (
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def events(spark, event_folder):
    """Return a function that reads the Spark events of a given type logged during the test."""
    (log_path,) = event_folder.glob("local-*")
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    start_offset = log_path.stat().st_size

    def read_events(event_type):
        drain_listener_bus()
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            return [
                json.loads(line)
                for line in log_file
                if f'{event_type}"'.encode() in line[:100]
            ]

    return read_events


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return connect_database(odd_dir)


@pytest.fixture(scope="session")
def small_db(small_dir):
    return connect_database(small_dir)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that fails a job just before it commits a path with a given suffix."""
    original_rename = files.rename

    @contextmanager
    def inject_failure(suffix):
        def rename_or_fail(spark, source, target):
            if target.endswith(suffix):
                raise RuntimeError("stopped on purpose")
            original_rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "rename", rename_or_fail)
            yield

    return inject_failure
