import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetfit import runtime
from tests.odd_fleet import make_edge_case_tables
from tests.tables import write_tables

# Tests run many tiny plans once each, which the JVM's optimising compiler only slows down. A small
# young generation reuses memory instead of touching all of the heap.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)

# Limits low enough that a few dozen rows exercise the code paths for hot keys and large pools.
SMALL_LIMITS = {
    runtime.SLICE_ROWS.setting: "3",
    runtime.JOIN_MACHINES.setting: "8",
    runtime.SHARD_MACHINES.setting: "10",
    runtime.LANE_PAIRS.setting: "40",
    runtime.BROADCAST_SPLITS.setting: "2",
    runtime.BUCKET_BYTES.setting: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    session = runtime.build_session(
        "fleetfit-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for setting, value in SMALL_LIMITS.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Submit a module's parametrised test jobs to a thread pool early, as small jobs mostly wait."""
    executor = ThreadPoolExecutor(6)

    def submit_all(func, fixture_name):
        tests = (
            test for test in request.session.items if fixture_name in test.fixturenames
        )
        return {
            test.name: executor.submit(func, **test.callspec.params) for test in tests
        }

    yield submit_all
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def remote_dir(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only the session's Hadoop config can resolve."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))
