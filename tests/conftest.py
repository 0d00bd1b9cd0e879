"""Spark session and table fixtures.

A job on tiny tables uses only about one core, so a module's tests run concurrently in a thread
pool. Tests that patch or capture anything run serially.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logwarden import settings
from tests.awkward_logs import generate_edge_case_logs
from tests.support import create_session, write_tables

# The tests run thousands of tiny stages, too short to benefit from the optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"

SHAREABLE_FIXTURES = {
    "spark",
    "slicing",
    "sample_tables",
    "awkward_tables",
    "empty_tables",
    "tmp_path",
}
FUTURE_STASH_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def start_tests_together(request, tmp_path_factory):
    def resolve_fixture(name: str):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(6)
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        fixture_names = (
            inspect.signature(test.function).parameters.keys() - params.keys()
        )
        if (
            test.module is request.module
            and fixture_names
            and fixture_names <= SHAREABLE_FIXTURES
        ):
            fixtures = {name: resolve_fixture(name) for name in fixture_names}
            test.stash[FUTURE_STASH_KEY] = pool.submit(
                test.function, **params, **fixtures
            )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if FUTURE_STASH_KEY in pyfuncitem.stash:
        pyfuncitem.stash[FUTURE_STASH_KEY].result()
        return True
    wait(
        [
            test.stash[FUTURE_STASH_KEY]
            for test in pyfuncitem.session.items
            if FUTURE_STASH_KEY in test.stash
        ]
    )
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing(spark):
    """A non-UTC session that forces tiny inputs through the code paths for large data."""
    return create_session(
        spark,
        {
            settings.MIN_SLICE_ROWS.name: 1,
            settings.RETAINED_VERSIONS.name: 2,
            settings.MAX_UNMERGED_UPSERTS.name: 1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )


@pytest.fixture(scope="session")
def sample_tables():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_logs())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
