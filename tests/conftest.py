"""Shared Spark session fixtures and concurrent test execution.

Small Spark jobs spend most of their time in query planning. Every test that needs only a session,
a directory and its parameters is therefore submitted to a thread pool at the start of the run,
with its own session and temporary directory. Its result is reported when pytest reaches it. Tests
that monkeypatch the library run last, after the concurrent tests have finished.
"""

import inspect
import os
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from stowline.session import GROUP_ROWS_KEY, SHUFFLE_PARTITIONS_KEY, build_session

# Tests run thousands of tiny queries, so planning and compilation dominate the runtime.
TEST_SPARK_CONF = {
    SHUFFLE_PARTITIONS_KEY: "4",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}
NUM_THREADS = 7
DATA_DIR = os.environ.get("TEST_DATA_DIR")
SESSION_FIXTURES = {"spark", "slicing_spark"}
TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    # An offset far from UTC exposes date or hour logic that depends on the session time zone.
    session = build_session(
        "local[*]", {**TEST_SPARK_CONF, "spark.sql.session.timeZone": "+05:45"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def slicing_spark(spark):
    """Return a session with a row limit so low that even small groups are split across tasks."""
    return _create_slicing_session(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return Path(DATA_DIR or pytest.skip("TEST_DATA_DIR is not set")) / "sf0.001"


@pytest.fixture(scope="session", autouse=True)
def start_independent_tests(request, tmp_path_factory):
    fixture_factories = {
        "spark": lambda: request.getfixturevalue("spark").newSession(),
        "slicing_spark": lambda: _create_slicing_session(
            request.getfixturevalue("spark")
        ),
        "sample_dir": lambda: request.getfixturevalue("sample_dir"),
        "tmp_path": lambda: tmp_path_factory.mktemp("case"),
    }
    items = list(filter(_can_run_concurrently, request.session.items))
    # Tests with few parametrized cases tend to run longest, so submit them first.
    case_counts = Counter(item.function for item in items)
    pool = ThreadPoolExecutor(NUM_THREADS)
    for item in sorted(items, key=lambda item: case_counts[item.function]):
        fixtures = {
            name: fixture_factories[name]() for name in _get_fixture_names(item)
        }
        item.stash[TEST_FUTURE_KEY] = pool.submit(
            item.function, **fixtures, **_get_params(item)
        )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(
        key=lambda item: (
            "monkeypatch" in item.fixturenames,
            _can_run_concurrently(item),
        )
    )


def pytest_pyfunc_call(pyfuncitem):
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


def _create_slicing_session(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, 6)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 12)
    return session


def _get_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item):
    return inspect.signature(item.function).parameters.keys() - _get_params(item).keys()


def _can_run_concurrently(item):
    supported_fixtures = (
        SESSION_FIXTURES | {"tmp_path"} | ({"sample_dir"} if DATA_DIR else set())
    )
    return (
        bool(_get_fixture_names(item) & SESSION_FIXTURES)
        and _get_fixture_names(item) <= supported_fixtures
    )
