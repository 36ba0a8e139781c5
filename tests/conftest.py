"""Shared fixtures for the Spark session, test crawls and query runs."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from linklore.catalog import discover_queries
from linklore.plans.materialize import Materialized
from linklore.plans.settings import HOT_KEY_ROWS, overriding
from linklore.session import build_session
from tests import crawls
from tests.helpers import QueryRun

# Force large-scale query plans on small data by disabling broadcasts and lowering the hot key threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS: "3",
}
PARALLEL_QUERIES = 5


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Hundreds of queries in one JVM generate a lot of code.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with overriding(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def stored_tables(spark, monkeypatch):
    """Return a list that records every scratch table materialized by the test's own session."""
    tables, original_init = [], Materialized.__init__

    def record_table(table, df, *args):
        original_init(table, df, *args)
        if df.sparkSession is spark:
            tables.append(table)

    monkeypatch.setattr(Materialized, "__init__", record_table)
    return tables


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample crawl."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small crawl of edge cases: nulls, duplicates, ties, hot keys and special characters."""
    return crawls.write_crawl(
        tmp_path_factory.mktemp("awkward"), crawls.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    """Write a crawl small enough to compute the expected results by hand."""
    return crawls.write_crawl(
        tmp_path_factory.mktemp("tiny"), crawls.make_tiny_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a crawl with empty tables."""
    return crawls.write_crawl(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def started_runs(request, spark):
    """Submit the selected ``background`` tests and all requested query runs to a thread pool.

    On small data a query spends most of its time in planning, which uses a single core.
    """

    def run_query(name, crawl, data_dir):
        session = spark.newSession()
        with overriding(session, LARGE_SCALE_SETTINGS if crawl == "awkward" else {}):
            return QueryRun(name, data_dir, queries[name](session, data_dir).toArrow())

    def run_test(item, arguments):
        session = spark.newSession()
        with overriding(
            session,
            (
                LARGE_SCALE_SETTINGS
                if _background_marker(item).kwargs.get("as_if_huge")
                else {}
            ),
        ):
            item.function(**arguments | {"spark": session})

    def resolve_arguments(item):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        names = inspect.signature(item.function).parameters
        return {
            name: params[name] if name in params else request.getfixturevalue(name)
            for name in names
        }

    queries = discover_queries()
    run_keys = [
        item.callspec.params["query"]
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(PARALLEL_QUERIES)
    background_tests = filter(_background_marker, request.session.items)
    yield {
        item.nodeid: pool.submit(run_test, item, resolve_arguments(item))
        for item in background_tests
    } | {
        (name, crawl): pool.submit(
            run_query, name, crawl, request.getfixturevalue(f"{crawl}_dir")
        )
        for name, crawl in dict.fromkeys(run_keys)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query(request, started_runs):
    """Wait for and return the query run requested with ``helpers.runs``."""
    return started_runs[request.param].result()


def pytest_collection_modifyitems(items):
    """Move tests that wait on background runs to the end, except one that goes first to start the runs."""
    for item in filter(_background_marker, items):
        item.fixturenames.append("started_runs")
    waiting_tests = [item for item in items if "started_runs" in item.fixturenames]
    items[:] = (
        waiting_tests[:1]
        + [item for item in items if item not in waiting_tests]
        + waiting_tests[1:]
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted ``background`` test instead of running it again."""
    if not _background_marker(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_runs"][pyfuncitem.nodeid].result()
    return True


def _background_marker(item):
    return item.get_closest_marker("background")
