"""Shared Spark session and data directory fixtures, and a hook for running tests concurrently."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from flowcast.session import RECOMMENDED_SETTINGS, build_session
from tests import made_up, plans

pytest.register_assert_rewrite("tests.comparison")

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with (
        patch.object(DataFrameWriter, "__init__", plans.recording_writer),
        build_session("flowcast tests", settings) as session,
    ):
        yield session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that plans queries as for large tables: more shuffle partitions and no automatic broadcast joins."""
    session = spark.newSession()
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in (
        RECOMMENDED_SETTINGS
        | overrides
        | {"spark.sql.session.timeZone": "America/St_Johns"}
    ).items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables for forty targets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(folder_with):
    """Small tables with dirty data and edge cases."""
    return folder_with(**made_up.make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """The data directory, parametrised over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def folder_with(tmp_path_factory):
    """A factory that writes a data directory from rows keyed by table name; omitted tables are empty."""
    return lambda **rows: made_up.write_data_dir(
        tmp_path_factory.mktemp("data"), **rows
    )


@pytest.fixture
def output_dir(tmp_path):
    """A temporary path for a job's output."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def threads(spark):
    """A thread pool whose workers share the Spark session."""
    # PySpark initialises foreachBatch support on first use, which is not thread-safe, so trigger it up front.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
        yield pool
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Submit all selected ``side_by_side`` tests when the first one runs, and report their results in order.

    Query planning dominates run time on small tables, so running jobs concurrently saves most of the time.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    request = pyfuncitem._request
    for item in pyfuncitem.session.items:
        if _FUTURE_KEY not in item.stash and item.get_closest_marker("side_by_side"):
            item.stash[_FUTURE_KEY] = request.getfixturevalue("threads").submit(
                item.obj, **_resolve_test_arguments(item, request)
            )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _resolve_test_arguments(item, request):
    """Resolve a test's arguments before pytest sets it up: parameters, its own temp directory and session fixtures."""
    test_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    resolved = {"tmp_path": test_dir, "output_dir": str(test_dir / "output")}
    resolved |= item.callspec.params if hasattr(item, "callspec") else {}
    if "data_dir" in resolved:
        resolved["data_dir"] = request.getfixturevalue(resolved["data_dir"])
    param_names = inspect.signature(item.obj).parameters
    return {
        name: resolved[name] if name in resolved else request.getfixturevalue(name)
        for name in param_names
    }
