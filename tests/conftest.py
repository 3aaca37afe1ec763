"""Shared fixtures: the Spark session and the raw table directories."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from rimeway.session import create_session
from tests.support.results import QueryResultCache, session_settings
from tests.support.worlds import (
    build_edge_case_dataset,
    build_small_dataset,
    write_raw_tables,
)

# The tests run thousands of tiny jobs, so tune the JVM for fast JIT compilation and memory reuse.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn600m"
)

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    # Results must not depend on the session time zone, so use one far from UTC that observes DST.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session("local[8, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the generated sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("town"), **build_small_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(spark, awkward_dir) -> Iterator[QueryResultCache]:
    cache = QueryResultCache(spark)
    with cache.auditing(awkward_dir):
        yield cache
