"""Shared fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartmill.session import SESSION_DEFAULTS
from chartmill.sources.lake import Lake
from tests.exports import (
    DAY_1,
    DAY_2,
    FIRST_EXPORT,
    SECOND_EXPORT,
    write_export_to_lake,
    run,
)
from tests.records import generate_edge_case_records, write_tables
from tests.sessions import LARGE_TABLE_CONF, session_settings

# The tests run thousands of tiny jobs that finish before full JIT optimization would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SESSION_DEFAULTS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_records()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def two_runs(spark, tmp_path_factory) -> str:
    lake = Lake(spark, str(tmp_path_factory.mktemp("two-runs")))
    for run_date, export in ((DAY_1, FIRST_EXPORT), (DAY_2, SECOND_EXPORT)):
        write_export_to_lake(lake, export)
        run(lake, run_date)
    return lake.root


@pytest.fixture
def filled_lake(lake, two_runs) -> Lake:
    """Return a copy of the lake after two daily runs, which the test can safely modify."""
    shutil.copytree(two_runs, lake.root)
    return lake
