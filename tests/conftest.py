"""Jobs are tested twice: on the sample tables with default settings, and on edge-case tables with a tiny block size."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import SparkSession

from seriesmill.runtime import BLOCK_ROWS_SETTING, SERIES_ROWS_SETTING
from tests.odd_tables import write_edge_case_tables
from tests.support import JobRunner

BACKGROUND_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def blocked_spark(spark):
    """Return a session that splits all but the shortest series into blocks and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(SERIES_ROWS_SETTING, "4")
    session.conf.set(BLOCK_ROWS_SETTING, "16")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def pool(spark):
    executor = ThreadPoolExecutor(BACKGROUND_JOBS)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def monkeypatch(monkeypatch, pool):
    """Wait for background jobs to finish before patching, so that patches cannot affect them."""
    barrier = Barrier(BACKGROUND_JOBS)
    list(pool.map(lambda _: barrier.wait(), range(BACKGROUND_JOBS)))
    return monkeypatch


@pytest.fixture(scope="session")
def sample(spark, pool, tmp_path_factory):
    return JobRunner(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        tmp_path_factory.mktemp("sample"),
        pool,
    )


@pytest.fixture(scope="session")
def odd(blocked_spark, pool, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(tables_dir)
    return JobRunner(blocked_spark, tables_dir, tmp_path_factory.mktemp("odd"), pool)


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["spark", "blocked_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request):
    """Start the ``JOBS`` of the selected test modules concurrently, as query planning dominates on tables this small."""
    for item in request.session.items:
        jobs = getattr(item.module, "JOBS", ())
        for fixture_name in (
            ("sample", "odd") if "TEST_DATA_DIR" in os.environ else ("odd",)
        ):
            if jobs and {fixture_name, "data"} & set(item.fixturenames):
                request.getfixturevalue(fixture_name).start(jobs)
