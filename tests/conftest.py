"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os

import pytest

from riskloom.jobs import JOBS
from riskloom.operators import skew
from riskloom.session import build_session
from riskloom.sources import stored_table
from tests.tables import write_dirty_copy, write_sources


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_keys_are_heavy(monkeypatch):
    """Lower the hot key threshold to 12 rows so small tables trigger skew handling."""
    monkeypatch.setattr(skew, "HEAVY_ROWS", 12)


@pytest.fixture
def small_buckets(monkeypatch):
    """Lower the bucket size so versioned tables of a few kilobytes span multiple buckets."""
    monkeypatch.setattr(stored_table, "BUCKET_BYTES", 500)
    monkeypatch.setattr(stored_table, "MAX_BUCKETS", 16)


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a job on the given tables, leaving all other source tables empty."""
    return lambda job, **tables: JOBS[job](spark, write_sources(tmp_path, **tables))


def _data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    return write_dirty_copy(tiny_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
