"""Shared fixtures for Spark sessions, input folders and warehouses."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthbook.plans.books import JobConfig
from hearthbook.session import build_session
from hearthbook.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.messy import generate_messy_tables

# Force the query plans used for large data: no automatic broadcast joins or partition coalescing.
CLUSTER_PLAN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "hearthbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # Use a zone far from UTC to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """A folder of input tables with edge-case values, each split across three files."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), files=3, **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.for_trial(spark)


@pytest.fixture
def kept(warehouse) -> JobConfig:
    """A job config whose warehouse persists across job runs."""
    return JobConfig(warehouse)


@pytest.fixture(scope="session")
def cluster_like_session(spark) -> SparkSession:
    """A separate session with ``CLUSTER_PLAN_CONFIG``, for work shared across tests."""
    session = spark.newSession()
    for key, value in CLUSTER_PLAN_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    for key, value in CLUSTER_PLAN_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_PLAN_CONFIG:
        spark.conf.unset(key)
