"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import inputs
from tradeledger.operators.timeline import HOT_GROUP_ROWS
from tradeledger.scratch import release_scratch
from tradeledger.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms1g -Xmn384m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with auto broadcast joins disabled, a low hot-key threshold and a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_GROUP_ROWS, "60")
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample tables at three scale factors, or skip the test if it is not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def land(tmp_path_factory):
    """Return a function that writes input tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: inputs.write_tables(
        tmp_path_factory.mktemp("landing"), tables
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return inputs.write_tables(
        tmp_path_factory.mktemp("messy"), inputs.generate_messy_tables()
    )
