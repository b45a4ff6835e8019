"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables for each scale factor."""

import os

import pytest

from rankfolio.operators.census import MAX_GROUP_ROWS_SETTING
from rankfolio.session import build_session
from tests.odd_market import odd_market
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces the plans for large, skewed data: nearly all groups are split and auto-broadcast is off.

    The session time zone is far from UTC, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    """Run a test with both the small-group and large-group query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return odd_market(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_source_tables(tmp_path_factory.mktemp("odd_market"), **odd_tables)
