from __future__ import annotations

import pytest

from paystrata.operators.skew import HOT_KEY_ROWS, HOT_KEY_VERSIONS
from paystrata.session import build_session
from paystrata.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition on 2024-03-10, to expose any time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Performance tests read stage metrics, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_keys_are_busy(settings):
    """Lower the hot key thresholds so that a few rows trigger skew handling (salting and slicing)."""
    for key, _ in (HOT_KEY_ROWS, HOT_KEY_VERSIONS):
        settings(key, 8)
