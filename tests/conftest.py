import os
from pathlib import Path

import pytest

from fieldtally import build_session
from fieldtally.operators import skew
from tests.tables import tangled_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fieldtally tests", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tangled"), **tangled_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def large_data_settings() -> dict:
    """Return settings that force large-data code paths: hot keys, many partitions, shuffle joins."""
    return {
        skew.CROWDED_ROWS_SETTING: 8,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 4,
    }


@pytest.fixture
def as_if_large(configure, large_data_settings):
    configure(large_data_settings)


@pytest.fixture
def nothing_is_small(as_if_large, monkeypatch):
    """Extend ``as_if_large`` so that every table fails the broadcast size check."""
    monkeypatch.setattr(skew, "TINY_TABLE_BYTES", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
