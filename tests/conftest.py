import os
from pathlib import Path

import pytest

from tests import samples
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Return a session that treats nearly every key as a hot key and uses a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_spark(request, spark, hot_spark):
    return spark if request.param == "whole keys" else hot_spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
