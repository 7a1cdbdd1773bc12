"""Shared Spark session and dataset fixtures."""

import os
import time
from pathlib import Path

import pytest

from tests import datasets
from tillwatch.session import build_session
from tillwatch.sources.workspace import temporary_scratch

# Spark converts timestamps to Python datetimes in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a DST time zone far from UTC, to catch time-zone-dependent results."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillwatch tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def sample_data():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})
