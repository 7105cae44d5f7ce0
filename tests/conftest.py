"""Shared fixtures for the Spark session, data directories and lake."""

import os

import pytest

from docklake.lake import Lake
from docklake.operators.frames import create_local_frame
from docklake.session import SHARED_FOLDER_SETTING, get_session
from tests import awkward_data
from tests.builders import LAT, LON, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = get_session("docklake-tests", "local[*,2]", settings)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of a realistic dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its directory."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stations(spark):
    """Return a station dimension with IDs 1 and 2."""
    rows = [{"station_id": station_id, "lat": LAT, "lon": LON} for station_id in (1, 2)]
    return create_local_frame(spark, rows, "station_id bigint, lat double, lon double")
