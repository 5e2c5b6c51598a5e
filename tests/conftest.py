"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import pretending_to_be_large, setting
from trailvec.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to the large sample dataset."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the medium sample dataset."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to the small sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, parts=1)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def as_if_large(spark):
    with pretending_to_be_large(spark):
        yield


@pytest.fixture(params=["sample", "awkward"])
def any_data_dir(request):
    """Parametrize over the sample dataset and the edge-case dataset, treating the latter as large."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data_dir")
