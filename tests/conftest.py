"""Fixtures for a shared Spark session, test datasets and an empty per-test namespace."""

import os
import uuid

import pytest

from tallyhouse.operators import running
from tallyhouse.session import get_session
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the tables"))


@pytest.fixture
def crowded(monkeypatch):
    """Lower the skew threshold so that keys with only a few rows are split into blocks."""
    monkeypatch.setattr(running, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(running, "CROWDED_ROWS", 3)
