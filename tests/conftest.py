import os
from pathlib import Path

import pytest

from dayshelf.session import build_session
from tests.odd_feeds import write_edge_case_feeds
from tests.support import stage_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of raw tables containing nulls, duplicates and extreme values."""
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture
def staged(tmp_path):
    """Return a function that appends rows to the staged raw tables and returns their directory."""
    return lambda **tables: stage_tables(tmp_path / "raw", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "warehouse")
