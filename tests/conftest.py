import os
from pathlib import Path

import pytest

from cohortpay.operators import joins
from cohortpay.session import build_local_session


@pytest.fixture(scope="session")
def spark():
    session = build_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def all_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(all_tables):
    return str(all_tables / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(all_tables):
    return str(all_tables / "sf0.001")


@pytest.fixture
def folder(tmp_path):
    """Create an empty directory for a test's input tables."""
    (tmp_path / "input").mkdir()
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Set the broadcast threshold so that every lookup table exceeds it."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
