import os
from pathlib import Path

import pytest

from tests.support import LARGE_DATA_CONF, Landing, session_settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    """Return an empty landing zone for tables created by the test."""
    return Landing(tmp_path / "landed")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
