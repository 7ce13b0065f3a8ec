"""Shared test fixtures."""

import pytest
from hypothesis import HealthCheck, settings

from tests.support import folder_of, start_test_session

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the medium-sized input tables."""
    return str(folder_of("sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of the smallest input tables."""
    return str(folder_of("sf0.001"))


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Temporary directory for input tables created by a test."""
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Temporary directory for a job's output tables and state."""
    return str(tmp_path / "out")
