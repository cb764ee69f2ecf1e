"""Fixture for the sample corpus."""

import pytest


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")
