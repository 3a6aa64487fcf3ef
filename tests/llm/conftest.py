import pytest


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the sample data directory, which contains a small corpus, a benchmark and web pages."""
    return str(data_root / "sf0.01")
