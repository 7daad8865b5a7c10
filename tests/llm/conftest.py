import os
from pathlib import Path

import pytest

from citytrips.llm import parcels


@pytest.fixture(scope="session")
def smallest_dir():
    """Realistic dataset with 200 documents and 50 pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def relays(monkeypatch):
    """Force the relayed shuffle path normally used only for very large block counts."""
    monkeypatch.setattr(parcels, "MOST_DIRECT_ADDRESSES", 1)
