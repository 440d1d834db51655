import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir():
    """Return the directory of a 10,000-document corpus, large enough to measure held-out accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
