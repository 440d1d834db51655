"""Shared fixtures for the Spark session and sample tables."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from filingworks.session import build_session
from tests.settings import CLUSTER_PLAN_CONF, session_settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the six raw sample tables (about 19,000 transaction records)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def cluster_plans(configure):
    configure(CLUSTER_PLAN_CONF)


@pytest.fixture
def large_tables(monkeypatch):
    """Force stored tables to use the large-table code paths regardless of size."""
    monkeypatch.setattr("filingworks.sources.stored._MIN_BYTES_TO_THIN", 0)
    monkeypatch.setattr("filingworks.sources.stored._MIN_BYTES_TO_INDEX", 0)
