"""Fixtures for the shared Spark session and the test datasets."""

import itertools
import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tillbook.runtime import CHECKPOINT_DIR_SETTING, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC, with DST, exposes any dependence on the session time zone.
    settings = {
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_local_session(**settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew threshold so that any key with more than a few rows is a hot key."""
    monkeypatch.setattr("tillbook.operators.skew.ROWS_PER_SLICE", 3)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(data_dir):
    """Return the path to two years of sample data for a small shop."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write an edge-case dataset with low-cardinality keys, many ties and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sparse(tmp_path_factory):
    """Write a few edge-case rows spread over years, leaving most days and some months empty."""
    rows = generate_edge_case_tables(seed=3, days=900, share=0.08)
    return write_tables(tmp_path_factory.mktemp("sparse"), **rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows, by table, to a new folder; omitted tables are empty."""
    counter = itertools.count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def target(tmp_path):
    """Return a temporary warehouse path for output tables."""
    return str(tmp_path / "warehouse")
