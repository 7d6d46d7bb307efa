"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # DST skips midnight once a year here, exposing any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a dataset with about 300 training members."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a dataset with about 3,000 training members, enough to test model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with every kind of data quality issue.

    The data is skewed: one member accounts for a third of all rows.
    """
    return made_up.write_dataset(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
