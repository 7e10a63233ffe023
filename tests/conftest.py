"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest

from answerpace.session import build_session
from tests import sites

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST and a half-hour offset to expose any dependence on the session zone.
    session = build_session(
        "answerpace tests",
        "local[4]",
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_site(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_site(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_site(tmp_path_factory):
    return sites.write_site(
        tmp_path_factory.mktemp("messy"), **sites.messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return sites.write_site(tmp_path_factory.mktemp("empty"))
