"""Shared fixtures for the Spark session and test tables."""

import pytest

from spindrift.session import build_session
from tests import awkward_tables
from tests.support import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs finish before the JVM's optimising compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("tests", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a data directory containing the edge-case tables, each split across two files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_tables.make_all_tables().items():
        append_rows(data_dir, table, rows[::2])
        append_rows(data_dir, table, rows[1::2])
    return str(data_dir)
