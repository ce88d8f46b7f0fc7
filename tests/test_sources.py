"""Tests for reading station files, storm downloads and snapshots. Malformed lines are synthetic."""

from datetime import datetime

import pytest
from spindrift.jobs.results_sql import HISTORY_FILE_LOAD
from spindrift.sources import snapshots, storms
from spindrift.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_report_line,
    make_snapshot,
    make_table_df,
)

NOON = datetime(2020, 1, 2, 12, 30)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_storm_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'EVENT_ID,NOTE,BEGIN_DATE,BEGIN_TIME\n7,"two,\nlines",01/02/2020,130\n',
        "utf-8-sig",
    )
    (tmp_path / "b.csv").write_bytes(
        b'EVENT_TYPE,EVENT_ID\r\n\r\n"A ""Gale"" ",1.5\r\n"",8'
    )
    assert_rows(
        storms.parse_storm_files(storms.scan_storm_files(spark, str(tmp_path))),
        [
            ("a.csv", 7, "01/02/2020", 130, None, datetime(2020, 1, 2, 1)),
            ("b.csv", None, None, None, 'A "Gale" ', None),
            ("b.csv", 8, None, None, None, None),
        ],
    )


def test_snapshot_lines_are_classified_as_reports_errors_or_comments(spark):
    line = make_report_line("007", NOON, wdir=99, wspd="7,5", gst=8.5)
    snapshot_rows = [
        make_snapshot(
            1, NOON, "#STN LAT", "", line + " # remark", line + " extra", "cut 37.5"
        ),
        make_snapshot(2, NOON, line) | {"status_code": 500},
    ]
    feed_df = make_table_df(spark, "feed_snapshots", snapshot_rows)
    reports_df = snapshots.parse_reports(feed_df)
    assert_rows(
        reports_df.select(
            "line_no", "station_id", "lat", "observed_at", "wdir", "wspd", "gst"
        ),
        [
            (3, "007", 37.5, NOON, 99.0, None, 8.5),
            (5, "cut", 37.5, None, None, None, None),
        ],
    )
    assert_rows(
        snapshots.find_feed_errors(feed_df).select("snapshot_id", "line_no", "problem"),
        [(1, 4, "too many fields"), (2, None, "failed poll")],
    )
