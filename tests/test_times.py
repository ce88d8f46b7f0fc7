"""Tests for date and time expressions, checked against Python's datetime."""

from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from spindrift.functions import times
from spindrift.operators.frames import create_literal_df
from tests.support import tuples


def _datetime_or_none(*parts):
    try:
        return datetime(*parts) if parts[0] >= 1000 else None
    except (TypeError, ValueError):
        return None


def test_only_valid_datetime_parts_produce_timestamps(spark):
    years = (None, 99, 1900, 2000, 2019, 2020, 10_000)
    months = (None, 0, 1, 2, 4, 12, 13)
    days = (None, 0, 1, 28, 29, 30, 31, 32)
    times_of_day = ((0, 0), (23, 59), (24, 0), (0, 60), (-1, 0), (0, None))
    rows = [
        (*date, *time_of_day)
        for *date, time_of_day in product(years, months, days, times_of_day)
    ]
    df = create_literal_df(spark, rows, "y int, mo int, d int, h int, mi int")
    part_cols = [F.col(name) for name in df.columns]
    actual = tuples(
        df.select(
            times.timestamp_from_parts(*part_cols), times.is_valid_time(*df.columns)
        )
    )
    for row, (timestamp, is_valid) in zip(rows, actual):
        assert (timestamp, bool(is_valid)) == (
            _datetime_or_none(*row),
            _datetime_or_none(*row) is not None,
        ), row


def test_parses_listing_times_as_unpadded_hhmm(spark):
    cases = [
        ("01/02/2020", 59, datetime(2020, 1, 2, 0), datetime(2020, 1, 2, 0, 59)),
        ("01/02/2020", 130, datetime(2020, 1, 2, 1), datetime(2020, 1, 2, 1, 30)),
        ("01/02/2020", 2359, datetime(2020, 1, 2, 23), datetime(2020, 1, 2, 23, 59)),
        ("01/02/2020", 1075, datetime(2020, 1, 2, 10), None),
        ("01/02/2020", 2400, None, None),
        ("01/02/2020", -1, None, None),
        ("1/2/2020", 100, None, None),
        ("02/30/2020", 100, None, None),
        ("01/02/2020\n", 100, None, None),
        (None, 100, None, None),
    ]
    df = create_literal_df(
        spark, [case[:2] for case in cases], "date string, clock int"
    )
    listing_cols = F.col("date"), F.col("clock")
    result_df = df.select(
        "*",
        times.parse_listing_hour(*listing_cols),
        times.parse_listing_timestamp(*listing_cols),
    )
    assert tuples(result_df) == cases


def test_time_arithmetic_ignores_daylight_saving_gap(spark):
    before_dst_gap = datetime(2020, 3, 8, 0, 45)
    in_dst_gap = datetime(2020, 3, 8, 2, 30)
    schema = "before timestamp_ntz, at timestamp_ntz, obs_date date, obs_hour int"
    df = create_literal_df(
        spark, [(before_dst_gap, in_dst_gap, in_dst_gap.date(), 2)], schema
    )
    interval_cols = F.col("before"), F.col("at")
    result_df = df.select(
        times.hour_start(),
        times.minutes_between(*interval_cols),
        times.hours_between(*interval_cols),
    )
    assert tuples(result_df) == [(datetime(2020, 3, 8, 2), 105, 1)]
