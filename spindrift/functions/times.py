"""Date and time expressions for TIMESTAMP_NTZ columns.

Spark's date_trunc and timestampdiff convert these timestamps to the session time zone, which
shifts values in a daylight saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1000, 9999
# Storm listings format dates as MM/dd/yyyy and times as HHMM without leading zeros.
LISTING_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
MAX_HHMM = 2359


def is_valid_time(year: str, month: str, day: str, hour: str, minute: str) -> Column:
    """Check whether the five named columns form a valid timestamp with a four-digit year.

    As a filter, this is cheaper than building the timestamp and its range checks are pushed down.
    """
    return F.expr(f"""
        {year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
        AND {month} BETWEEN 1 AND 12
        AND {day} BETWEEN 1 AND CASE
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} != 2 THEN 31
            WHEN {year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0) THEN 29
            ELSE 28 END
        AND {hour} BETWEEN 0 AND 23
        AND {minute} BETWEEN 0 AND 59
    """)


def timestamp_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from its components. Invalid values yield null instead of rolling over."""
    timestamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(year.between(FIRST_YEAR, LAST_YEAR), timestamp)


def parse_listing_timestamp(date: Column, hhmm: Column) -> Column:
    """Parse an MM/dd/yyyy date and an HHMM integer as a timestamp; null if either is invalid."""
    return _build_listing_timestamp(date, hhmm, hhmm % 100)


def parse_listing_hour(date: Column, hhmm: Column) -> Column:
    """Like parse_listing_timestamp, but ignore minutes, valid or not: 59 -> 00:00, 130 -> 01:00."""
    return _build_listing_timestamp(date, hhmm, F.lit(0))


def _build_listing_timestamp(date: Column, hhmm: Column, minute: Column) -> Column:
    month, day, year = (
        F.split_part(date, F.lit("/"), F.lit(n)).try_cast("int") for n in (1, 2, 3)
    )
    return F.when(
        date.rlike(LISTING_DATE_PATTERN) & hhmm.between(0, MAX_HHMM),
        timestamp_from_parts(year, month, day, (hhmm / 100).cast("int"), minute),
    )


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add the given number of hours to a timestamp."""
    return timestamp + hours * F.expr("INTERVAL 1 HOUR")


def hour_start() -> Column:
    """Return the start of the observation's hour, built from obs_date and obs_hour."""
    return add_hours(F.col("obs_date").cast("timestamp_ntz"), F.col("obs_hour"))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from start to end."""
    return (end - start).cast("interval minute").cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from start to end."""
    return (end - start).cast("interval hour").cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from start to end."""
    return F.datediff(end, start)


def hour_number(timestamp: Column) -> Column:
    """Return hours since the Unix epoch, for windows and joins over adjacent hours."""
    return F.unix_date(F.to_date(timestamp)) * 24 + F.hour(timestamp)
