"""Read and clean historical station readings, combining their five time fields into a timestamp.

An observation is a row with a station_id, a valid time and measures. Its time is available as
observed_at (minute precision), obs_date (calendar date) and obs_hour (hour of day).
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.functions.numbers import MissingCodes, all_present
from spindrift.functions.times import is_valid_time, timestamp_from_parts
from spindrift.measures import GENERIC_MISSING_CODES, MEASURES
from spindrift.operators.cleaning import (
    CleaningResult,
    CleaningRules,
    nullify_missing_codes,
    drop_incomplete_rows,
)
from spindrift.sources.tables import read_table

log = logging.getLogger(__name__)

DATE_FIELDS = ("obs_year", "obs_month", "obs_day")
TIME_FIELDS = (*DATE_FIELDS, "obs_hour", "obs_minute")


def has_valid_time() -> Column:
    """Return true if a reading's time fields form a valid timestamp, otherwise false or null."""
    return is_valid_time(*TIME_FIELDS)


def with_observed_at(readings: DataFrame) -> DataFrame:
    """Add the observed_at timestamp, which is null where the time fields are invalid."""
    return readings.withColumn(
        "observed_at", timestamp_from_parts(*map(F.col, TIME_FIELDS))
    )


def select_invalid_time_readings(readings: DataFrame) -> DataFrame:
    """Return the raw readings whose time fields are invalid or null."""
    return readings.filter(~has_valid_time().eqNullSafe(True))


def to_observations(
    readings: DataFrame,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
    codes: MissingCodes = GENERIC_MISSING_CODES,
) -> DataFrame:
    """Convert readings with a valid time and all required measures to observations.

    Missing values in optional measures are replaced with null. Other measures are unchanged.
    """
    valid_readings = readings.filter(has_valid_time() & all_present(required, codes))
    return nullify_missing_codes(_with_date_columns(valid_readings), optional, codes)


def read_observations(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
    codes: MissingCodes = GENERIC_MISSING_CODES,
) -> DataFrame:
    """Read the readings table and convert it to observations."""
    return to_observations(
        read_table(spark, data_dir, "readings"), required, optional, codes
    )


def clean_readings(
    readings: DataFrame,
    required: Sequence[str] = (),
    rules: CleaningRules = CleaningRules(),
) -> CleaningResult:
    """Keep observations that have every required measure and every non-sparse measure."""
    result = drop_incomplete_rows(
        readings, MEASURES, required, rules, eligible=has_valid_time()
    )
    log.info("cleaned the readings: %s", result.report)
    return replace(result, rows=_with_date_columns(result.rows))


def _with_date_columns(valid_readings: DataFrame) -> DataFrame:
    """Add observed_at and obs_date independently, so daily queries never compute the timestamp."""
    return with_observed_at(valid_readings).withColumn(
        "obs_date", F.make_date(*DATE_FIELDS)
    )
