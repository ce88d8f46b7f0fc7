"""Queries that join storm events to the readings taken at, near or during them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.functions.times import (
    hour_start,
    parse_listing_timestamp,
    minutes_between,
)
from spindrift.measures import PER_MEASURE_MISSING_CODES, WIND_MEASURES
from spindrift.operators import series
from spindrift.operators.joins import join_nearest, join_time_range
from spindrift.operators.labels import (
    NO,
    storm_hour_join_condition,
    label_per_observation,
    join_storms_to_observations,
    filter_typed_storms,
)
from spindrift.sources.readings import read_observations
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table


def storm_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storm counts and event types by start hour."""
    storms = read_storms(spark, data_dir).filter(F.col("storm_hour").isNotNull())
    return storms.groupBy("storm_hour").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        F.count("event_type").alias("typed_count"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
    )


def storm_reading_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join storms to the wind readings at their storm_hour, keeping unmatched storms with nulls."""
    readings = read_observations(spark, data_dir, optional=WIND_MEASURES)
    on_hour_readings = readings.filter(F.col("obs_minute") == 0)
    return join_storms_to_observations(
        read_storms(spark, data_dir), on_hour_readings
    ).select(
        "event_id",
        "event_type",
        "storm_hour",
        "reading_id",
        "station_id",
        *WIND_MEASURES
    )


def reading_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to storms on observed_at = storm_hour, defaulting event_type to 'no'."""
    readings = read_observations(spark, data_dir)
    return (
        readings.join(read_storms(spark, data_dir), storm_hour_join_condition(), "left")
        .select("reading_id", "station_id", "observed_at", "event_id", "event_type")
        .fillna(NO, "event_type")
    )


def hourly_storm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one label per reading, truncating to the hour so off-hour readings also match."""
    readings = read_observations(spark, data_dir)
    hourly = readings.withColumn("hour_start", hour_start())
    labelled = label_per_observation(
        hourly, read_storms(spark, data_dir), at="hour_start"
    )
    return labelled.select(
        "reading_id", "station_id", "hour_start", "event_count", "label"
    )


def nearest_storm_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the previous and next storm hour for each reading, with both gaps in minutes."""
    hours = filter_typed_storms(read_storms(spark, data_dir)).select("storm_hour")
    readings = read_observations(spark, data_dir).select("reading_id", "observed_at")
    return join_nearest(
        readings, "observed_at", hours, "previous_hour", "next_hour"
    ).withColumns(
        {
            "minutes_since": minutes_between(
                F.col("previous_hour"), F.col("observed_at")
            ),
            "minutes_until": minutes_between(F.col("observed_at"), F.col("next_hour")),
        }
    )


def storm_peak_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max gust, max wave height, min pressure and mean wind speed during each storm.

    Readings are pre-aggregated across stations to one row per minute, so the range join scales
    with the time span rather than the number of stations.
    """
    storm_columns = ("event_id", "event_type", "began_at", "ended_at")
    period_bounds = {
        "began_at": parse_listing_timestamp(F.col("begin_date"), F.col("begin_time")),
        "ended_at": parse_listing_timestamp(F.col("end_date"), F.col("end_time")),
    }
    storms = (
        read_table(spark, data_dir, "storm_events")
        .withColumns(period_bounds)
        .select(*storm_columns)
    )
    storms = storms.filter(F.col("began_at") <= F.col("ended_at")).distinct()

    measures = ("wspd", "gst", "wvht", "pres")
    readings = read_observations(
        spark, data_dir, optional=measures, codes=PER_MEASURE_MISSING_CODES
    )
    minute_stats = readings.groupBy("observed_at").agg(
        F.count("*").alias("readings"),
        F.max("gst").alias("gst"),
        F.max("wvht").alias("wvht"),
        F.min("pres").alias("pres"),
        F.sum("wspd").alias("wspd_sum"),
        F.count("wspd").alias("wspd_count"),
    )
    storm_minutes = join_time_range(
        storms, minute_stats, "began_at", "ended_at", "observed_at"
    )
    return storm_minutes.groupBy(*storm_columns).agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("reading_count"),
        F.max("gst").alias("max_gst"),
        F.max("wvht").alias("max_wvht"),
        F.min("pres").alias("min_pres"),
        F.try_divide(F.sum("wspd_sum"), F.sum("wspd_count")).alias("mean_wspd"),
    )


def anomaly_storm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate high wind anomalies and storms per station, over days with a rolling band."""
    daily = series.resample(
        read_observations(spark, data_dir, required=["wspd"]), ["wspd"]
    )
    days_with_band = series.with_band(daily, "wspd").filter(
        F.col("band_mean").isNotNull()
    )
    storms = filter_typed_storms(read_storms(spark, data_dir))
    storm_days = storms.select(F.to_date("storm_hour").alias("storm_day")).distinct()
    is_high_anomaly = series.band_side("wspd").eqNullSafe("high")
    has_storm = F.col("storm_day").isNotNull()
    return (
        days_with_band.join(storm_days, F.col("obs_date") == F.col("storm_day"), "left")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("judged_days"),
            F.count_if(is_high_anomaly & has_storm).alias("both_days"),
            F.count_if(is_high_anomaly & ~has_storm).alias("windy_only_days"),
            F.count_if(~is_high_anomaly & has_storm).alias("stormy_only_days"),
            F.count_if(~is_high_anomaly & ~has_storm).alias("neither_days"),
        )
    )
