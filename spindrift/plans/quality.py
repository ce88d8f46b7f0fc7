"""Data quality queries for file deliveries, missing values, coverage and cleaned readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.functions.numbers import all_present, is_finite_sql
from spindrift.functions.times import month_start
from spindrift.measures import (
    GENERIC_MISSING_CODES,
    DESCRIPTIVE_NAMES,
    FEATURES,
    MEASURES,
    PER_MEASURE_MISSING_CODES,
    WAVE_MEASURES,
    WIND_MEASURES,
)
from spindrift.operators.cleaning import nullify_missing_codes, profile_missing_values
from spindrift.operators.frames import aggregate_per_measure
from spindrift.sources.readings import (
    clean_readings,
    read_observations,
    with_observed_at,
)
from spindrift.sources.station_files import delivery_report, parse_lines
from spindrift.sources.tables import read_table

PREVIEW_ROWS = 5
# HyperLogLog sketches with 2 ** 14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14
# Measures that always vary within a day, unlike wave periods or visibility.
FLUCTUATING_MEASURES = ("wspd", "gst", "wvht", "pres", "atmp")
STUCK_HOURS = 12
STUCK_READINGS = 4


def missing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each expected file's deliveries, line count and status (loaded, empty or missing)."""
    expected_files = read_table(spark, data_dir, "wanted_files")
    return delivery_report(expected_files, read_table(spark, data_dir, "history_lines"))


def station_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected line counts and the time range per file, even if it is empty."""
    is_accepted = F.col("reason").isNull()
    accepted_timestamp = F.when(is_accepted, F.col("observed_at"))
    lines = read_table(spark, data_dir, "history_lines")
    file_stats = (
        parse_lines(lines)
        .groupBy("file_path")
        .agg(
            F.count_if(is_accepted).alias("accepted_count"),
            F.count_if(~is_accepted).alias("rejected_count"),
            F.min(accepted_timestamp).alias("first_at"),
            F.max(accepted_timestamp).alias("last_at"),
        )
    )
    files = lines.select("file_path").distinct().join(file_stats, "file_path", "left")
    return files.fillna(0, ["accepted_count", "rejected_count"])


def readings_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with a timestamp, descriptive column names and missing codes nulled."""
    readings = nullify_missing_codes(
        with_observed_at(read_table(spark, data_dir, "readings")), MEASURES
    )
    renamed_cols = [
        F.col(measure).alias(DESCRIPTIVE_NAMES[measure]) for measure in MEASURES
    ]
    return readings.select("reading_id", "station_id", "observed_at", *renamed_cols)


def missing_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the generic 99/999 missing-value rule per station and measure.

    A measure-specific code counts as "caught" if the rule matches it and "leaked" otherwise. Valid
    values of 99 or 999, which the rule wrongly nulls, count as "erased".
    """

    def build_aggregations(measure: str) -> dict[str, str]:
        measure_codes = set(PER_MEASURE_MISSING_CODES[measure])
        generic_codes = set(GENERIC_MISSING_CODES[measure])
        finite_count = f"count_if({is_finite_sql(measure)})"
        true_positives, false_negatives, false_positives = (
            (
                f"count_if({measure} IN ({', '.join(map(str, sorted(codes)))}))"
                if codes
                else "0L"
            )
            for codes in (
                measure_codes & generic_codes,
                measure_codes - generic_codes,
                generic_codes - measure_codes,
            )
        )
        return {
            "blank_count": f"count(*) - {finite_count}",
            "caught_count": true_positives,
            "leaked_count": false_negatives,
            "erased_count": false_positives,
            "good_count": f"{finite_count} - {true_positives} - {false_negatives} - {false_positives}",
        }

    return aggregate_per_measure(
        read_table(spark, data_dir, "readings"),
        ["station_id"],
        MEASURES,
        build_aggregations,
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and present values per measure and flag measures complete enough to keep."""
    return profile_missing_values(read_table(spark, data_dir, "readings"), MEASURES)


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings, where sparse measures are all null and the rest have no nulls.

    The attached report lists the dropped measures and the row counts before and after cleaning.
    """
    cleaning_result = clean_readings(read_table(spark, data_dir, "readings"))
    readings = cleaning_result.rows.select(
        "reading_id", "station_id", "observed_at", *MEASURES
    )
    return with_report(readings, **cleaning_result.report)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's time range, active days, and total, wind and wave reading counts."""
    readings = with_observed_at(read_table(spark, data_dir, "readings"))
    has_timestamp = F.col("observed_at").isNotNull()
    daily_stats = readings.groupBy(
        "station_id", F.to_date("observed_at").alias("obs_date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count_if(has_timestamp & all_present(WIND_MEASURES)).alias("wind_count"),
        F.count_if(has_timestamp & all_present(WAVE_MEASURES)).alias("wave_count"),
    )
    return daily_stats.groupBy("station_id").agg(
        F.sum("reading_count").alias("reading_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count("obs_date").alias("day_count"),
        F.sum("wind_count").alias("wind_count"),
        F.sum("wave_count").alias("wave_count"),
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no readings between each station's active days."""
    readings = read_observations(spark, data_dir)
    active_days = readings.select(
        "station_id", F.col("obs_date").alias("day")
    ).distinct()
    next_day = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    gaps = active_days.withColumn("next_day", next_day).select(
        "station_id",
        F.date_add("day", 1).alias("first_date"),
        F.date_sub("next_day", 1).alias("last_date"),
        (F.datediff("next_day", "day") - 1).alias("day_count"),
    )
    return gaps.filter(F.col("day_count") > 0)


def stuck_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a sensor reported only one value, at least four times over 12 hours or more.

    These days pass every missing-code check but narrow the anomaly bands of subsequent days.
    The span is measured in minutes from the first reading to the last, and duplicates are counted.
    """

    def build_aggregations(measure: str) -> dict[str, str]:
        minute_of_day = f"if({measure} IS NULL, NULL, 60 * obs_hour + obs_minute)"
        meets_min_duration = (
            f"max({minute_of_day}) - min({minute_of_day}) >= {60 * STUCK_HOURS}"
        )
        is_stuck = f"min({measure}) = max({measure}) AND {meets_min_duration}"
        return {
            "stuck_value": f"if({is_stuck}, max({measure}), NULL)",
            "reading_count": f"count({measure})",
        }

    readings = read_observations(
        spark, data_dir, optional=FLUCTUATING_MEASURES, codes=PER_MEASURE_MISSING_CODES
    )
    daily_stats = aggregate_per_measure(
        readings, ["station_id", "obs_date"], FLUCTUATING_MEASURES, build_aggregations
    )
    return daily_stats.filter(F.col("reading_count") >= STUCK_READINGS).dropna(
        subset="stuck_value"
    )


def network_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and estimate distinct stations and station-hours per month.

    Each task shuffles two small HyperLogLog sketches per month instead of its distinct values.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    month = month_start(F.col("obs_date")).alias("month_start")
    return (
        read_observations(spark, data_dir)
        .groupBy(month)
        .agg(
            F.count("*").alias("reading_count"),
            estimate_distinct_count("station_id").alias("station_count"),
            estimate_distinct_count("station_id", "obs_day", "obs_hour").alias(
                "station_hour_count"
            ),
        )
    )


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each station's five earliest readings, breaking ties by lowest reading_id.

    Spark applies the limit in each task before the shuffle, so high-volume stations cause no skew.
    """
    station_window = Window.partitionBy("station_id").orderBy(
        "observed_at", "reading_id"
    )
    return (
        read_observations(spark, data_dir, optional=FEATURES)
        .withColumn("row_no", F.row_number().over(station_window))
        .filter(F.col("row_no") <= PREVIEW_ROWS)
        .select("station_id", "row_no", "reading_id", "observed_at", *FEATURES)
    )


def watched_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched stations' readings that have wind speed, gust and pressure.

    The watch list is small and manually maintained, so it is collected to the driver. Unlike a
    join, the resulting filter is pushed down to the scan.
    """
    measures = ("wspd", "gst", "pres")
    watched_ids = [
        row.station_id
        for row in read_table(spark, data_dir, "watch_stations").collect()
    ]
    return (
        read_observations(spark, data_dir, required=measures)
        .filter(F.col("station_id").isin(watched_ids))
        .select("reading_id", "station_id", "observed_at", *measures)
    )
