"""Climate normals and extremes: summary statistics, quantiles, baselines and high-wave spells."""

import itertools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindrift.functions.numbers import all_present
from spindrift.measures import DIRECTIONS, MEASURES, PER_MEASURE_MISSING_CODES
from spindrift.operators.clipping import compute_clipped_baseline
from spindrift.operators.frames import (
    aggregate_per_measure,
    create_literal_df,
    zero_rounding_noise,
)
from spindrift.operators.joins import join_lookup
from spindrift.operators.labels import label_index, label_per_observation
from spindrift.operators.spans import find_runs_above_threshold
from spindrift.operators.statistics import QUARTILES, describe
from spindrift.sources.readings import clean_readings, read_observations
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table

# An approximate quantile's rank error is at most count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
EXTREME_QUANTILE = 0.99
DANGEROUS_WAVE_METRES = 4.0
MAX_GAP_IN_SPELL = timedelta(hours=6)
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
# Wind rose speed bin width and lower bound of the open-ended top bin, in metres per second.
SPEED_STEP, TOP_SPEED_CLASS = 5, 20


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact count, mean, stddev, min, max and quartiles after cleaning."""
    cleaned = clean_readings(read_table(spark, data_dir, "readings"))
    return describe(cleaned.rows, cleaned.kept)


def yearly_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's yearly count, min, max and approximate quartiles in a single pass."""

    def build_aggregates(measure: str) -> dict[str, str]:
        quantiles_sql = ", ".join(map(str, QUARTILES.values()))
        return {
            "value_count": f"count({measure})",
            "min_value": f"min({measure})",
            "quartiles": f"percentile_approx({measure}, array({quantiles_sql}), {QUANTILE_ACCURACY})",
            "max_value": f"max({measure})",
        }

    readings = read_observations(spark, data_dir, optional=MEASURES)
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        aggregate_per_measure(readings, ["obs_year"], MEASURES, build_aggregates)
        .filter(F.col("value_count") > 0)
        .select(
            "obs_year", "measure", "value_count", "min_value", *quartiles, "max_value"
        )
    )


def station_extremes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's approximate p99 gust and wave height, with exceedance counts."""
    measures = ["gst", "wvht"]
    keys = ["station_id", "measure"]
    values = (
        read_observations(spark, data_dir, optional=measures)
        .unpivot(["reading_id", "station_id", "obs_date"], measures, "measure", "value")
        .dropna(subset="value")
    )
    thresholds = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", EXTREME_QUANTILE, QUANTILE_ACCURACY).alias("p99"),
    )
    # The threshold is an observed value, so each station and measure retains at least one row.
    upper_tail = join_lookup(values, thresholds, keys, "reading_id").filter(
        F.col("value") >= F.col("p99")
    )
    daily_exceedances = upper_tail.groupBy(*thresholds.columns, "obs_date").agg(
        F.count_if(F.col("value") > F.col("p99")).alias("extremes")
    )
    return daily_exceedances.groupBy(*thresholds.columns).agg(
        F.sum("extremes").alias("extreme_count"),
        F.count_if(F.col("extremes") > 0).alias("extreme_days"),
    )


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal, min and max per station, calendar month and measure across all years.

    The normal is a mean of daily means, so days are weighted equally at any reporting frequency.
    Only each measure's own missing-value code is nullified. Directions are excluded because their
    arithmetic mean is not meaningful.
    """

    def build_daily_aggregates(measure: str) -> dict[str, str]:
        return {
            "mean": f"avg({measure})",
            "low": f"min({measure})",
            "high": f"max({measure})",
        }

    measures = [measure for measure in MEASURES if measure not in DIRECTIONS]
    readings = read_observations(
        spark, data_dir, optional=measures, codes=PER_MEASURE_MISSING_CODES
    )
    daily_stats = aggregate_per_measure(
        readings, ["station_id", "obs_date"], measures, build_daily_aggregates
    )
    monthly_stats = (
        daily_stats.filter(F.col("mean").isNotNull())
        .groupBy("station_id", F.month("obs_date").alias("month_no"), "measure")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("mean").alias("normal_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )
    return zero_rounding_noise(monthly_stats, "normal_value", "min_value", "max_value")


def high_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's continuous runs of waves of at least 4 m, with their length and peak."""
    readings = read_observations(spark, data_dir, required=["wvht"])
    wave_heights = readings.groupBy("station_id", "observed_at").agg(
        F.max("wvht").alias("wvht")
    )
    spells = find_runs_above_threshold(
        wave_heights, "wvht", DANGEROUS_WAVE_METRES, MAX_GAP_IN_SPELL
    )
    peak = F.col("peak").alias("peak_wvht")
    return spells.select(
        "station_id", "started_at", "ended_at", "time_count", peak, "peak_at"
    )


def wind_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's baseline wind speed after iterative two-sigma clipping."""
    wind_readings = read_table(spark, data_dir, "readings").filter(
        all_present(["wspd"])
    )
    return compute_clipped_baseline(wind_readings, "wspd")


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wind frequency by 16-point compass sector and speed bin."""
    num_sectors = len(COMPASS_POINTS)
    sector_index = (
        F.floor(F.col("wdir") / (360 / num_sectors) + 0.5) % num_sectors
    ).cast("int")
    sector = F.when(F.col("wspd") == 0, "calm").otherwise(
        F.lit(list(COMPASS_POINTS))[sector_index]
    )
    speed_bin = (
        F.floor(F.least("wspd", F.lit(TOP_SPEED_CLASS)) / SPEED_STEP) * SPEED_STEP
    )
    station_total = F.sum("reading_count").over(Window.partitionBy("station_id"))
    return (
        read_observations(spark, data_dir, required=["wspd"])
        .filter("wdir BETWEEN 0 AND 360 AND wspd >= 0")
        .groupBy(
            "station_id",
            sector.alias("sector"),
            speed_bin.cast("int").alias("speed_from"),
        )
        .agg(F.count("*").alias("reading_count"))
        .withColumn("station_share", F.col("reading_count") / station_total)
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise-complete Pearson correlations among the measures and the storm label.

    Only each measure's own missing-value code is nullified, and directions are excluded. Each task
    shuffles only the partial aggregates for the 66 pairs.
    """
    measures = [measure for measure in MEASURES if measure not in DIRECTIONS]
    variables = sorted([*measures, "storm"])
    readings = read_observations(
        spark, data_dir, optional=measures, codes=PER_MEASURE_MISSING_CODES
    )
    labelled = label_per_observation(readings, read_storms(spark, data_dir)).withColumn(
        "storm", label_index()
    )
    pairs = (
        labelled.select(F.array(*variables).alias("values"))
        .select("values", F.posexplode("values").alias("first", "a"))
        .filter("a IS NOT NULL")
        .select("first", "a", F.posexplode("values").alias("second", "b"))
        .filter("b IS NOT NULL AND first < second")
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = pairs.groupBy("first", "second").agg(
        F.count("*").alias("pair_count"),
        F.when(has_variance, pearson).alias("correlation"),
    )
    pair_names = create_literal_df(
        spark,
        [(*a, *b) for a, b in itertools.combinations(enumerate(variables), 2)],
        "first int, variable_a string, second int, variable_b string",
    )
    named_correlations = pair_names.join(
        correlations, ["first", "second"], "left"
    ).drop("first", "second")
    return zero_rounding_noise(
        named_correlations.fillna(0, "pair_count"), "correlation"
    )
