"""Forecast storm onset from current conditions and pressure tendency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindrift.functions.times import add_hours, hour_number
from spindrift.measures import FEATURES
from spindrift.models.classifiers import (
    RANDOM_FOREST,
    StormModel,
    random_forest,
    prepare_training_data,
)
from spindrift.models.metrics import compute_overall_metrics
from spindrift.operators import series
from spindrift.operators.frames import create_empty_df, zero_rounding_noise
from spindrift.operators.labels import label_per_observation
from spindrift.operators.sampling import TEST_FRACTION, TRAIN, undersample
from spindrift.sources.readings import to_observations
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table
from spindrift.storage.outputs import JobOutput, write_report, write_table
from spindrift.storage.scratch import create_scratch_folder, staging

FORECAST_FEATURES = (*FEATURES, "pres_change")
HORIZON_HOURS = 6
TENDENCY_HOURS = 3
# Also treat the pressure sentinel 9999 as missing: it would distort hourly means and their differences.
FEATURE_MISSING_CODES = dict.fromkeys(FEATURES, (99.0, 999.0, 9999.0))
FORECAST_SCHEMA = (
    "station_id string, hour_start timestamp_ntz, gst double, pres_change double, label string, "
    "train_rows bigint, probability double"
)


def build_hourly_examples(readings: DataFrame, storms: DataFrame) -> DataFrame:
    """Label station-hours that have all FORECAST_FEATURES: "yes" if a storm starts 1-6 hours later."""
    observations = to_observations(
        readings, optional=FEATURES, codes=FEATURE_MISSING_CODES
    )
    hourly = series.resample(observations, FEATURES, series.HOURLY)
    station_window = Window.partitionBy("station_id").orderBy(
        hour_number(F.col("hour_start"))
    )
    lagged_pressure = F.max("pres").over(
        station_window.rangeBetween(-TENDENCY_HOURS, -TENDENCY_HOURS)
    )
    complete = hourly.withColumn(
        "pres_change", F.col("pres") - lagged_pressure
    ).dropna()
    leads = storms.withColumn(
        "lead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_HOURS)))
    )
    pre_storm_hours = leads.withColumn(
        "storm_hour", add_hours(F.col("storm_hour"), -F.col("lead"))
    )
    labelled = label_per_observation(
        zero_rounding_noise(complete, "pres_change"), pre_storm_hours, at="hour_start"
    )
    return labelled.select("station_id", "hour_start", *FORECAST_FEATURES, "label")


def train_storm_ahead(
    readings: DataFrame, storms: DataFrame, output_dir: str
) -> JobOutput:
    """Train and save a random forest on the earlier hours, and write forecasts for the latest 20%.

    A six-hour gap between the train and test sets prevents label leakage from a storm near the
    split. If the training period is missing a class, no model is saved and the forecasts are empty.
    """
    spark = readings.sparkSession
    output = JobOutput(spark, output_dir)
    hour = hour_number(F.col("hour_start"))
    with staging(
        build_hourly_examples(readings, storms)
    ) as examples, output.publish() as staging_dir:
        first_test_hour = _find_first_test_hour(examples, hour)
        train_examples = examples.filter(hour < first_test_hour - HORIZON_HOURS)
        split = undersample(train_examples, ["station_id", "hour_start"])
        forecasts = create_empty_df(spark, FORECAST_SCHEMA)
        if split.size(TRAIN):
            training_data = prepare_training_data(split, FORECAST_FEATURES)
            model = StormModel.fit(
                random_forest(features=FORECAST_FEATURES), training_data
            )
            model.save(staging_dir / RANDOM_FOREST)
            scored = model.score(examples.filter(hour >= first_test_hour))
            train_size = F.lit(split.size(TRAIN)).cast("bigint")
            forecasts = scored.withColumn("train_rows", train_size).select(
                forecasts.columns
            )
        metrics = compute_overall_metrics(
            write_table(staging_dir, "forecasts", forecasts)
        )
        write_report(staging_dir, train_rows=split.size(TRAIN), **metrics)
    return output


def _find_first_test_hour(examples: DataFrame, hour: Column) -> float:
    """Find the train/test cutoff. Distinct hours are bounded by the date range, so safe to collect."""
    hours = sorted(examples.select(hour).distinct().toArrow().column(0).to_pylist())
    num_test_hours = int(TEST_FRACTION * len(hours) + 0.5)
    return hours[-num_test_hours] if num_test_hours else float("inf")


def storm_ahead_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a storm starting within six hours for the latest station-hours."""
    inputs = read_table(spark, data_dir, "readings"), read_storms(spark, data_dir)
    return train_storm_ahead(
        *inputs, create_scratch_folder(spark, "storm-ahead")
    ).result("forecasts")
