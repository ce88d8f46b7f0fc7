"""Batch scoring and evaluation of the saved forest on historical readings."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.functions.numbers import all_present
from spindrift.functions.times import hour_start, hours_between, month_start
from spindrift.measures import FEATURES
from spindrift.models import metrics
from spindrift.models.saved_forest import SavedForest
from spindrift.models.scoring import predicts_storm
from spindrift.operators.frames import aggregate_per_measure, create_literal_df
from spindrift.operators.joins import join_nearest
from spindrift.operators.labels import label_index, filter_typed_storms
from spindrift.plans.examples import load_labelled_readings
from spindrift.sources.messages import OK, decode_messages
from spindrift.sources.readings import (
    has_valid_time,
    to_observations,
    read_observations,
)
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table
from spindrift.storage.scratch import stage_as_parquet


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved forest to score every reading with a valid timestamp and all five features.

    The attached report lazily counts the readings that cannot be scored.
    """
    readings = read_table(spark, data_dir, "readings")
    unscorable_count = F.count("*") - F.count_if(
        has_valid_time() & all_present(FEATURES)
    )
    scored = SavedForest.load(spark, data_dir).score(
        to_observations(readings, required=FEATURES)
    )
    predictions = scored.select(
        "reading_id",
        "station_id",
        "observed_at",
        "raw_score",
        "probability",
        "prediction",
    )
    return with_report(
        predictions,
        unscorable_readings=lambda: readings.agg(unscorable_count).first()[0],
    )


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved forest's probability for each example against observed storm frequency.

    Isotonic regression is fitted on one weighted row per distinct probability, partitioned by
    range, so no single task has to hold all the examples or scores.
    """
    scored = SavedForest.load(spark, data_dir).score(
        load_labelled_readings(spark, data_dir)
    )
    probability = (metrics.quantise_probability(F.col("probability")) / 1e9).alias(
        "probability"
    )
    examples = stage_as_parquet(scored.select("reading_id", "label", probability))
    calibration_points = examples.groupBy("probability").agg(
        F.avg(label_index()).alias("frequency"),
        F.count("*").cast("double").alias("examples"),
    )
    isotonic = IsotonicRegression(
        featuresCol="probability",
        labelCol="frequency",
        weightCol="examples",
        predictionCol="calibrated",
    )
    return isotonic.fit(calibration_points).transform(examples)


def station_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's confusion matrix, precision and recall per station."""
    true_positives = F.col("true_yes")
    return metrics.confusion_counts(
        _score_labelled_readings(spark, data_dir), ["station_id"]
    ).withColumns(
        {
            "yes_precision": F.try_divide(
                true_positives, true_positives + F.col("false_yes")
            ),
            "yes_recall": F.try_divide(
                true_positives, true_positives + F.col("false_no")
            ),
        }
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's accuracy, weighted precision, recall and F1, and test error."""
    confusion_matrix = metrics.confusion_counts(
        _score_labelled_readings(spark, data_dir)
    )
    summary = metrics.with_weighted_metrics(confusion_matrix)
    return summary.select("example_count", *metrics.WEIGHTED_METRICS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the saved forest and of a baseline using gust speed alone."""
    score_cols = {
        "forest": metrics.quantise_probability(F.col("probability")),
        "gst": F.col("gst"),
    }
    scored = _score_labelled_readings(spark, data_dir).withColumns(score_cols)
    unpivoted_scores = scored.unpivot("label", list(score_cols), "scorer", "score")
    return (
        create_literal_df(spark, [(scorer,) for scorer in score_cols], "scorer string")
        .join(
            metrics.area_under_roc(unpivoted_scores, ["scorer"], F.col("score")),
            "scorer",
            "left",
        )
        .fillna(0, ["yes_count", "no_count"])
        .select("scorer", "yes_count", "no_count", "auc")
    )


def monthly_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved forest's ROC AUC per month, to within 0.005."""
    scored = _score_labelled_readings(spark, data_dir).withColumn(
        "month_start", month_start(F.col("obs_date"))
    )
    monthly_auc = metrics.approximate_area_under_roc(scored, ["month_start"])
    return monthly_auc.select("month_start", "yes_count", "no_count", "auc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's ROC and precision-recall curves at thresholds from 0 to 100%."""
    return metrics.sweep_thresholds(_score_labelled_readings(spark, data_dir))


def storm_detection_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and the detection rate per storm type.

    An event is observed if its hour has scorable readings, and detected if more than half of them
    trigger an alert.
    """
    storms = filter_typed_storms(read_storms(spark, data_dir))
    events = storms.select("event_id", "event_type", "storm_hour").distinct()
    storm_hour_readings = (
        read_observations(spark, data_dir, required=FEATURES)
        .withColumn("storm_hour", hour_start())
        .join(storms, "storm_hour", "left_semi")
    )
    hourly_detections = (
        SavedForest.load(spark, data_dir)
        .score(storm_hour_readings)
        .groupBy("storm_hour")
        .agg((2 * F.count_if(predicts_storm()) > F.count("*")).alias("detected"))
    )
    observed_count = F.count("detected")
    detected_count = F.count_if("detected")
    return (
        events.join(hourly_detections, "storm_hour", "left")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("event_count"),
            observed_count.alias("observed_count"),
            detected_count.alias("detected_count"),
            F.try_divide(detected_count, observed_count).alias("detection_rate"),
        )
    )


def storm_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's alert rate by lead time, in hours until the next storm.

    Readings are pre-aggregated by clock hour, so the as-of join scales with the time range rather
    than the number of stations. Lead time is 0 during a storm hour.
    """
    readings = read_observations(spark, data_dir, required=FEATURES)
    scored = SavedForest.load(spark, data_dir).score(readings)
    hourly_counts = scored.groupBy(hour_start().alias("hour")).agg(
        F.count("*").alias("readings"), F.count_if(predicts_storm()).alias("alerts")
    )
    storm_hours = filter_typed_storms(read_storms(spark, data_dir)).select("storm_hour")
    hour = F.col("hour")
    lead_hours = F.when(F.col("previous") == hour, 0).otherwise(
        hours_between(hour, F.col("next"))
    )
    return (
        join_nearest(hourly_counts, "hour", storm_hours, "previous", "next")
        .filter(lead_hours.isNotNull())
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("alerts").alias("alert_count"),
            (F.sum("alerts") / F.sum("readings")).alias("alert_share"),
        )
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature statistics between historical readings and live messages.

    The mean shift is measured in historical standard deviations. Training drops rows with missing
    values while the live feed imputes them, so the two distributions can diverge.
    """

    def compute_feature_stats(df: DataFrame, prefix: str) -> DataFrame:
        def build_aggregations(feature: str) -> dict[str, str]:
            return {
                f"{prefix}_count": "count(*)",
                f"{prefix}_mean": f"avg({feature})",
                f"{prefix}_std": f"stddev_samp({feature})",
            }

        return aggregate_per_measure(
            df, [], FEATURES, build_aggregations, name="feature"
        )

    history_stats = compute_feature_stats(
        read_observations(spark, data_dir, required=FEATURES), "history"
    )
    messages = decode_messages(read_table(spark, data_dir, "feed_messages"))
    live_stats = compute_feature_stats(messages.filter(F.col("status") == OK), "live")
    mean_shift = F.try_divide(
        F.col("live_mean") - F.col("history_mean"), F.col("history_std")
    )
    return history_stats.join(live_stats, "feature").withColumn(
        "mean_shift", mean_shift
    )


def _score_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = load_labelled_readings(spark, data_dir)
    return SavedForest.load(spark, data_dir).score(
        examples.select("station_id", "obs_date", "label", *FEATURES)
    )
