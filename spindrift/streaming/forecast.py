"""End-to-end pipeline: train a random forest, publish live snapshots and score the messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import get_report, with_report
from spindrift.jobs.training import train_models
from spindrift.measures import FEATURES
from spindrift.models.classifiers import (
    RANDOM_FOREST,
    LatestModelScorer,
    StormModel,
    random_forest,
    prepare_training_data,
)
from spindrift.operators.frames import create_empty_df
from spindrift.operators.sampling import TRAIN, undersample
from spindrift.plans.examples import READING_KEY, stage_labelled_readings
from spindrift.sources.messages import FEATURE_SCHEMA, MessageFolder
from spindrift.sources.tables import read_table, stream_table
from spindrift.storage.scratch import create_scratch_folder
from spindrift.streaming.publisher import start_publisher, with_report_origin
from spindrift.streaming.scorer import score_arrived

SCORE_COMPARISON_SCHEMA = (
    f"message_id bigint, {FEATURE_SCHEMA}, "
    "fitted_probability double, probability double, prediction double"
)


def run_forecast(
    lines: DataFrame,
    exports: DataFrame,
    snapshots: DataFrame,
    stations: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Update the forecast and return the scores of all reports from watched stations so far.

    Training, publishing and scoring share only directories, as they do when run as separate
    applications. A rerun retrains the forest, and both streams resume from their checkpoints.
    """
    spark = snapshots.sparkSession
    model_dir = f"{output_dir}/models"
    scorer_dir = f"{output_dir}/scorer"
    channel = MessageFolder(f"{output_dir}/messages", keyed=True)

    publisher = start_publisher(
        snapshots, stations, channel, f"{output_dir}/publisher", None
    )
    try:
        train_models(
            lines, exports, model_dir, {RANDOM_FOREST: random_forest}, compare=False
        )
        publisher.awaitTermination()
    finally:
        publisher.stop()

    scorer = LatestModelScorer(spark, model_dir)
    scores = score_arrived(channel.stream(spark), scorer, scorer_dir, "message_key")
    return with_report(with_report_origin(scores), **get_report(scores))


def live_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watched stations' reports and score them with a newly trained random forest."""
    return run_forecast(
        read_table(spark, data_dir, "history_lines"),
        read_table(spark, data_dir, "storm_exports"),
        stream_table(spark, data_dir, "feed_snapshots"),
        read_table(spark, data_dir, "watch_stations"),
        create_scratch_folder(spark, "forecast"),
    )


def plain_forest_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live message scores before and after saving and reloading only the forest classifier.

    Return an empty DataFrame if either label has no examples, since no forest can be trained.
    """
    split = undersample(stage_labelled_readings(spark, data_dir), READING_KEY)
    if not split.size(TRAIN):
        return create_empty_df(spark, SCORE_COMPARISON_SCHEMA)
    output_dir = create_scratch_folder(spark, "plain-forest")
    fitted_model = StormModel.fit(random_forest(), prepare_training_data(split))
    fitted_model.classifier.save(f"{output_dir}/forest")

    loaded_model = StormModel.load_bare_forest(f"{output_dir}/forest")
    messages = stream_table(spark, data_dir, "feed_messages")
    scores = score_arrived(messages, loaded_model, f"{output_dir}/scorer", "message_id")
    live_score = F.struct("probability", "prediction").alias("live")
    comparison_df = fitted_model.score(
        scores.select("message_id", *FEATURES, live_score)
    ).select(
        "message_id",
        *FEATURES,
        F.col("probability").alias("fitted_probability"),
        "live.*",
    )
    return with_report(comparison_df, **get_report(scores))
