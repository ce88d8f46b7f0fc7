"""Replay the stored history as live messages to run the scorer on historical weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import get_report, with_report
from spindrift.functions.payloads import encode_features
from spindrift.measures import FEATURES
from spindrift.models.saved_forest import SavedForest
from spindrift.sources.messages import Channel, MessageFolder
from spindrift.sources.readings import to_observations
from spindrift.sources.tables import read_table
from spindrift.storage.scratch import create_scratch_folder
from spindrift.streaming.scorer import score_arrived


def replay_readings(readings: DataFrame, channel: Channel) -> DataFrame:
    """Publish and return one message per reading with a valid timestamp, without imputing nulls."""
    messages = to_observations(readings, optional=FEATURES).select(
        "reading_id", "observed_at", *FEATURES, encode_features().alias("payload")
    )
    channel.publish(
        messages.withColumn("message_key", F.col("reading_id").cast("string"))
    )
    return messages


def readings_json_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings into a folder of JSON lines and return each with its payload."""
    folder = MessageFolder(create_scratch_folder(spark, "replay"))
    return replay_readings(read_table(spark, data_dir, "readings"), folder)


def replay_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored history as plain JSON lines and score them as a stream.

    The report counts published, scored and rejected messages.
    """
    folder = MessageFolder(create_scratch_folder(spark, "replay"))
    replay_readings(read_table(spark, data_dir, "readings"), folder)
    forest = SavedForest.load(spark, data_dir)
    scores = score_arrived(
        folder.stream(spark), forest, create_scratch_folder(spark, "scorer")
    )
    counts = get_report(scores)
    return with_report(
        scores, published_messages=lambda: folder.read(spark).count(), **counts
    )
