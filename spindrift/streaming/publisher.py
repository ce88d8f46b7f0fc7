"""Live producer that turns polled snapshots into one JSON message per watched station's report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindrift.functions.payloads import encode_features, parse_features
from spindrift.measures import FEATURES
from spindrift.operators.cleaning import fill_with_medians
from spindrift.operators.frames import aggregate_per_measure, count_by
from spindrift.sources.messages import Channel, MessageFolder
from spindrift.sources.snapshots import parse_reports, poll_succeeded
from spindrift.sources.tables import read_table, stream_table
from spindrift.storage.outputs import AppendTable
from spindrift.storage.scratch import cached, create_scratch_folder
from spindrift.streaming.running import claim_output, start_foreach_batch

log = logging.getLogger(__name__)

POLL_SECONDS = 300
POLL_LOG_SCHEMA = (
    "snapshot_id bigint, fetched_at timestamp_ntz, status_code int, "
    "outcome string, message_count bigint, sent_at timestamp"
)
PUBLISHED = "published"
EMPTY = "empty"
FAILED = "failed"


def parse_and_impute_reports(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse the given stations' reports and impute missing values with per-snapshot medians.

    A snapshot is a single row, so it never spans two batches and its size bounds the group size.
    """
    return fill_with_medians(parse_reports(snapshots, stations), ["snapshot_id"])


def with_report_origin(messages: DataFrame) -> DataFrame:
    """Split the message_key of published reports back into snapshot_id and line_no."""
    key_parts = F.split("message_key", ":")
    return messages.select(
        key_parts[0].cast("bigint").alias("snapshot_id"),
        key_parts[1].cast("int").alias("line_no"),
        "*",
    ).drop("message_key")


def poll_log_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the log of each poll: published (with send time), empty (no watched reports) or failed."""
    return AppendTable(spark, f"{output_dir}/poll_log")


def start_publisher(
    snapshots: DataFrame,
    stations: DataFrame,
    channel: Channel,
    output_dir: str,
    trigger_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Start a stream that publishes the snapshots' imputed reports and logs every poll."""
    poll_log = poll_log_table(snapshots.sparkSession, output_dir)
    producer_id = claim_output(snapshots.sparkSession, "publish", output_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The poll log is committed last, so a logged batch has already been fully sent.
        if poll_log.has(batch_id):
            return
        messages = parse_and_impute_reports(batch_df, stations).select(
            "snapshot_id",
            F.concat_ws(":", "snapshot_id", "line_no").alias("message_key"),
            encode_features().alias("payload"),
        )
        with cached(messages), cached(_summarize_polls(batch_df, messages)) as outcomes:
            counts = count_by(outcomes, "outcome")
            if PUBLISHED in counts:
                channel.publish(messages, f"{producer_id}-{batch_id:010d}")
            sent_at = F.when(F.col("outcome") == PUBLISHED, F.current_timestamp())
            poll_log.append(batch_id, outcomes.withColumn("sent_at", sent_at))
        level = logging.WARNING if FAILED in counts else logging.INFO
        log.log(level, "polls in batch %d: %s", batch_id, counts)

    return start_foreach_batch(
        snapshots, publish_batch, "publish", output_dir, trigger_seconds
    )


def _summarize_polls(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    message_count = F.coalesce("count", F.lit(0))
    outcome = (
        F.when(message_count > 0, PUBLISHED)
        .when(F.col("succeeded"), EMPTY)
        .otherwise(FAILED)
    )
    poll_columns = ("snapshot_id", "fetched_at", "status_code")
    return (
        snapshots.select(*poll_columns, poll_succeeded().alias("succeeded"))
        .join(messages.groupBy("snapshot_id").count(), "snapshot_id", "left")
        .select(
            *poll_columns,
            outcome.alias("outcome"),
            message_count.alias("message_count"),
        )
    )


def _publish_stored_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str
) -> MessageFolder:
    channel = MessageFolder(f"{output_dir}/messages", keyed=True)
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    stations = read_table(spark, data_dir, "watch_stations")
    start_publisher(snapshots, stations, channel, output_dir, None).awaitTermination()
    return channel


def snapshot_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored snapshots and return the messages with their parsed feature values."""
    channel = _publish_stored_snapshots(
        spark, data_dir, create_scratch_folder(spark, "publisher")
    )
    messages = with_report_origin(channel.read(spark))
    return messages.withColumn(
        "values", parse_features(F.col("payload"), "double")
    ).select("snapshot_id", "line_no", "values.*", "payload")


def snapshot_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored snapshots and return each poll's outcome: published, empty or failed."""
    output_dir = create_scratch_folder(spark, "publisher")
    _publish_stored_snapshots(spark, data_dir, output_dir)
    return poll_log_table(spark, output_dir).read(POLL_LOG_SCHEMA).drop("sent_at")


def snapshot_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation median and the null and non-null counts per snapshot and feature."""
    stations = read_table(spark, data_dir, "watch_stations")
    reports = parse_reports(read_table(spark, data_dir, "feed_snapshots"), stations)

    def build_agg_exprs(feature: str) -> dict[str, str]:
        return {
            "present_count": f"count({feature})",
            "gap_count": f"count(*) - count({feature})",
            "median_value": f"median({feature})",
        }

    return aggregate_per_measure(
        reports, ["snapshot_id"], FEATURES, build_agg_exprs, name="feature"
    )
