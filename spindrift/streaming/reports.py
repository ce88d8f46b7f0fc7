"""Tables maintained from the live feed: deduplicated reports and latest conditions per station.

Duplicate and late reports can arrive with unbounded delay, so no watermark could evict their state.
The stored table is therefore the only state: each batch is reduced to one row per key and upserted
into the affected partitions, so memory use does not grow over the lifetime of the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindrift.measures import FEATURES
from spindrift.sources.snapshots import parse_reports
from spindrift.sources.tables import double_columns_ddl, stream_table
from spindrift.storage.outputs import UpsertTable
from spindrift.storage.scratch import create_scratch_folder
from spindrift.streaming.running import start_foreach_batch

# Sort key that puts the occurrences of a report in polling order.
SIGHTING_COLUMNS = ("fetched_at", "snapshot_id", "line_no")
REPORT_SCHEMA = (
    "station_id string, observed_at timestamp_ntz, fetched_at timestamp_ntz, "
    f"snapshot_id bigint, line_no int, {double_columns_ddl(FEATURES)}"
)
STATION_BUCKETS = 4


def report_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of first occurrence and occurrence count per station and observation time."""
    schema = f"{REPORT_SCHEMA}, sighting_count bigint"
    return UpsertTable(spark, f"{output_dir}/reports", schema, F.to_date("observed_at"))


def start_report_history(
    snapshots: DataFrame, output_dir: str, trigger_seconds: int | None = 0
) -> StreamingQuery:
    """Start a stream that upserts deduplicated reports into report_table."""
    table = report_table(snapshots.sparkSession, output_dir)
    reports = (
        _parse_timestamped_reports(snapshots)
        .drop("lat", "lon")
        .withColumn("sighting_count", F.lit(1))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, _deduplicate_reports(batch_df), _deduplicate_reports)

    return start_foreach_batch(
        reports, upsert_batch, "reports", output_dir, trigger_seconds
    )


def conditions_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that holds the last occurrence of each station's latest report."""
    bucket = F.pmod(F.xxhash64("station_id"), F.lit(STATION_BUCKETS))
    schema = f"{REPORT_SCHEMA}, lat double, lon double"
    return UpsertTable(spark, f"{output_dir}/conditions", schema, bucket)


def start_latest_conditions(
    snapshots: DataFrame, output_dir: str, trigger_seconds: int | None = 0
) -> StreamingQuery:
    """Start upserting into conditions_table. A late-arriving report never replaces a newer one."""
    table = conditions_table(snapshots.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, _get_latest_reports(batch_df), _get_latest_reports)

    return start_foreach_batch(
        _parse_timestamped_reports(snapshots),
        upsert_batch,
        "conditions",
        output_dir,
        trigger_seconds,
    )


def _parse_timestamped_reports(snapshots: DataFrame) -> DataFrame:
    reports = parse_reports(snapshots).filter(F.col("observed_at").isNotNull())
    return reports.select(
        "station_id", "observed_at", *SIGHTING_COLUMNS, "lat", "lon", *FEATURES
    )


def _deduplicate_reports(df: DataFrame) -> DataFrame:
    reports = df.groupBy("observed_at", "station_id").agg(
        F.min(F.struct(*SIGHTING_COLUMNS, *FEATURES)).alias("first"),
        F.sum("sighting_count").alias("sighting_count"),
    )
    return reports.select("station_id", "observed_at", "first.*", "sighting_count")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("observed_at", *SIGHTING_COLUMNS, "lat", "lon", *FEATURES)
    ).alias("latest")
    return reports.groupBy("station_id").agg(latest).select("station_id", "latest.*")


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshots and return the deduplicated history of station reports."""
    output_dir = create_scratch_folder(spark, "report-history")
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    start_report_history(snapshots, output_dir, None).awaitTermination()
    first_fetched_at = F.col("fetched_at").alias("first_fetched_at")
    return (
        report_table(spark, output_dir)
        .read()
        .select(
            "station_id", "observed_at", first_fetched_at, *FEATURES, "sighting_count"
        )
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshots and return the latest report for each station."""
    output_dir = create_scratch_folder(spark, "latest-conditions")
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    start_latest_conditions(snapshots, output_dir, None).awaitTermination()
    conditions = conditions_table(spark, output_dir).read()
    return conditions.select(
        "station_id", "observed_at", "snapshot_id", "lat", "lon", *FEATURES
    )
