"""Storm alerts from the live feed, per station and observation time or sessionized into periods."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindrift.measures import FEATURES
from spindrift.models.saved_forest import SavedForest
from spindrift.models.scoring import Scorer, predicts_storm
from spindrift.operators.spans import merge_spans, points_to_spans
from spindrift.sources.snapshots import parse_reports
from spindrift.sources.tables import read_table, stream_table
from spindrift.storage.outputs import StationTable
from spindrift.storage.scratch import cached, create_scratch_folder
from spindrift.streaming.publisher import parse_and_impute_reports
from spindrift.streaming.running import start_foreach_batch

ALERT_KEY = ["station_id", "observed_at"]
ALERT_SCHEMA = "station_id string, observed_at timestamp_ntz, raised_at timestamp_ntz, max_probability double"
PERIOD_SCHEMA = (
    "station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, time_count bigint, "
    "peak double, peak_at timestamp_ntz, open_start boolean, open_end boolean"
)
MAX_GAP_IN_PERIOD = timedelta(minutes=60)


def alert_table(spark: SparkSession, output_dir: str) -> StationTable:
    """Return the table of first alert time and max probability per station and observation time."""
    return StationTable(
        spark, f"{output_dir}/alerts", ALERT_SCHEMA, F.to_date("observed_at")
    )


def period_table(spark: SparkSession, output_dir: str) -> StationTable:
    """Return the table with one row per station and storm period, partitioned by end date."""
    return StationTable(
        spark, f"{output_dir}/periods", PERIOD_SCHEMA, F.to_date("ended_at")
    )


def start_alerts(
    snapshots: DataFrame,
    stations: DataFrame,
    scorer: Scorer,
    output_dir: str,
    trigger_seconds: int | None = 0,
) -> StreamingQuery:
    """Start upserting the stations' alerts into alert_table, imputing as the publisher does."""
    table = alert_table(snapshots.sparkSession, output_dir)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_id,
            _build_alerts(parse_and_impute_reports(batch_df, stations), scorer),
            _deduplicate_alerts,
        )

    return start_foreach_batch(
        snapshots, upsert_alerts, "alerts", output_dir, trigger_seconds
    )


def start_alert_periods(
    snapshots: DataFrame,
    scorer: Scorer,
    output_dir: str,
    trigger_seconds: int | None = 0,
) -> StreamingQuery:
    """Start a stream that updates period_table from the complete reports of all stations.

    A late report may extend a period or merge two. alert_table is maintained alongside the periods
    so that a report polled more than once is not double-counted. Only partitions with a changed
    alert or period are rewritten.
    """
    history = alert_table(snapshots.sparkSession, output_dir)
    periods = period_table(snapshots.sparkSession, output_dir)

    def update_periods(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_alerts(parse_reports(batch_df), scorer)) as alerts:
            existing_df = history.read(history.partitions_of(alerts)).join(
                alerts, ALERT_KEY, "semi"
            )
            with cached(_find_changed_alerts(alerts, existing_df)) as changed_df:
                if history.has(batch_id) or changed_df.count() == 0:
                    return
                # Commit the periods first so that a replayed batch still sees its alerts as changed.
                if not periods.has(batch_id):
                    _extend_periods(periods, batch_id, changed_df)
                history.revise(
                    batch_id,
                    ALERT_KEY,
                    existing_df.join(changed_df, ALERT_KEY, "semi"),
                    changed_df.drop("known"),
                )

    return start_foreach_batch(
        snapshots, update_periods, "periods", output_dir, trigger_seconds
    )


def _find_changed_alerts(alerts: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the merged alerts that are new or updated. The known column flags existing keys."""
    changed_df = _deduplicate_alerts(alerts.unionByName(existing_df)).join(
        existing_df, existing_df.columns, "anti"
    )
    existing_keys = existing_df.select(*ALERT_KEY, F.lit(True).alias("known"))
    return changed_df.join(existing_keys, ALERT_KEY, "left").fillna(False, "known")


def _extend_periods(
    periods: StationTable, batch_id: int, changed_df: DataFrame
) -> None:
    """Merge alerts with any periods of the same station within MAX_GAP_IN_PERIOD."""
    event_time = F.col("observed_at")
    max_gap = F.lit(MAX_GAP_IN_PERIOD)
    bounds_df = changed_df.groupBy(
        F.col("station_id").alias("alerting"), F.to_date(event_time)
    ).agg(
        (F.min(event_time) - max_gap).alias("since"),
        (F.max(event_time) + max_gap).alias("until"),
    )
    start_partitions = periods.partitions_of(
        bounds_df.selectExpr("alerting AS station_id", "since AS ended_at")
    )
    overlaps = F.expr(
        "station_id = alerting AND ended_at >= since AND started_at <= until"
    )
    affected_df = periods.read(periods.partitions_from(start_partitions)).join(
        bounds_df, overlaps, "semi"
    )
    alert_spans = points_to_spans(changed_df, "max_probability").withColumn(
        "time_count", (~F.col("known")).cast("bigint")
    )
    merged_df = merge_spans(
        alert_spans.select(affected_df.columns).union(affected_df), MAX_GAP_IN_PERIOD
    )
    periods.revise(batch_id, ["station_id", "started_at"], affected_df, merged_df)


def _build_alerts(reports: DataFrame, scorer: Scorer) -> DataFrame:
    complete_df = reports.select(*ALERT_KEY, "fetched_at", *FEATURES).dropna()
    storm_df = scorer.score(complete_df).filter(predicts_storm())
    column_mapping = {"fetched_at": "raised_at", "probability": "max_probability"}
    return _deduplicate_alerts(storm_df.withColumnsRenamed(column_mapping))


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*ALERT_KEY).agg(
        F.min("raised_at").alias("raised_at"),
        F.max("max_probability").alias("max_probability"),
    )


def stream_storm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshots and return one alert per watched station and observation time."""
    output_dir = create_scratch_folder(spark, "alerts")
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    stations = read_table(spark, data_dir, "watch_stations")
    forest = SavedForest.load(spark, data_dir)
    start_alerts(snapshots, stations, forest, output_dir, None).awaitTermination()
    return alert_table(spark, output_dir).read()


def stream_alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored snapshots and group alerts at most an hour apart into storm periods."""
    output_dir = create_scratch_folder(spark, "alert-periods")
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    forest = SavedForest.load(spark, data_dir)
    start_alert_periods(snapshots, forest, output_dir, None).awaitTermination()
    return (
        period_table(spark, output_dir)
        .read()
        .select(
            "station_id",
            "started_at",
            "ended_at",
            F.col("time_count").alias("alert_count"),
            F.col("peak").alias("max_probability"),
        )
    )
