"""The current history: one row per station and timestamp, merged from readings and station files.

Each row carries its source metadata, so an upsert keeps the latest source per merge key. Merges
are idempotent and can be rerun after an interruption. The table is partitioned by month and
station bucket, and a merge rewrites only the partitions in which a row changes.
Incoming rows are shuffled once, with the stored rows of the same station and month. All other
stored rows in those partitions are copied without a shuffle.
"""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.functions.numbers import finite_or_null
from spindrift.functions.times import month_start
from spindrift.measures import MEASURES
from spindrift.operators.joins import split_by_keys
from spindrift.session import run_concurrently
from spindrift.sources import station_files
from spindrift.sources.readings import to_observations, select_invalid_time_readings
from spindrift.sources.tables import double_columns_ddl, read_table
from spindrift.storage.outputs import JobOutput, StationTable, write_report, write_table
from spindrift.storage.scratch import checkpointed, create_scratch_folder, staging

MERGE_KEY = ("station_id", "observed_at")
STORED_SCHEMA = (
    f"station_id string, observed_at timestamp_ntz, {double_columns_ddl(MEASURES)}, "
    "file_path string, line_no bigint, loaded_at timestamp_ntz, reading_id bigint, "
    "had_reading boolean"
)
# The highest row by these columns wins, with nulls lowest: files take precedence over readings,
# later deliveries have greater paths, and a file redelivered at the same path overrides its old rows.
PRECEDENCE_COLUMNS = (
    "file_path",
    "incoming_line",
    "line_no",
    "loaded_at",
    "reading_id",
)
STATION_MONTH_COLUMNS = ["station_id", "month"]
# Sorting this many rows takes about 100 MB per task.
ROWS_PER_TASK = 500_000
# Skew threshold: a larger station-month may contain a single minute too large for one task.
CROWDED_MONTH_ROWS = 2_000_000


class CurrentHistory:
    """The history table in an output folder, along with the records rejected by its merges."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._month = month_start(F.col("observed_at"))
        self._table = StationTable(
            spark, f"{output_dir}/history", STORED_SCHEMA, self._month
        )
        self.rejected_readings = JobOutput(spark, f"{output_dir}/rejected_readings")
        self.rejected_lines = JobOutput(spark, f"{output_dir}/rejected_lines")

    def merge_readings(self, readings: DataFrame) -> None:
        """Upsert stored readings, keeping the most recently loaded one per merge key."""
        rows = to_observations(readings).select(
            *MERGE_KEY, *MEASURES, "loaded_at", "reading_id"
        )
        source_flags = {
            "had_reading": F.lit(True),
            "incoming_line": F.lit(None).cast("boolean"),
        }
        run_concurrently(
            self._spark,
            lambda: self._merge(rows.withColumns(source_flags)),
            lambda: _write_rejects(
                self.rejected_readings, select_invalid_time_readings(readings)
            ),
        )

    def merge_files(self, lines: DataFrame) -> None:
        """Upsert station files. A line overwrites the whole matching row, even with nulls."""
        source_flags = {"had_reading": F.lit(False), "incoming_line": F.lit(True)}
        with staging(station_files.parse_lines(lines)) as parsed:
            rows = station_files.data_lines(parsed).select(
                *MERGE_KEY, *MEASURES, "file_path", "line_no"
            )
            run_concurrently(
                self._spark,
                lambda: self._merge(rows.withColumns(source_flags)),
                lambda: _write_rejects(
                    self.rejected_lines, station_files.rejected_lines(parsed)
                ),
            )

    def read(self) -> DataFrame:
        """Return the current rows. action records how the files affected each key's readings."""
        action = (
            F.when(F.col("file_path").isNull(), "kept")
            .when(F.col("had_reading"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(*MERGE_KEY, *MEASURES, action.alias("action"))

    def _merge(self, rows: DataFrame) -> None:
        table = self._table
        rows = (
            rows.unionByName(table.read(()), allowMissingColumns=True)
            .withColumns({name: finite_or_null(name) for name in MEASURES})
            .withColumns({"month": self._month, "is_stored": F.lit(False)})
        )
        month_counts = checkpointed(rows.groupBy(STATION_MONTH_COLUMNS).count())
        month_start_ts = F.col("month").cast("timestamp_ntz")
        affected_partitions = table.partitions_of(
            month_counts.withColumn("observed_at", month_start_ts)
        )
        if not affected_partitions:
            return
        row_count, max_month_rows = month_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if max_month_rows > CROWDED_MONTH_ROWS:
            rows = _deduplicate_skewed_months(
                rows, month_counts.filter(F.col("count") > CROWDED_MONTH_ROWS)
            )
        if affected_partitions & table.partitions().keys():
            self._revise(rows, row_count, month_counts, affected_partitions)
        else:
            merged = self._winners(rows, row_count, len(affected_partitions)).drop(
                "changed"
            )
            table.replace_clustered(table.next_number(), affected_partitions, merged)

    def _revise(
        self, rows: DataFrame, row_count: int, months: DataFrame, partitions: set[str]
    ) -> None:
        """Upsert the rows of the given station-months into partitions that may already exist."""
        table = self._table
        stored = table.read(partitions).withColumns(
            {"month": self._month, "is_stored": F.lit(True)}
        )
        stored_months = stored.select(STATION_MONTH_COLUMNS).distinct()
        matched_months = checkpointed(
            stored_months.join(months, STATION_MONTH_COLUMNS, "left_semi")
        )
        with ExitStack() as stack:
            matched = stack.enter_context(
                staging(split_by_keys(stored, matched_months)[0])
            )
            candidates = rows.unionByName(matched, allowMissingColumns=True)
            latest = self._winners(
                candidates, row_count + matched.count(), len(partitions)
            )
            merged = stack.enter_context(staging(latest))
            if changed_partitions := table.partitions_of(merged.filter("changed")):
                existing = table.read(changed_partitions).withColumn(
                    "month", self._month
                )
                _, unmatched = split_by_keys(existing, matched_months)
                current = merged.filter(table.partition.isin(changed_partitions)).drop(
                    "changed"
                )
                current = current.unionByName(unmatched.drop("month"))
                table.replace_clustered(
                    table.next_number(), changed_partitions, current
                )

    def _winners(
        self, candidates: DataFrame, row_count: int, num_partitions: int
    ) -> DataFrame:
        """Return the latest row per merge key; changed flags rows that differ from the stored one.

        Range partitioning gives each task a time range within a bucket, so a single shuffle serves
        both the deduplication and the partitioned write.
        """
        parallelism = self._spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(row_count / ROWS_PER_TASK), min(parallelism, num_partitions)
        )
        candidates = candidates.drop("month").withColumn("bucket", self._table.bucket)
        record = F.struct(_ranked().alias("winner"), "had_reading")
        aggregated = (
            candidates.repartitionByRange(
                num_tasks, "bucket", "observed_at", "station_id"
            )
            # Spark sorts by the grouping keys; this is much faster with the highest cardinality first.
            .groupBy("observed_at", "station_id", "bucket").agg(
                *_latest_record_aggregates(),
                F.max(F.when(F.col("is_stored"), record)).alias("holder"),
            )
        )
        latest = F.col("winner").withField("incoming_line", F.lit(None).cast("boolean"))
        changed = ~F.struct(latest.alias("winner"), "had_reading").eqNullSafe(
            F.col("holder")
        )
        merged = aggregated.select(
            *MERGE_KEY, "winner.*", "had_reading", changed.alias("changed")
        )
        return merged.drop("incoming_line")


def _ranked() -> Column:
    return F.struct(*PRECEDENCE_COLUMNS, *MEASURES)


def _latest_record_aggregates() -> list[Column]:
    return [
        F.max(_ranked()).alias("winner"),
        F.bool_or("had_reading").alias("had_reading"),
    ]


def _deduplicate_skewed_months(rows: DataFrame, skewed_months: DataFrame) -> DataFrame:
    """Keep one row per key in skewed months, using partial aggregation before the shuffle."""
    skewed, non_skewed = split_by_keys(
        rows, skewed_months.select(STATION_MONTH_COLUMNS)
    )
    latest = skewed.groupBy("observed_at", *STATION_MONTH_COLUMNS, "is_stored").agg(
        *_latest_record_aggregates()
    )
    return non_skewed.unionByName(latest.select("*", "winner.*").drop("winner"))


def _write_rejects(output: JobOutput, rows: DataFrame) -> None:
    with output.publish() as staging_dir:
        write_report(
            staging_dir, rows_set_aside=write_table(staging_dir, "rows", rows).count()
        )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all station files into the stored readings, with one row per station and timestamp."""
    history = CurrentHistory(spark, create_scratch_folder(spark, "history"))
    history.merge_readings(read_table(spark, data_dir, "readings"))
    history.merge_files(read_table(spark, data_dir, "history_lines"))
    return with_report(
        history.read(),
        rejected_readings=history.rejected_readings.report()["rows_set_aside"],
        rejected_lines=history.rejected_lines.report()["rows_set_aside"],
    )
