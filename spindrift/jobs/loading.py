"""Load raw station files, storm exports and feed snapshots into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.operators.frames import count_by
from spindrift.session import run_concurrently
from spindrift.sources import station_files
from spindrift.sources.snapshots import find_feed_errors, parse_reports
from spindrift.sources.storms import parse_storm_files
from spindrift.sources.tables import read_table
from spindrift.storage.folders import Folder
from spindrift.storage.outputs import JobOutput, write_report, write_table
from spindrift.storage.scratch import create_scratch_folder


def load_station_files(lines: DataFrame, output_dir: str) -> JobOutput:
    """Parse all station files into the lines table in a single pass.

    The outcome=accepted partition holds the observations, and outcome=rejected holds the other
    lines with their raw text and a rejection reason. The report counts rejected lines by reason.
    """
    spark = lines.sparkSession
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    parsed = station_files.parse_lines(lines).withColumn("outcome", outcome)
    output = JobOutput(spark, output_dir)
    with output.publish() as staging_dir:
        parsed.write.partitionBy("outcome").parquet(f"{staging_dir.path}/lines")
        rejected = _read_lines_by_outcome(staging_dir, "rejected")
        write_report(staging_dir, rejected_lines=count_by(rejected, "reason"))
    return output


def read_loaded_observations(output: JobOutput) -> DataFrame:
    """Read the observations from the latest run of load_station_files."""
    return station_files.data_lines(_read_lines_by_outcome(output.latest(), "accepted"))


def read_loaded_rejects(output: JobOutput) -> DataFrame:
    """Read the lines rejected by the latest run of load_station_files."""
    return station_files.rejected_lines(
        _read_lines_by_outcome(output.latest(), "rejected")
    )


def _read_lines_by_outcome(run_dir: Folder, outcome: str) -> DataFrame:
    reader = run_dir.spark.read.schema(f"{station_files.PARSED_SCHEMA}, outcome string")
    return reader.parquet(f"{run_dir.path}/lines").filter(F.col("outcome") == outcome)


def load_storm_files(exports: DataFrame, output_dir: str) -> JobOutput:
    """Write all exported records to the storms table, and those with no storm_hour to hourless."""
    output = JobOutput(exports.sparkSession, output_dir)
    with output.publish() as staging_dir:
        storms = write_table(staging_dir, "storms", parse_storm_files(exports))
        missing_hour = write_table(
            staging_dir, "hourless", storms.filter(F.col("storm_hour").isNull())
        )
        write_report(staging_dir, records_without_hour=missing_hour.count())
    return output


def load_snapshot_archive(snapshots: DataFrame, output_dir: str) -> JobOutput:
    """Write all station reports to the reports table, and feed errors to the problems table."""
    output = JobOutput(snapshots.sparkSession, output_dir)
    with output.publish() as staging_dir:
        _, feed_errors = run_concurrently(
            snapshots.sparkSession,
            lambda: write_table(staging_dir, "reports", parse_reports(snapshots)),
            lambda: write_table(staging_dir, "problems", find_feed_errors(snapshots)),
        )
        write_report(staging_dir, problems=count_by(feed_errors, "problem"))
    return output


def history_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations from all station files, leaving missing-value codes in place."""
    lines = read_table(spark, data_dir, "history_lines")
    output = load_station_files(lines, create_scratch_folder(spark, "station-files"))
    return with_report(read_loaded_observations(output), **output.report())


def storm_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the storms from all CSV exports, with start times truncated to the hour."""
    exports = read_table(spark, data_dir, "storm_exports")
    return load_storm_files(
        exports, create_scratch_folder(spark, "storm-files")
    ).result("storms")


def snapshot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed reports for all stations from the archive of polled snapshots."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    return load_snapshot_archive(
        snapshots, create_scratch_folder(spark, "snapshots")
    ).result("reports")
