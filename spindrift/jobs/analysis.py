"""Wind and wave analysis jobs that aggregate raw station files into daily tables with anomalies.

All delivered files are read, whether expected or not. Expected files that were not delivered are
recorded in the missing_files table and do not fail the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.measures import FILE_MEASURES, WAVE_MEASURES, WIND_MEASURES
from spindrift.operators import series
from spindrift.operators.cleaning import CleaningRules
from spindrift.operators.frames import zero_rounding_noise
from spindrift.operators.statistics import describe
from spindrift.session import run_concurrently
from spindrift.sources.station_files import cleaned_lines, delivery_report
from spindrift.sources.tables import read_table
from spindrift.storage.folders import Folder
from spindrift.storage.outputs import JobOutput, write_report, write_table
from spindrift.storage.scratch import create_scratch_folder


def analyse_wind(
    lines: DataFrame,
    expected_files: DataFrame,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
) -> JobOutput:
    """Write the daily, hour_by_day, summary, short_stations and missing_files tables.

    Sparse measures are dropped first, then rows missing a wind measure or any remaining measure.
    """
    spark = lines.sparkSession
    output = JobOutput(spark, output_dir)
    with (
        cleaned_lines(
            lines, series.STATION, FILE_MEASURES, WIND_MEASURES, rules
        ) as cleaned,
        output.publish() as staging_dir,
    ):
        short_station_count, missing_file_count, *_ = run_concurrently(
            spark,
            lambda: _write_daily_wind(staging_dir, cleaned.rows),
            lambda: _write_missing_files(staging_dir, expected_files, lines),
            lambda: write_table(
                staging_dir, "hour_by_day", series.hour_by_day(cleaned.rows, ["wspd"])
            ),
            lambda: write_table(
                staging_dir, "summary", describe(cleaned.rows, cleaned.kept)
            ),
        )
        write_report(
            staging_dir,
            **cleaned.report,
            missing_files=missing_file_count,
            short_stations=short_station_count,
        )
    return output


def analyse_waves(
    lines: DataFrame,
    expected_files: DataFrame,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
) -> JobOutput:
    """Write the daily, hour_by_day and missing_files tables, using rows with all wave measures."""
    spark = lines.sparkSession
    output = JobOutput(spark, output_dir)
    with (
        cleaned_lines(
            lines, series.STATION, WAVE_MEASURES, WAVE_MEASURES, rules
        ) as cleaned,
        output.publish() as staging_dir,
    ):
        missing_file_count, *_ = run_concurrently(
            spark,
            lambda: _write_missing_files(staging_dir, expected_files, lines),
            lambda: write_table(staging_dir, "daily", build_daily_waves(cleaned.rows)),
            lambda: write_table(
                staging_dir, "hour_by_day", series.hour_by_day(cleaned.rows, ["wvht"])
            ),
        )
        write_report(staging_dir, **cleaned.report, missing_files=missing_file_count)
    return output


def build_daily_wind(observations: DataFrame) -> DataFrame:
    """Build daily wind means per station with bands, anomalies, interpolation and decomposition."""
    stat_cols = (*WIND_MEASURES, "band_mean", "band_std")
    decomposition_cols = ("filled", "trend", "seasonal", "residual")
    daily_df = series.fill_calendar(series.resample(observations, WIND_MEASURES))
    interpolated_df = series.interpolate(series.with_anomaly(daily_df, "wspd"), "wspd")
    decomposed_df = zero_rounding_noise(
        series.decompose(interpolated_df, "filled"), *stat_cols, *decomposition_cols
    )
    return decomposed_df.select(
        "station_id", "obs_date", *stat_cols, "anomaly", *decomposition_cols
    )


def build_daily_waves(observations: DataFrame) -> DataFrame:
    """Build daily mean wave height and periods per station, flagging wave height anomalies."""
    daily_df = series.fill_calendar(
        series.resample(observations, ["wvht", "dpd", "apd"])
    )
    flagged_df = zero_rounding_noise(series.with_anomaly(daily_df, "wvht"), "band_std")
    return flagged_df.withColumnRenamed("reading_count", "line_count")


def _write_daily_wind(staging_dir: Folder, observations: DataFrame) -> int:
    """Write daily and short_stations; return the number of series too short to decompose."""
    daily_df = write_table(staging_dir, "daily", build_daily_wind(observations))
    return write_table(
        staging_dir, "short_stations", series.too_short_to_decompose(daily_df)
    ).count()


def _write_missing_files(
    staging_dir: Folder, expected_files: DataFrame, lines: DataFrame
) -> int:
    """Write the missing_files table and return its row count."""
    missing_df = delivery_report(expected_files, lines).filter(
        F.col("status") == "missing"
    )
    return write_table(
        staging_dir, "missing_files", missing_df.select("station_id", "file_name")
    ).count()


def wind_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wind analysis and return daily means, anomalies, trend, seasonality and residuals."""
    lines = read_table(spark, data_dir, "history_lines")
    expected_files = read_table(spark, data_dir, "wanted_files")
    return analyse_wind(
        lines, expected_files, create_scratch_folder(spark, "wind")
    ).result("daily")


def wave_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wave analysis and return daily mean height and periods with anomaly flags."""
    lines = read_table(spark, data_dir, "history_lines")
    expected_files = read_table(spark, data_dir, "wanted_files")
    return analyse_waves(
        lines, expected_files, create_scratch_folder(spark, "waves")
    ).result("daily")
