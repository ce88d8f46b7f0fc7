"""Sessionize each station's consecutive observations into spans, such as spells of high waves.

A span is a row of station_id, started_at, ended_at, time_count, peak and peak_at, plus two flags:
open_start and open_end indicate that nothing interrupts the series just before and just after it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def points_to_spans(points: DataFrame, value_col: str) -> DataFrame:
    """Convert each (station_id, observed_at, value) row to a span that is open on both sides."""
    observed_at = F.col("observed_at")
    return points.withColumns(
        {
            "started_at": observed_at,
            "ended_at": observed_at,
            "time_count": F.lit(1).cast("bigint"),
            "peak": F.col(value_col),
            "peak_at": observed_at,
            "open_start": F.lit(True),
            "open_end": F.lit(True),
        }
    )


def find_runs_above_threshold(
    points: DataFrame, value_col: str, threshold: float, max_gap: timedelta
) -> DataFrame:
    """Return each station's maximal runs of values at or above threshold.

    points must have one row per station and timestamp. A run ends at a lower value or at a gap
    longer than max_gap, which must be under a day.
    """
    if max_gap >= timedelta(days=1):
        raise ValueError("max_gap must be shorter than a day")
    meets_threshold = F.col("peak") >= threshold
    day_window = Window.partitionBy("station_id", "_part").orderBy(
        "started_at", "ended_at"
    )
    flagged = _with_day_partition(points_to_spans(points, value_col)).withColumns(
        {
            "open_start": F.lag(meets_threshold, 1, True).over(day_window),
            "open_end": F.lead(meets_threshold, 1, True).over(day_window),
        }
    )
    return _merge_across_days(flagged.filter(meets_threshold), max_gap)


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each station's spans whose open sides overlap or are at most max_gap apart."""
    return _merge_across_days(_with_day_partition(spans), max_gap)


def _with_day_partition(spans: DataFrame) -> DataFrame:
    return spans.withColumn("_part", F.to_date("started_at"))


def _merge_across_days(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge spans within each day, then across days.

    Only the few spans per day that still have an open side are shuffled to one task per station.
    A span that is closed on both sides is final and gets its own window partition.
    """
    is_closed = ~F.col("open_start") & ~F.col("open_end")
    daily_spans = _merge_within_partition(spans, max_gap).withColumn(
        "_part", F.when(is_closed, F.col("started_at"))
    )
    return _merge_within_partition(daily_spans, max_gap).drop("_part")


def _merge_within_partition(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    window = Window.partitionBy("station_id", "_part").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run: Column = (
        F.lag("open_end").over(window)
        & F.col("open_start")
        & (F.col("started_at") - prev_max_end <= F.lit(max_gap))
    )
    return (
        spans.withColumn("_starts", F.when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy("station_id", "_part", "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("time_count").alias("time_count"),
            F.max("peak").alias("peak"),
            F.min_by("peak_at", F.struct(-F.col("peak"), "peak_at")).alias("peak_at"),
            F.bool_and("open_start").alias("open_start"),
            F.bool_and("open_end").alias("open_end"),
        )
        .drop("_run")
    )
