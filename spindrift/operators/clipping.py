"""Sigma clipping: iteratively remove each station's outliers until none remain.

Values are first aggregated into a histogram of distinct values per station. At sensor resolution
this leaves a few hundred rows per station regardless of data volume, so a single task can clip
them to convergence. High-cardinality stations fall back to iterative distributed passes.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.functions.numbers import EPSILON
from spindrift.operators.frames import parse_arrow_schema, zero_rounding_noise
from spindrift.operators.joins import join_lookup
from spindrift.operators.series import BAND_DEVIATIONS
from spindrift.storage.scratch import checkpointed

MAX_VALUES_IN_TASK = 100_000
BASELINE_SCHEMA = (
    "station_id string, value_count bigint, kept_count bigint, round_count int, "
    "baseline_mean double, baseline_std double"
)


def compute_clipped_baseline(
    df: DataFrame, value_col: str, max_values_in_task: int = MAX_VALUES_IN_TASK
) -> DataFrame:
    """Return each station's counts before and after clipping, and its clipped mean and stddev.

    round_count is the number of iterations that removed at least one value.
    """
    histogram = checkpointed(
        df.groupBy("station_id", F.col(value_col).alias("value")).count()
    )
    total_count = F.sum("count")
    high_cardinality = (
        histogram.groupBy("station_id")
        .agg(
            F.count("*").alias("distinct_count"),
            total_count.alias("value_count"),
            (F.sum(F.col("value") * F.col("count")) / total_count).alias(
                "baseline_mean"
            ),
        )
        .filter(F.col("distinct_count") > max_values_in_task)
    )
    if high_cardinality.isEmpty():
        baselines = _clip_in_tasks(histogram)
    else:
        low_cardinality = _join_station_stats(
            histogram, high_cardinality, "left"
        ).filter(F.col("distinct_count").isNull())
        baselines = _clip_in_tasks(low_cardinality.select(*histogram.columns))
        baselines = baselines.union(
            _clip_iteratively(histogram, high_cardinality).select(*baselines.columns)
        )
    return zero_rounding_noise(baselines, "baseline_std")


def _clip_in_tasks(histogram: DataFrame) -> DataFrame:
    schema = parse_arrow_schema(BASELINE_SCHEMA)

    def clip_station(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        values = table["value"].to_numpy()
        weights = table["count"].to_numpy()
        total_count = weights.sum()
        for iteration in itertools.count():
            kept_count = weights.sum()
            mean = np.average(values, weights=weights)
            stddev = (
                np.sqrt(weights @ (values - mean) ** 2 / (kept_count - 1))
                if kept_count > 1
                else None
            )
            is_outlier = (
                np.abs(values - mean) > BAND_DEVIATIONS * (stddev or 0.0) + EPSILON
            )
            if not is_outlier.any():
                row = (
                    table["station_id"][0].as_py(),
                    total_count,
                    kept_count,
                    iteration,
                    mean,
                    stddev,
                )
                return pa.table([[item] for item in row], schema=schema)
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    return histogram.groupBy("station_id").applyInArrow(clip_station, BASELINE_SCHEMA)


def _join_station_stats(
    histogram: DataFrame, station_stats: DataFrame, how: str
) -> DataFrame:
    return join_lookup(histogram, station_stats, ["station_id"], "value", how)


def _clip_iteratively(histogram: DataFrame, station_stats: DataFrame) -> DataFrame:
    """Clip by narrowing each station's bounds, since the retained values always form an interval."""
    # A single value has a null stddev; greatest() and least() skip nulls, so the value is retained.
    mean = F.col("baseline_mean")
    margin = BAND_DEVIATIONS * F.col("baseline_std") + EPSILON
    pending = station_stats.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), "count_before": F.lit(-1)}
    )
    converged_dfs = []
    while not pending.isEmpty():
        stats = checkpointed(_aggregate_within_bounds(histogram, pending))
        has_converged = F.col("kept_count") == F.col("count_before")
        # The first pass only computed statistics; every other pass before this one removed values.
        round_count = F.lit(len(converged_dfs) - 1)
        converged_dfs.append(
            stats.filter(has_converged).withColumn("round_count", round_count)
        )
        pending = stats.filter(~has_converged).withColumns(
            {
                "low": F.greatest("low", mean - margin),
                "high": F.least("high", mean + margin),
                "count_before": F.col("kept_count"),
            }
        )
    return reduce(DataFrame.union, converged_dfs)


def _aggregate_within_bounds(
    histogram: DataFrame, station_stats: DataFrame
) -> DataFrame:
    # Centre on the previous mean so the squared terms stay small and do not lose precision.
    delta = F.col("value") - F.col("baseline_mean")
    count = F.col("count")
    kept_count = F.sum(count)
    mean_delta = F.sum(count * delta) / kept_count
    sum_of_squares = F.sum(count * delta * delta) - kept_count * mean_delta * mean_delta
    return (
        _join_station_stats(histogram, station_stats, "inner")
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy("station_id", "value_count", "low", "high", "count_before")
        .agg(
            kept_count.alias("kept_count"),
            (F.max("baseline_mean") + mean_delta).alias("baseline_mean"),
            F.sqrt(
                F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), kept_count - 1)
            ).alias("baseline_std"),
        )
    )
