"""Exact order statistics that never hold all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindrift.operators.frames import create_literal_df, create_empty_df
from spindrift.storage.scratch import checkpointed

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_SCHEMA = (
    "measure string, value_count bigint, mean_value double, std_value double, min_value double, "
    "p25 double, p50 double, p75 double, max_value double"
)


def with_weight_below(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    weight_col: str,
    **sum_exprs: Column
) -> DataFrame:
    """Add weight_below, the cumulative weight of all smaller values in the row's group.

    The histogram has one row per group and distinct value. It is range-partitioned evenly; each
    partition computes its own running sum, offset by the totals of the preceding partitions. Each
    keyword argument adds a column with the sum of its expression over the whole group.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = checkpointed(
        histogram.repartitionByRange(*group_keys, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    partition_totals = partitioned.groupBy(*group_keys, "_range").agg(
        F.sum(weight_col).alias("_weight"),
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
    )
    offsets = partition_totals.select(
        *group_keys,
        "_range",
        (
            F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
        ).alias("_shift"),
        *[F.sum(name).over(group_window).alias(name) for name in sum_exprs],
    )
    running_sum = F.sum(weight_col).over(
        Window.partitionBy(*group_keys, "_range").orderBy(value_col)
    )
    return (
        partitioned.join(offsets, [*group_keys, "_range"])
        .withColumn("weight_below", F.col("_shift") + running_sum - F.col(weight_col))
        .drop("_range", "_shift")
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, max and exact quartiles.

    Sensor values have low cardinality, so counting each distinct value in one pass greatly reduces
    the data before the shuffle. All statistics are then computed from this histogram.
    """
    spark = df.sparkSession
    if not measures:
        return create_empty_df(spark, SUMMARY_SCHEMA)
    value = F.col("value")
    count = F.col("count")
    total = F.col("total")
    values = df.unpivot([], list(measures), "measure", "value").dropna()
    ranked = with_weight_below(
        values.groupBy("measure", "value").count(),
        ["measure"],
        "value",
        "count",
        total=count,
        mass=value * count,
    )
    mean = F.when(count == total, value).otherwise(F.col("mass") / total)
    sum_of_squares = F.sum(count * (value - mean) * (value - mean))
    summary = ranked.groupBy("measure").agg(
        F.sum(count).alias("value_count"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *[
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )
    measures_df = create_literal_df(
        spark, [(measure,) for measure in measures], "measure string"
    )
    return measures_df.join(summary, "measure", "left").fillna(0, "value_count")


def _interpolate_quantile(quantile: float) -> Column:
    """Return the linearly interpolated value at position quantile * (n - 1) in sorted order."""
    position = quantile * (F.col("total") - 1)

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("weight_below") <= rank, F.col("value")))

    lower = get_value_at_rank(F.floor(position))
    upper = get_value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
