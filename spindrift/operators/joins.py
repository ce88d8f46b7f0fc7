"""Specialized joins: skew-aware lookups, as-of joins and time range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindrift.storage.scratch import checkpointed

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# A key is hot if its rows exceed one salt bucket, and is then split across buckets. A bucket holds
# max(ROWS_PER_PART, total rows / MAX_SALTED_KEYS) rows, which caps hot keys at MAX_SALTED_KEYS.
ROWS_PER_PART = 1_000_000
MAX_SALTED_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join rows to a lookup table that has one row per key and grows with the data.

    The lookup is checkpointed and its size measured. A small lookup is broadcast to avoid shuffling
    rows. Otherwise hot keys are salted by row_id_col, which distinguishes rows with the same key,
    so that no hot key is processed by a single task.
    """
    lookup = checkpointed(lookup)
    if _fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return _join_salted(rows, lookup, list(join_keys), row_id_col, how)


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for keys_df, without a shuffle.

    If keys_df is too large to broadcast, every row is treated as a possible match.
    """
    if not _fits_broadcast(keys_df):
        return rows, rows.filter(F.lit(False))
    broadcast_keys = F.broadcast(keys_df)
    return rows.join(broadcast_keys, keys_df.columns, "left_semi"), rows.join(
        broadcast_keys, keys_df.columns, "left_anti"
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    """Check the actual JSON-serialized size, rather than an estimate, against the broadcast limit."""
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def _join_salted(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], row_id_col: str, how: str
) -> DataFrame:
    rows_per_bucket = max(ROWS_PER_PART, rows.count() / MAX_SALTED_KEYS)
    bucket_counts = rows.groupBy(join_keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_parts")
    )
    hot_keys = checkpointed(bucket_counts.filter("_parts > 1"))
    num_buckets = F.coalesce("_parts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(row_id_col), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_time_range(
    periods: DataFrame, points: DataFrame, start: str, end: str, at: str
) -> DataFrame:
    """Left-join each period to the points between its start and end, inclusive.

    Periods are exploded into one row per day, which turns the range join into an equi-join.
    A period yields one unmatched row for each of its days that has no matching point.
    """
    periods_by_day = periods.withColumn(
        "_day", F.explode(F.sequence(F.to_date(start), F.to_date(end)))
    )
    in_period = (F.to_date(at) == F.col("_day")) & F.col(at).between(
        F.col(start), F.col(end)
    )
    return periods_by_day.join(points, in_period, "left").drop("_day")


def join_nearest(
    rows: DataFrame, at: str, timestamps: DataFrame, prev_col: str, next_col: str
) -> DataFrame:
    """As-of join each row to the latest timestamp at or before its time and the earliest after it.

    timestamps has a single column. The intervals between timestamps are bucketed by day, so rows
    needs neither a sort nor a window, however far away the nearest timestamp is.
    """
    timestamps = checkpointed(timestamps.toDF("_mark").dropna().distinct())
    year = F.year("_mark")
    bound_exprs = F.min("_mark").cast("string"), F.max("_mark").cast("string")
    year_bounds = sorted(timestamps.groupBy(year).agg(*bound_exprs).collect())
    if not year_bounds:
        return rows.withColumns(
            {prev_col: _timestamp_literal(None), next_col: _timestamp_literal(None)}
        )

    min_ts = _timestamp_literal(year_bounds[0][1])
    max_ts = _timestamp_literal(year_bounds[-1][2])
    next_year_first_ts = F.map_from_arrays(
        F.lit([year_number for year_number, _, _ in year_bounds]),
        F.array(
            *[_timestamp_literal(first_ts) for _, first_ts, _ in year_bounds[1:]],
            _timestamp_literal(None),
        ),
    )
    next_ts = F.lead("_mark").over(Window.partitionBy(year).orderBy("_mark"))
    intervals = timestamps.select(
        F.col("_mark").alias(prev_col),
        F.coalesce(next_ts, next_year_first_ts[year]).alias(next_col),
    ).union(
        timestamps.filter(F.col("_mark") == min_ts).select(
            _timestamp_literal(None), "_mark"
        )
    )
    days = F.sequence(
        F.to_date(F.coalesce(prev_col, next_col)),
        F.to_date(F.coalesce(next_col, prev_col)),
    )

    # Rows before the first timestamp or after the last are clamped to that timestamp's day.
    row_ts = F.col(at)
    in_interval = (
        (F.to_date(F.least(F.greatest(row_ts, min_ts), max_ts)) == F.col("_day"))
        & (F.col(prev_col).isNull() | (F.col(prev_col) <= row_ts))
        & (F.col(next_col).isNull() | (row_ts < F.col(next_col)))
    )
    return rows.join(
        intervals.withColumn("_day", F.explode(days)), in_interval, "left"
    ).drop("_day")


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
