"""Utilities for half-open document spans [start, end) and the gaps between them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping spans that share the same doc_id and keys."""
    window = Window.partitionBy("doc_id", *keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_count = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.repartition("doc_id")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("gaps", gap_count)
        .groupBy("doc_id", *keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def collect_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect a sorted array of merged spans for each doc_id and version."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        merge_spans(spans, "version")
        .groupBy("doc_id", "version")
        .agg(sorted_spans.alias("spans"))
    )


def with_spans(documents: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Join the output of collect_spans_by_text to the documents, defaulting to an empty array.

    The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    spans = spans.alias("found").hint("shuffle_hash")
    join_condition = F.expr(
        "own.doc_id = found.doc_id AND xxhash64(own.text) = found.version"
    )
    joined = documents.drop(output_col).alias("own").join(spans, join_condition, "left")
    return joined.select(
        "own.*", F.coalesce("found.spans", F.array()).alias(output_col)
    )


def map_span_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply slice_fn(1-based position, size) to each gap before, between and after sorted spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
