"""Deduplicate substrings by sharding the corpus so that identical byte windows are co-located.

1. Give identical windows the same route, and merge consecutive windows on a route into a segment.
2. Deduplicate segments before sending them to their shard, keeping the smallest doc_id.
3. Use each shard's suffix array to find the windows that also occur in an earlier document.
4. Remove those spans from the segment's first document, and the whole segment from later ones.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import split_batches_by_keys
from spindrift.llm.common.columns import (
    evaluate_once,
    prepare_text_tasks,
    text_fingerprint,
)
from spindrift.llm.common.spans import (
    map_span_gaps,
    merge_spans,
    collect_spans_by_text,
    with_spans,
)
from spindrift.llm.substrings.queues import Spool
from spindrift.llm.substrings.routing import route_windows
from spindrift.llm.substrings.shards import REPEATS_SCHEMA, find_repeats_in_shard
from spindrift.storage.scratch import Workspace

# Longer spans are split into segments of this many windows, which also bounds repeated-byte runs.
WINDOWS_PER_SEGMENT = 2048


@dataclass(frozen=True)
class ShardSettings:
    """Partitioning and memory settings. None of them affect the result.

    Shards can be any size: their queues buffer up to memory_bytes and spill the rest to spill_dir,
    which defaults to the cluster's shared directory. Queues are processed in batches of
    block_rows. See route_windows for max_holders and bucket_stretches.
    """

    shard_bytes: int = 2 * 1024 * 1024
    memory_bytes: int = 96 * 1024 * 1024
    block_rows: int = 131_072
    spill_dir: str | None = None
    max_holders: int = 64
    bucket_stretches: int = 500_000


def remove_repeated_substrings(
    documents: DataFrame, length: int = 50, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input, may overlap and
    never cross document boundaries. Repeats within one document are kept. Returns every row with:

    - removed_bytes: the maximal removed spans (start, end),
    - kept_bytes: the remaining bytes, which may begin or end inside a character,
    - text: kept_bytes decoded as UTF-8, with U+FFFD for each truncated character.

    Existing columns with these names are overwritten and all others are kept. Null text stays null
    and has empty kept_bytes. Texts shorter than `length` are unchanged. Rows with a null doc_id are
    excluded from matching. Rows that share a doc_id are not matched against each other, so
    duplicate rows get the same result. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    prepare_text_tasks(documents.sparkSession)
    texts = documents.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Workspace(documents.sparkSession) as workspace:
        windows = route_windows(
            texts, length, settings.max_holders, settings.bucket_stretches
        )
        window_spans = workspace.stage(merge_spans(windows, "route"))
        segments = workspace.stage(_extract_segments(texts, window_spans, length))
        unique_segments = workspace.stage(_deduplicate_segments(segments))
        route_sizes = unique_segments.groupBy("route").agg(F.sum("size").alias("load"))
        skewed_routes = workspace.stage(
            route_sizes.filter(F.col("load") > settings.shard_bytes)
        )
        if not skewed_routes.isEmpty():
            segments = workspace.stage(
                _split_skewed_routes(segments, skewed_routes, length)
            )
            unique_segments = workspace.stage(_deduplicate_segments(segments))
        repeats = workspace.stage(
            _find_repeats(unique_segments, length, settings, workspace.folder.uri)
        )
        spans_to_remove = workspace.result(
            collect_spans_by_text(_get_spans_to_remove(segments, repeats))
        )

    annotated = with_spans(documents, spans_to_remove, "removed_bytes")
    annotated = annotated.withColumn(
        "kept_bytes", evaluate_once(_text_as_binary(), _remove_byte_spans)
    )
    remaining_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return annotated.withColumn(
        "text", F.when(F.col("text").isNotNull(), remaining_text)
    )


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2("bytes", 256), 1, 32)).alias("digest")


def _extract_segments(
    texts: DataFrame, window_spans: DataFrame, length: int
) -> DataFrame:
    """Return segments (doc_id, version, start, route, bytes) covering the routed windows."""
    segment_start = F.explode(
        F.sequence("start", F.col("end") - 1, F.lit(WINDOWS_PER_SEGMENT))
    )
    size = (
        F.least(F.col("end") - F.col("start"), F.lit(WINDOWS_PER_SEGMENT)) + length - 1
    )
    segment_spans = (
        window_spans.withColumn("start", segment_start)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "route", size.alias("size"))).alias("cuts")
        )
    )

    def slice_segments(data: Column) -> Column:
        def with_bytes(span: Column) -> Column:
            return span.withField(
                "bytes", F.substring(data, span["start"] + 1, span["size"])
            )

        return F.transform("cuts", with_bytes)

    joined = texts.join(segment_spans, "doc_id").withColumn(
        "version", text_fingerprint()
    )
    segments = joined.select(
        "doc_id", "version", F.inline(evaluate_once(_text_as_binary(), slice_segments))
    )
    # Texts that share a doc_id also join to each other's spans, which may be out of bounds.
    return segments.drop("size").filter(F.length("bytes") >= length)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    unique_segments = segments.groupBy("route", "bytes").agg(
        F.min("doc_id").alias("first_doc")
    )
    return unique_segments.withColumn("size", F.length("bytes"))


def _split_skewed_routes(
    segments: DataFrame, skewed_routes: DataFrame, length: int
) -> DataFrame:
    """Split segments on routes larger than a shard into single windows, routed by content hash."""
    windows = (
        segments.join(skewed_routes, "route", "left_semi")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)))
        .withColumn("bytes", F.substring("bytes", F.col("at") + 1, length))
        .withColumns(
            {"start": F.col("start") + F.col("at"), "route": F.xxhash64("bytes")}
        )
    )
    return segments.join(skewed_routes, "route", "left_anti").unionByName(
        windows.drop("at")
    )


def _find_repeats(
    unique_segments: DataFrame, length: int, settings: ShardSettings, shared_dir: str
) -> DataFrame:
    total_bytes = unique_segments.agg(F.sum("size")).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / settings.shard_bytes))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = split_batches_by_keys(batches, "shard")
        for _, segments in itertools.groupby(
            keyed_batches, lambda batch: batch["shard"][0].as_py()
        ):
            with Spool(
                settings.spill_dir or shared_dir, settings.memory_bytes
            ) as spool:
                yield from find_repeats_in_shard(
                    segments, spool, length, settings.block_rows
                )

    shard = F.pmod(F.xxhash64("route"), F.lit(num_shards)).alias("shard")
    return (
        unique_segments.select(shard, _digest(), "first_doc", "bytes")
        .repartition("shard")
        .sortWithinPartitions("shard", "first_doc")
        .mapInArrow(search_shards, REPEATS_SCHEMA)
    )


def _get_spans_to_remove(segments: DataFrame, repeats: DataFrame) -> DataFrame:
    occurrences = segments.select(
        _digest(),
        "doc_id",
        "version",
        F.col("start").alias("at"),
        F.length("bytes").alias("size"),
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    spans = F.when(F.col("doc_id") > F.col("first_doc"), full_span).otherwise(
        F.col("repeats")
    )
    return (
        occurrences.join(repeats, "digest")
        .select("doc_id", "version", "at", F.inline(spans))
        .selectExpr("doc_id", "version", "at + start AS start", "at + end AS end")
    )


def _remove_byte_spans(data: Column) -> Column:
    def slice_as_string(position: Column, size: Column) -> Column:
        return F.substring(data, position, size).cast("string")

    # array_join only accepts strings, but casting to string and back preserves the bytes.
    parts = map_span_gaps(F.col("removed_bytes"), F.length(data), slice_as_string)
    return F.array_join(parts, "").cast("binary")
