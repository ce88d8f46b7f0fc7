"""Routes text windows to shards so that identical windows are co-located.

A window's anchor (its minimizer) is the minimum hash of its half-length substrings. Identical
windows share an anchor, and adjacent windows usually do, so each text splits into spans of windows
with the same anchor. The spans are grouped by anchor:

- An anchor found in only one document cannot be part of a repeat, so its windows are dropped.
- A rare anchor is routed by its location in the first document that contains it. A copied passage
  therefore goes to a single shard intact, together with its original.
- A common anchor is its own routing key, as no single location could take all of its documents.

There is roughly one span per 13 bytes of text. The spans that a batch of texts sends to one bucket
are shuffled as a single binary packet, which is more compact than rows. A larger corpus means more
buckets and smaller packets, so packets are serialised and deserialised a batch at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import (
    to_binary_array,
    mark_run_starts,
    flatten_binary_array,
    get_run_offsets,
    splitmix64_mix,
    iter_slices_by_bytes,
)

_ANCHOR_SPAN_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("common", "?"),
    ]
)
_BATCH_BYTES = 4 * 1024 * 1024
# Number of windows hashed at a time, chosen so that the hashes stay in the CPU cache.
_CHUNK_WINDOWS = 32_768
# A long first document is split into routing locations of this many bytes.
_PLACE_BYTES = 32_768


def route_windows(
    texts_df: DataFrame, window_size: int, max_doc_freq: int, spans_per_bucket: int
) -> DataFrame:
    """Return spans (doc_id, start, end, route) of window starts that may match another document.

    An anchor is common if it occurs in more than max_doc_freq documents. Each task holds one
    bucket of anchors in memory at a time, which is roughly spans_per_bucket spans.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        1, math.ceil(total_bytes * 4 / (window_size + 4) / spans_per_bucket)
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
                yield _build_packets(
                    batch[row_slice], window_size, max_doc_freq, num_buckets
                )

    def route_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (_unpacked(batch["packet"]) for batch in batches)
        return _route_bucket(chunks, max_doc_freq, spans_per_bucket)

    return (
        texts_df.select("doc_id", "text")
        .mapInArrow(emit_packets, "bucket long, packet binary")
        .groupBy("bucket")
        .applyInArrow(route_packets, "doc_id long, start int, end int, route long")
    )


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each span in the concatenated texts."""
    num_windows = max(0, len(data) - window_size + 1)
    # Also split spans at each text boundary and at the first window that crosses it.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window_size + 1, 0)] = True
    starts = [offsets[:0]]
    anchors = [np.empty(0, np.uint64)]
    for pos in range(0, num_windows, _CHUNK_WINDOWS):
        anchor = _compute_anchors(
            data[pos : pos + _CHUNK_WINDOWS + window_size - 1], window_size
        )
        run_starts = np.flatnonzero(
            mark_run_starts(anchor) | is_boundary[pos : pos + len(anchor)]
        )
        starts.append(pos + run_starts)
        anchors.append(splitmix64_mix(anchor[run_starts]))
    start = np.concatenate(starts)
    in_bounds = start + window_size <= offsets[np.searchsorted(offsets, start, "right")]
    return (
        start[in_bounds],
        np.diff(start, append=num_windows)[in_bounds],
        np.concatenate(anchors)[in_bounds],
    )


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash of each window's half-length substrings."""
    ngram_size = max(1, window_size // 2)
    word_size = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in sorted(
        {*range(0, ngram_size - word_size, word_size), ngram_size - word_size}
    ):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        shift = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered = covered + shift
    return hashes


def _build_packets(
    batch: pa.RecordBatch, window_size: int, max_doc_freq: int, num_buckets: int
) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(batch["text"])
    start, window_counts, anchor = find_anchor_spans(data, offsets, window_size)
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    spans = np.zeros(len(start), _ANCHOR_SPAN_DTYPE)
    spans["anchor"], spans["doc_id"] = anchor, batch["doc_id"].to_numpy()[doc_idx]
    spans["start"], spans["windows"] = start - offsets[doc_idx], window_counts

    # If an anchor is already common within this batch, one span in its own bucket is enough to
    # flag it. Salt the remaining spans across all buckets to avoid skew.
    order = _stable_argsort_uint32(spans["anchor"])
    group_offsets = get_run_offsets(anchor[order])
    is_common = _count_documents_per_group(doc_idx[order], group_offsets) > max_doc_freq
    spans["common"][order] = is_common
    to_salt = order[is_common & ~mark_run_starts(anchor[order])]
    anchor[to_salt] = splitmix64_mix(
        anchor[to_salt] + spans["doc_id"][to_salt].astype(np.uint64)
    )

    bucket = (anchor >> np.uint64(32)).astype(np.int64) % num_buckets
    order = _stable_argsort_uint32(bucket)
    packet_offsets = get_run_offsets(bucket[order])
    packets = _serialise_spans(spans.take(order), packet_offsets)
    return pa.record_batch(
        {"bucket": bucket[order[packet_offsets[:-1]]], "packet": packets}
    )


def _serialise_spans(spans: np.ndarray, packet_offsets: np.ndarray) -> pa.Array:
    """Serialise the spans between each pair of consecutive offsets into one packet."""
    planes = spans.view(np.uint8).reshape(-1, _ANCHOR_SPAN_DTYPE.itemsize).T
    data = np.empty(planes.size, np.uint8)
    for plane, byte_offsets in zip(planes, _iter_byte_plane_offsets(packet_offsets)):
        data[byte_offsets] = plane
    return to_binary_array(data, packet_offsets * _ANCHOR_SPAN_DTYPE.itemsize)


def _unpacked(packets: pa.Array) -> np.ndarray:
    """Deserialise packets into a flat byte array of span records."""
    data, offsets = flatten_binary_array(packets)
    planes = [
        data.take(byte_offsets)
        for byte_offsets in _iter_byte_plane_offsets(
            offsets // _ANCHOR_SPAN_DTYPE.itemsize
        )
    ]
    return np.column_stack(planes).ravel()


def _iter_byte_plane_offsets(packet_offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the offsets in the packet data of every span's first byte, then second, and so on.

    Within a packet, bytes of equal significance are stored contiguously to improve compression.
    """
    sizes = np.diff(packet_offsets)
    byte_offsets = (packet_offsets[:-1] * (_ANCHOR_SPAN_DTYPE.itemsize - 1)).repeat(
        sizes
    ) + np.arange(packet_offsets[-1])
    strides = sizes.repeat(sizes)
    for _ in range(_ANCHOR_SPAN_DTYPE.itemsize):
        yield byte_offsets
        byte_offsets = byte_offsets + strides


def _route_bucket(
    chunks: Iterable[np.ndarray], max_doc_freq: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield the routes for one bucket, flushing common-anchor spans whenever the buffer fills."""
    buffer, num_spans = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_spans += len(chunk) // _ANCHOR_SPAN_DTYPE.itemsize
        if num_spans > 2 * capacity:
            spans, group_offsets = _group_by_anchor(buffer, max_doc_freq)
            to_flush = spans["common"] & ~mark_run_starts(spans["anchor"])
            yield _build_route_batch(spans[to_flush], spans["anchor"][to_flush])
            buffer = [spans[~to_flush].view(np.uint8)]
            num_spans = int((~to_flush).sum())
            capacity = max(capacity, num_spans)

    spans, group_offsets = _group_by_anchor(buffer, max_doc_freq)
    is_shared = spans["common"] | (
        _count_documents_per_group(spans["doc_id"], group_offsets) > 1
    )
    spans = spans[is_shared]
    group_offsets = get_run_offsets(spans["anchor"])
    doc_id, start = spans["doc_id"], spans["start"]
    first_doc = _group_minima(doc_id, group_offsets)
    first_start = _group_minima(
        np.where(doc_id == first_doc, start, start.max(initial=0)), group_offsets
    )
    location_key = (
        splitmix64_mix(first_doc.astype(np.uint64)).astype(np.int64)
        + first_start // _PLACE_BYTES
    )
    yield _build_route_batch(
        spans, np.where(spans["common"], spans["anchor"], location_key)
    )


def _group_by_anchor(
    chunks: list[np.ndarray], max_doc_freq: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans sorted by anchor, with common anchors flagged, and the group offsets."""
    spans = np.concatenate(chunks).view(_ANCHOR_SPAN_DTYPE)
    spans = spans.take(_stable_argsort_uint32(spans["anchor"]))
    group_offsets = get_run_offsets(spans["anchor"])
    is_rare = _group_minima(~spans["common"], group_offsets)
    spans["common"] = ~is_rare | (
        _count_documents_per_group(spans["doc_id"], group_offsets) > max_doc_freq
    )
    return spans, group_offsets


def _stable_argsort_uint32(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys. Sorting packed (key, index) pairs is faster."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    return np.sort(packed).astype(np.uint32).astype(np.int64)


def _count_documents_per_group(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct documents in each span's group. A document's spans must be contiguous."""
    is_new_doc = mark_run_starts(doc_ids)
    is_new_doc[offsets[:-1]] = True
    return np.add.reduceat(is_new_doc, offsets[:-1], dtype=np.int64).repeat(
        np.diff(offsets)
    )


def _group_minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, offsets[:-1]).repeat(np.diff(offsets))


def _build_route_batch(spans: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    start = spans["start"].copy()
    columns = {"doc_id": spans["doc_id"].copy(), "start": start}
    columns |= {"end": start + spans["windows"], "route": routes.astype(np.int64)}
    return pa.record_batch(columns)
