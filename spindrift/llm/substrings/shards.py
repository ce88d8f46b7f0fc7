"""Finds repeated substrings among the text pieces of one shard using a byte-level suffix array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from spindrift.llm.common.arrays import (
    mark_run_starts,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    iter_slices_by_bytes,
)
from spindrift.llm.substrings.queues import BucketQueue, Spool
from spindrift.llm.substrings.suffix_sorting import SuffixSorter

REPEATS_SCHEMA = (
    "digest binary, first_doc long, repeats array<struct<start: int, end: int>>"
)

# Bytes map to the symbols 1 to 256; this separator is appended to each piece.
_SEPARATOR = 257
_NO_POSITION = np.iinfo(np.int64).max


def find_repeats_in_shard(
    pieces: Iterable[pa.RecordBatch], spool: Spool, window_size: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """For each piece, yield the spans of windows that also occur in an earlier document's piece.

    The pieces (digest, first_doc, bytes) must be sorted by ascending first_doc, so that a window's
    minimum position falls in its earliest document.
    """
    metadata_queue = BucketQueue(spool)
    block_starts = [0]

    def iter_symbol_blocks() -> Iterator[np.ndarray]:
        for batch in pieces:
            for block in (
                batch[row_slice]
                for row_slice in iter_slices_by_bytes(batch["bytes"], block_rows)
            ):
                data, offsets = flatten_binary_array(block["bytes"])
                # take() copies the rows, so the source batch and its bytes can be freed.
                metadata = block.select(["digest", "first_doc"]).take(
                    np.arange(len(block))
                )
                sizes = pa.array(np.diff(offsets) + 1)
                metadata_queue.append(
                    len(block_starts) - 1, metadata.append_column("size", sizes)
                )
                block_starts.append(block_starts[-1] + len(data) + len(block))
                yield np.insert(data.astype(np.uint16) + 1, offsets[1:], _SEPARATOR)

    suffixes = SuffixSorter(spool, window_size, block_rows).sort(
        iter_symbol_blocks(), _SEPARATOR
    )
    repeat_queue = BucketQueue(spool)
    for position, first_position in _iter_first_occurrences(
        suffixes, spool, window_size
    ):
        is_repeat = position != first_position
        rows = pa.record_batch(
            {"position": position[is_repeat], "first": first_position[is_repeat]}
        )
        repeat_queue.push(
            np.searchsorted(block_starts, position[is_repeat], "right") - 1, rows
        )

    prev_doc_id, prev_doc_start = None, 0
    for block_idx, block in metadata_queue.drain():
        base, offsets = block_starts[block_idx], lengths_to_offsets(
            block["size"].to_numpy()
        )
        first_occurrence = np.full(offsets[-1], _NO_POSITION)
        if repeat_queue.lowest() == block_idx:
            rows = repeat_queue.pop()
            first_occurrence[rows["position"].to_numpy() - base] = rows[
                "first"
            ].to_numpy()

        doc_ids = block["first_doc"].to_numpy()
        is_new_doc = mark_run_starts(doc_ids)
        is_new_doc[0] = doc_ids[0] != prev_doc_id
        doc_starts = np.maximum.accumulate(
            np.where(is_new_doc, base + offsets[:-1], prev_doc_start)
        )
        prev_doc_id = doc_ids[-1]
        prev_doc_start = doc_starts[-1]

        piece_idx = get_parent_indices(offsets)
        in_bounds = np.arange(len(piece_idx)) + window_size < offsets[1:][piece_idx]
        spans = _build_repeat_spans(
            in_bounds & (first_occurrence < doc_starts[piece_idx]),
            piece_idx,
            offsets,
            window_size,
        )
        yield block.drop_columns("size").append_column("repeats", spans)


def _iter_first_occurrences(
    suffixes: Iterable[pa.RecordBatch], spool: Spool, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions paired with the minimum position of the suffixes sharing the same window.

    A group of such suffixes may not fit in memory, so the open group is buffered in a queue.
    """
    open_group, min_position = BucketQueue(spool), _NO_POSITION

    def flush_group() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, rows in open_group.drain(about_rows=1):
            yield rows["position"].to_numpy(), np.full(len(rows), min_position)

    for batch in suffixes:
        position = batch["position"].to_numpy()
        group_starts = np.flatnonzero(batch["lcp"].to_numpy() < window_size)
        continuation = position[: group_starts[0]] if len(group_starts) else position
        open_group.append(0, pa.record_batch({"position": continuation}))
        min_position = continuation.min(initial=min_position)
        if len(group_starts):
            yield from flush_group()
            minima = np.minimum.reduceat(position, group_starts)
            yield position[group_starts[0] : group_starts[-1]], minima[:-1].repeat(
                np.diff(group_starts)
            )
            open_group.append(
                0, pa.record_batch({"position": position[group_starts[-1] :]})
            )
            min_position = minima[-1]
    yield from flush_group()


def _build_repeat_spans(
    is_repeat: np.ndarray, piece_idx: np.ndarray, offsets: np.ndarray, window_size: int
) -> pa.Array:
    """Return, per piece, the byte range covered by each run of repeated windows."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    base = offsets[piece_idx[run_starts]]
    bounds = (run_starts - base).astype(np.int32), (
        run_ends - base + window_size - 1
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(spans, np.searchsorted(run_starts, offsets))
