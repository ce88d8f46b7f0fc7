"""T-occurrence search within a tile using DivideSkip (Li, Lu and Lu, 2008).

A match must appear in at least T of the posting lists for a document's shingles. The L longest
lists are set aside, and the rest are heap-merged to find candidates that appear at least T - L
times. Only those candidates are looked up in the long lists by binary search.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from spindrift.llm.common.arrays import (
    mark_run_starts,
    flatten_list_array,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
)
from spindrift.llm.common.components import summarise_links
from spindrift.llm.jaccard.shingles import Threshold

# Cost of probing relative to merging, which determines L. The value comes from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each distinct element to a posting list of the document indices that contain it.

    Posting lists are run-length encoded. Among near-duplicates almost every list contains almost
    every document, so the cost scales with the few gaps rather than the many postings.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        order = np.argsort(elements, kind="stable")
        documents = get_parent_indices(offsets)[order]
        list_ids = np.cumsum(mark_run_starts(elements[order])) - 1
        self._offsets = offsets
        self._stride = len(offsets)
        self._list_of_element = np.empty_like(list_ids)
        self._list_of_element[order] = list_ids
        self.lengths = np.bincount(list_ids)

        runs = get_run_offsets(list_ids, documents - np.arange(len(documents)))
        self._starts = documents[runs[:-1]]
        self._ends = documents[runs[1:] - 1] + 1
        self._first_run = get_run_offsets(list_ids[runs[:-1]])
        base = list_ids[runs[:-1]] * self._stride
        self._edges = np.column_stack([base + self._starts, base + self._ends]).ravel()

    def lists_of(self, document: int, start: int) -> np.ndarray:
        """Return the IDs of the document's posting lists that have a posting at or after start."""
        list_ids = self._list_of_element[
            self._offsets[document] : self._offsets[document + 1]
        ]
        return list_ids[self._ends[self._first_run[list_ids + 1] - 1] > start]

    def merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, cursor: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, count) runs of documents >= cursor in at least min_overlap lists."""
        starts = memoryview(self._starts)
        ends = memoryview(self._ends)
        limits = self._first_run[list_ids + 1].tolist()
        first_runs = (
            np.searchsorted(self._edges, list_ids * self._stride + cursor, "right") // 2
        ).tolist()
        pending = [
            (starts[run], run, limit)
            for run, limit in zip(first_runs, limits)
            if run < limit
        ]
        heapify(pending)
        active: list[tuple[int, int, int]] = []
        while len(active) + len(pending) >= min_overlap:
            # Skip to the min_overlap-th smallest list head, since no earlier document can qualify.
            while pending and (len(active) < min_overlap or pending[0][0] <= cursor):
                start, run, limit = heappop(pending)
                cursor = max(cursor, start)
                heappush(active, (ends[run], run, limit))
            if active[0][0] > cursor:
                next_boundary = (
                    min(active[0][0], pending[0][0]) if pending else active[0][0]
                )
                yield cursor, next_boundary - cursor, len(active)
                cursor = next_boundary
            while active and active[0][0] <= cursor:
                _, run, limit = heappop(active)
                run = bisect_right(ends, cursor, run, limit)
                if run < limit:
                    heappush(pending, (starts[run], run, limit))

    def probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the posting lists that contain each of the sorted candidates, using binary search.

        The smaller side is looked up in the larger: candidates in runs, or runs in candidates.
        """
        run_counts = self._first_run[list_ids + 1] - self._first_run[list_ids]
        if len(list_ids) * len(candidates) <= 2 * run_counts.sum():
            keys = list_ids[:, None] * self._stride + candidates
            return (np.searchsorted(self._edges, keys, "right") % 2).sum(axis=0)
        runs = concat_ranges(self._first_run[list_ids], run_counts)
        num_bins = len(candidates) + 1
        start_counts = np.bincount(
            np.searchsorted(candidates, self._starts[runs]), minlength=num_bins
        )
        end_counts = np.bincount(
            np.searchsorted(candidates, self._ends[runs]), minlength=num_bins
        )
        return np.cumsum(start_counts - end_counts)[:-1]

    def divide(
        self, list_ids: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the posting lists into (short, long).

        There are fewer than min_overlap long lists, so every match appears in a short list.
        """
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        num_long = int(
            min_overlap / (_PROBE_COST * math.log2(self.lengths[list_ids[-1]]) + 1)
        )
        num_short = len(list_ids) - min(num_long, min_overlap - 1)
        return list_ids[:num_short], list_ids[num_short:]


def search_tile(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return the link summary for pairs within a tile's single part or between its two parts."""
    tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    no_matches = np.empty(0, np.int64)
    num_queries = int(get_run_offsets(np.asarray(tile["part"]))[1])
    is_self_join = tile["low_part"][0].as_py() == tile["high_part"][0].as_py()
    # Parts are assigned by hash, so one of the two may be empty.
    if not is_self_join and num_queries == len(tile):
        return summarise_links(nodes, copies, no_matches, no_matches)

    shingles, offsets = flatten_list_array(tile["shingles"])
    index = InvertedIndex(shingles, offsets)
    sizes = np.diff(offsets)
    earlier_groups = InvertedIndex(*flatten_list_array(tile["earlier_groups"]))

    def find_matches(query: int, start: int) -> np.ndarray:
        list_ids = index.lists_of(query, start)
        min_overlap = int(threshold.overlap(sizes[query]))
        if len(list_ids) < min_overlap:
            return no_matches
        short_lists, long_lists = index.divide(list_ids, min_overlap)
        runs = list(index.merge_skip(short_lists, min_overlap - len(long_lists), start))
        if not runs:
            return no_matches
        run_starts, lengths, counts = np.array(runs).T
        candidates = concat_ranges(run_starts, lengths)
        missing_overlap = threshold.pair_overlap(
            sizes[query], sizes[candidates]
        ) - counts.repeat(lengths)
        already_compared = (
            earlier_groups.probe(earlier_groups.lists_of(query, start), candidates) > 0
        )
        is_viable = (missing_overlap <= len(long_lists)) & ~already_compared
        candidates = candidates[is_viable]
        return candidates[
            index.probe(long_lists, candidates) >= missing_overlap[is_viable]
        ]

    matches = [
        find_matches(query, query + 1 if is_self_join else num_queries)
        for query in range(num_queries)
    ]
    left = np.repeat(
        np.arange(num_queries), [len(query_matches) for query_matches in matches]
    )
    return summarise_links(nodes, copies, left, np.concatenate(matches))
