"""A single induced sorting pass over a priority queue, with longest common prefix (LCP) values.

A symbol is encoded as the key 2 * symbol + 1 at a rising (S-type) position, and 2 * symbol at a
falling (L-type) one. Each suffix is a self-contained tuple, so the text is never accessed:

    position   start position of the suffix in the text
    lcp        length of the common prefix with the previous tuple, capped at max_lcp
    substring  keys from the previous peak through the next peak
    offset     offset of the suffix within the substring

The queue's priorities are lanes, i.e. ranges of keys. A lane either has a single key and is popped
one block at a time, or has few enough suffixes to be sorted in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from spindrift.llm.common.arrays import (
    mark_run_starts,
    flatten_binary_array,
    invert_permutation,
    get_positions_in_runs,
)
from spindrift.llm.substrings.queues import BucketQueue, Spool, stable_argsort

FALLING, RISING = 0, 1


@dataclass(frozen=True, eq=False)
class Alphabet:
    """The alphabet of one recursion level (symbols 1 to size) and the first key of each lane.

    The symbols 0 and size + 1 are end-of-text sentinels.
    """

    size: int
    lane_starts: np.ndarray

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2 * self.size + 3)

    def keys_of(self, substrings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_array(substrings)
        return data.view(self.key_type), offsets // self.key_type.itemsize


def common_prefix_lengths(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP, in symbols, for each pair of start indices, capped at the pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active, step = np.flatnonzero(limits > 0), 0
    while len(active):
        active = active[keys[left[active] + step] ^ keys[right[active] + step] < 2]
        step += 1
        lengths[active] = step
        active = active[limits[active] > step]
    return lengths


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    level = np.frexp((ends - starts).astype(np.float64))[1].astype(np.int64) - 1
    table = np.zeros((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(len(table) - 1):
        half = 1 << row
        np.minimum(table[row, :-half], table[row, half:], out=table[row + 1, :-half])
    table = table.ravel()
    row_start = level * len(values)
    return np.minimum(table[row_start + starts], table[row_start + ends - (1 << level)])


@dataclass(frozen=True, eq=False)
class _SuffixBatch:
    """Popped suffix tuples in columnar form. Multiple suffixes may share one substring row."""

    substrings: pa.Array
    keys: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    offset: np.ndarray
    position: np.ndarray
    lcp: np.ndarray

    @property
    def places(self) -> np.ndarray:
        return self.bounds[self.row] + self.offset

    def symbols(self, index: int, limit: int) -> list[int]:
        start, end = self.bounds[self.row[index] : self.row[index] + 2]
        return (self.keys[start + self.offset[index] : end][:limit] >> 1).tolist()

    def tuples(
        self, indices: np.ndarray, lcp: np.ndarray, back: int = 0
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "position": self.position[indices] - back,
                "lcp": lcp,
                "offset": self.offset[indices] - back,
                "substring": self.substrings.take(self.row[indices]),
            }
        )


class InducedSorter:
    """Induces the order of the suffixes of one direction that precede a set of sorted seeds.

    Rising suffixes are induced from the peaks in descending order, and falling suffixes from the
    rising ones in ascending order. Each instance runs a single pass.
    """

    def __init__(
        self,
        spool: Spool,
        alphabet: Alphabet,
        direction: int,
        max_lcp: int,
        block_rows: int,
    ):
        self._queue = BucketQueue(spool)
        self._alphabet = alphabet
        self._direction = direction
        self._max_lcp = max_lcp
        self._block_rows = block_rows
        self._sign = -1 if direction == RISING else 1
        self._edges = np.append(alphabet.lane_starts, 2 * alphabet.size + 4)
        lanes = np.arange(len(alphabet.lane_starts), dtype=np.int32)
        use_lookup = alphabet.size <= 4 * block_rows
        self._lane_of_key = lanes.repeat(np.diff(self._edges)) if use_lookup else None
        # Per lane, the minimum LCP popped since the last push to that lane.
        self._since_push = np.zeros(len(lanes), np.min_scalar_type(max_lcp + 1))

    def rising_suffixes(
        self, peaks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of induced tuples from last to first, each batch sorted ascending.

        lcp therefore refers to the next tuple, and is only valid if that tuple has the same key.
        """
        for suffixes in self._popped(peaks):
            induced = np.flatnonzero(suffixes.keys[suffixes.places] & 1 == RISING)[::-1]
            yield suffixes.tuples(induced, suffixes.lcp[induced])

    def all_suffixes(
        self, rising: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (position, lcp) for all suffixes, in ascending order."""
        for suffixes in self._popped(rising):
            yield pa.record_batch({"position": suffixes.position, "lcp": suffixes.lcp})

    def _popped(self, seeds: Iterable[pa.RecordBatch]) -> Iterator[_SuffixBatch]:
        for batch in seeds:
            seed_batch = self._unpacked(batch)
            self._queue.push(
                self._sign * self._lanes(seed_batch.keys[seed_batch.places]), batch
            )
        prev_lane, prev_symbols = None, []
        while (priority := self._queue.lowest()) is not None:
            lane = self._sign * priority
            single_key = self._edges[lane + 1] - self._edges[lane] == 1
            suffixes = self._unpacked(
                self._queue.pop(self._block_rows if single_key else np.inf)
            )
            if not single_key:
                suffixes = self._settled(suffixes, lane)
            if lane != prev_lane:
                matches = [
                    a == b
                    for a, b in zip(prev_symbols, suffixes.symbols(0, self._max_lcp))
                ]
                suffixes.lcp[0] = [*matches, False].index(False)
            prev_lane, prev_symbols = lane, suffixes.symbols(-1, self._max_lcp)
            self._push_predecessors(suffixes, None if single_key else lane)
            yield suffixes

    def _lanes(self, keys: np.ndarray) -> np.ndarray:
        if self._lane_of_key is None:
            return np.searchsorted(self._edges, keys.astype(np.int64), "right") - 1
        return self._lane_of_key[keys]

    def _unpacked(self, batch: pa.RecordBatch) -> _SuffixBatch:
        keys, bounds = self._alphabet.keys_of(batch["substring"])
        offset = batch["offset"].to_numpy()
        position = batch["position"].to_numpy()
        rows = np.arange(len(batch))
        lcp = batch["lcp"].to_numpy().copy()
        return _SuffixBatch(
            batch["substring"], keys, bounds, rows, offset, position, lcp
        )

    def _push_predecessors(
        self, suffixes: _SuffixBatch, sorted_lane: int | None
    ) -> None:
        """Push each popped suffix's predecessor if it matches the direction of this pass.

        The lcp between consecutive tuples pushed to a lane is one plus the minimum LCP between
        their source suffixes. This is their actual LCP if they have the same key.
        """
        prev_keys = suffixes.keys[suffixes.places - 1]
        sources = np.flatnonzero(
            (suffixes.offset > 0) & (prev_keys & 1 == self._direction)
        )
        lanes = self._lanes(prev_keys[sources])
        order = stable_argsort(self._sign * lanes)
        if sorted_lane is not None:
            order = order[lanes[order] != sorted_lane]
        sources, lanes = sources[order], lanes[order]

        is_first = mark_run_starts(lanes)
        is_last = np.roll(is_first, -1)
        min_lcp = range_minima(
            suffixes.lcp, np.where(is_first, 0, np.roll(sources, 1) + 1), sources + 1
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._since_push[lanes[is_first]]
        )
        tail_min_lcp = np.full(len(suffixes.lcp) + 1, self._max_lcp, suffixes.lcp.dtype)
        tail_min_lcp[:-1] = np.minimum.accumulate(suffixes.lcp[::-1])[::-1]
        np.minimum(self._since_push, tail_min_lcp[0], out=self._since_push)
        self._since_push[lanes[is_last]] = tail_min_lcp[sources[is_last] + 1]

        induced_lcp = np.minimum(min_lcp + 1, self._max_lcp)
        self._queue.push(
            self._sign * lanes, suffixes.tuples(sources, induced_lcp, back=1)
        )

    def _settled(self, suffixes: _SuffixBatch, lane: int) -> _SuffixBatch:
        """Sort a lane in memory: its queued suffixes plus those they induce in the same lane."""
        keys, key_idx = suffixes.keys, suffixes.places
        low, high = self._edges[lane : lane + 2].tolist()
        is_inducible = (
            (keys & 1 == self._direction) & (keys >= low) & (keys <= high - 1)
        )
        last_break = np.maximum.accumulate(
            np.where(is_inducible, -1, np.arange(len(keys)))
        )
        chain_lengths = np.clip(
            key_idx - 1 - last_break[key_idx - 1], 0, suffixes.offset
        )
        row = suffixes.row.repeat(chain_lengths + 1)
        depth = get_positions_in_runs(row)
        key_idx = key_idx[row] - depth
        key = keys[key_idx].astype(np.int64)
        order = _chain_order(key - low if self._sign > 0 else high - key, row, depth)
        row = row[order]
        depth = depth[order]
        key_idx = key_idx[order]

        limits = np.minimum(suffixes.bounds[row + 1] - key_idx, self._max_lcp)
        lcp = common_prefix_lengths(
            keys, key_idx[:-1], key_idx[1:], np.minimum(limits[:-1], limits[1:])
        )
        # If adjacent suffixes match up to their source tuples, extend their LCP by the sources'.
        root_key = keys[key_idx + depth]
        to_extend = np.flatnonzero(
            ~mark_run_starts(depth, root_key)[1:] & (lcp > depth[1:])
        )
        root_lcp = range_minima(
            suffixes.lcp, row[to_extend] + 1, row[to_extend + 1] + 1
        )
        lcp[to_extend] = np.minimum(depth[to_extend] + root_lcp, self._max_lcp)
        return replace(
            suffixes,
            row=row,
            offset=(suffixes.offset[row] - depth).astype(suffixes.offset.dtype),
            position=suffixes.position[row] - depth,
            lcp=np.append(0, lcp).astype(suffixes.lcp.dtype),
        )


def _chain_order(key: np.ndarray, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Return the queue pop order for chains in which each suffix is induced by the previous one.

    Among equal keys, chain heads come first in insertion order, followed by the rest in the order
    of their sources. Ties are broken by prefix doubling along the chains.
    """
    count = len(key)
    rank = np.zeros(count, np.int64)
    tied = np.arange(count)
    step = 1
    sort_key = key * (count + 1) + np.where(depth == 0, row, count)
    while len(tied):
        order = np.argsort(sort_key)
        tied = tied[order]
        tie_offsets = get_positions_in_runs(sort_key[order])
        rank[tied] += get_positions_in_runs(rank[tied]) - tie_offsets
        tied = tied[(tie_offsets > 0) | (np.roll(tie_offsets, -1) > 0)]
        sort_key = rank[tied] * count + rank[tied - np.minimum(step, depth[tied])]
        step *= 2
    return invert_permutation(rank)
