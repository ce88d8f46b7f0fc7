"""Builds suffix and LCP arrays by external induced sorting, based on eSAIS (Bingmann et al., 2013).

The text is split at its peaks, where it changes from rising (S-type) to falling (L-type). Each
substring between peaks is named by its rank, and recursively suffix-sorting this reduced text of
names sorts the peaks. Two induction passes then sort all remaining suffixes.

Inputs and outputs are streamed, and intermediate data is held in disk-backed queues. Only a few
blocks of rows are in memory at a time, plus a little metadata for each spilled block.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindrift.llm.common.arrays import (
    to_binary_array,
    mark_run_starts,
    invert_permutation,
    lengths_to_offsets,
    concat_ranges,
    get_run_offsets,
)
from spindrift.llm.substrings.induction import (
    FALLING,
    RISING,
    Alphabet,
    InducedSorter,
    common_prefix_lengths,
)
from spindrift.llm.substrings.queues import BucketQueue, Spool, rebatch

# Recursion stops once the reduced text is this short; its suffixes are sorted by direct comparison.
_BASE_CASE_LENGTH = 32
_SAMPLES_PER_BLOCK = 32

Batches = Iterator[pa.RecordBatch]


class SuffixSorter:
    """External-memory suffix sorter. LCP values are exact up to max_lcp and capped beyond it."""

    def __init__(self, spool: Spool, max_lcp: int, block_rows: int):
        self._spool = spool
        self._max_lcp = max_lcp
        self._block_rows = block_rows
        self._lcp_type = np.min_scalar_type(max_lcp + 1)

    def sort(self, text: Iterable[np.ndarray], alphabet_size: int) -> Batches:
        """Return (position, lcp) in suffix order, given blocks of symbols 1 to alphabet_size."""
        return self._sorted(
            text, Alphabet(alphabet_size, np.arange(2 * alphabet_size + 4))
        )

    def _sorted(self, text: Iterable[np.ndarray], alphabet: Alphabet) -> Batches:
        table = BucketQueue(self._spool)
        num_substrings = 0
        for block_idx, block in enumerate(
            rebatch(_iter_substring_batches(text, alphabet), self._block_rows)
        ):
            table.append(block_idx, block)
            num_substrings += len(block)
        reduced_text, reduced_alphabet = self._named(table, num_substrings, alphabet)
        if num_substrings <= _BASE_CASE_LENGTH:
            peak_order = self._compared(reduced_text)
        else:
            peak_order = self._sorted(reduced_text, reduced_alphabet)

        def create_sorter(direction: int) -> InducedSorter:
            return InducedSorter(
                self._spool, alphabet, direction, self._max_lcp, self._block_rows
            )

        peaks = self._peak_tuples(
            self._turned(map(_reverse_batch, peak_order)), table, alphabet
        )
        rising = self._turned(create_sorter(RISING).rising_suffixes(peaks))
        sorted_batches = create_sorter(FALLING).all_suffixes(rising)
        batch_with_sentinel = next(sorted_batches)
        return rebatch(
            itertools.chain([batch_with_sentinel[1:]], sorted_batches), self._block_rows
        )

    def _compared(self, text: Iterable[np.ndarray]) -> Batches:
        symbols = np.concatenate(list(text))
        order = np.array(
            sorted(range(len(symbols)), key=lambda pos: symbols[pos:].tolist())
        )
        limits = np.minimum(
            len(symbols) - np.maximum(order[:-1], order[1:]), self._max_lcp
        )
        lcp = np.append(
            0, common_prefix_lengths(2 * symbols, order[:-1], order[1:], limits)
        )
        yield pa.record_batch({"position": order, "lcp": lcp.astype(self._lcp_type)})

    def _turned(self, reversed_batches: Iterable[pa.RecordBatch]) -> Batches:
        """Reverse a sorted stream, shifting each lcp by one row so it refers to the same pair."""
        stack = BucketQueue(self._spool)
        carry = np.zeros(1, self._lcp_type)
        for batch_idx, batch in enumerate(reversed_batches):
            stack.append(-batch_idx, batch)
        for _, batch in stack.drain():
            lcp = np.append(carry, batch["lcp"])
            carry = lcp[-1:]
            yield batch.set_column(
                batch.schema.get_field_index("lcp"), "lcp", pa.array(lcp[:-1])
            )

    def _named(
        self, table: BucketQueue, num_substrings: int, alphabet: Alphabet
    ) -> tuple[Iterator[np.ndarray], Alphabet]:
        """Return the reduced text (ranks of the substrings starting at peaks) and its alphabet."""
        code_queue = BucketQueue(self._spool)
        distinct_queue = BucketQueue(self._spool)
        sample, rng = [], np.random.default_rng(0)
        for block_idx in range(-(-num_substrings // self._block_rows)):
            keys, bounds = alphabet.keys_of(table.peek(block_idx)["substring"])
            byte_comparable_keys = keys.astype(keys.dtype.newbyteorder(">"))
            encoded = to_binary_array(byte_comparable_keys, bounds).dictionary_encode()
            order = pc.sort_indices(encoded.dictionary).to_numpy()
            values = encoded.dictionary.take(order)
            code = invert_permutation(order)[encoded.indices]
            code_queue.append(
                block_idx, pa.record_batch({"code": code.astype(np.int32)})
            )
            columns = {"value": values, "count": np.bincount(code)}
            distinct_queue.append(
                block_idx,
                pa.record_batch(columns | {"block": np.full(len(order), block_idx)}),
            )
            is_sampled = rng.random(len(values)) * self._block_rows < _SAMPLES_PER_BLOCK
            sample += values.filter(is_sampled).to_pylist()

        range_partitions = BucketQueue(self._spool)
        splitters = np.array(
            sorted(sample)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK], object
        )
        for _, batch in distinct_queue.drain():
            splits = np.searchsorted(
                batch["value"].to_numpy(zero_copy_only=False), splitters
            )
            range_partitions.push(
                np.searchsorted(splits, np.arange(len(batch)), "right"), batch
            )
        name_queue, reduced_alphabet = self._ranked(range_partitions)

        def iter_reduced_text() -> Iterator[np.ndarray]:
            for block_idx, batch in code_queue.drain():
                symbols = name_queue.pop()["name"].to_numpy()[batch["code"]]
                yield symbols if block_idx else symbols[1:]

        return iter_reduced_text(), reduced_alphabet

    def _ranked(self, range_partitions: BucketQueue) -> tuple[BucketQueue, Alphabet]:
        """Return each block's names in value order, and lanes of one key or about a block each."""
        name_queue = BucketQueue(self._spool)
        lane_starts = [[0]]
        num_names = 0
        total = 0
        for _, batch in range_partitions.drain():
            rank = (
                pc.rank(batch["value"], tiebreaker="dense").to_numpy().astype(np.int64)
            )
            name_queue.push(
                batch["block"].to_numpy(), pa.record_batch({"name": num_names + rank})
            )
            counts = np.bincount(rank, batch["count"])
            totals = total + np.cumsum(counts)
            boundaries = (
                num_names
                + 1
                + np.flatnonzero(mark_run_starts(totals // self._block_rows)[1:])
            )
            frequent = num_names + np.flatnonzero(counts > self._block_rows / 4)
            lane_starts += [
                2 * boundaries,
                2 * frequent,
                2 * frequent + 1,
                2 * frequent + 2,
            ]
            num_names = num_names + len(counts) - 1
            total = totals[-1]
        return name_queue, Alphabet(num_names, np.unique(np.concatenate(lane_starts)))

    def _peak_tuples(
        self, peak_order: Batches, table: BucketQueue, alphabet: Alphabet
    ) -> Batches:
        """Build the suffix tuples for the peaks from the suffix order of the reduced text.

        The common prefix of two peaks covers the symbols of their matching names, plus part of the
        first mismatching pair. Each peak therefore needs three substrings: the one preceding it
        and the two that mismatch.
        """

        def iter_lookup_indices() -> Iterator[np.ndarray]:
            prev_peak = 0
            for batch in rebatch(peak_order, max(1, self._block_rows // 2)):
                peak = batch["position"].to_numpy()
                mismatch_offset = batch["lcp"].to_numpy().astype(int) + 1
                yield np.concatenate(
                    [
                        peak,
                        peak + mismatch_offset,
                        np.append(prev_peak, peak[:-1]) + mismatch_offset,
                    ]
                )
                prev_peak = peak[-1]

        for rows, indices in self._looked_up(iter_lookup_indices(), table):
            preceding, left, right = indices.reshape(3, -1)
            keys, bounds = alphabet.keys_of(rows["substring"])
            start = rows["start"].to_numpy()
            offset = rows["offset"].to_numpy()[preceding]
            position = start[preceding] + offset
            lengths = np.diff(bounds)
            lcp = np.minimum(start[left] - position, self._max_lcp)
            limits = np.minimum(
                np.minimum(lengths[left], lengths[right]), self._max_lcp - lcp
            )
            lcp += common_prefix_lengths(keys, bounds[left], bounds[right], limits)
            yield pa.record_batch(
                {
                    "position": position,
                    "lcp": lcp.astype(self._lcp_type),
                    "offset": offset,
                    "substring": rows["substring"].take(preceding),
                }
            )

    def _looked_up(
        self, lookups: Iterable[np.ndarray], table: BucketQueue
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """For each array of row numbers, yield the rows and the indices that restore request order.

        Requests are grouped by table block, so the table is scanned only once. This drains it.
        """
        requests = BucketQueue(self._spool)
        responses = BucketQueue(self._spool)
        for lookup_idx, rows in enumerate(lookups):
            block_idx, row = np.divmod(rows, self._block_rows)
            columns = np.array(
                [np.full(len(rows), lookup_idx), np.arange(len(rows)), row], np.int32
            )
            requests.push(
                block_idx,
                pa.record_batch(list(columns), names=["list", "place", "row"]),
            )
        for block_idx, rows in table.drain():
            while requests.lowest() == block_idx:
                request = requests.pop(self._block_rows)
                response = rows.take(request["row"]).append_column(
                    "place", request["place"]
                )
                responses.push(request["list"].to_numpy(), response)
        for _, response in responses.drain():
            yield response, invert_permutation(response["place"].to_numpy())


def _reverse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.arange(len(batch))[::-1])


def _iter_substring_batches(text: Iterable[np.ndarray], alphabet: Alphabet) -> Batches:
    """Yield the keys from the text start, and from each peak, through the next peak's symbol run.

    offset is the index of that next peak within the substring. The text is terminated by two
    sentinels: the minimum symbol, then a maximal final peak whose substring is only itself.
    """
    max_symbol = alphabet.size + 1
    symbols, base = np.empty(0, alphabet.key_type), 0
    for block in itertools.chain(text, [np.array([0, max_symbol, 0])]):
        symbols = np.append(symbols, block.astype(symbols.dtype))
        run_offsets = get_run_offsets(symbols)
        run_symbols = symbols[run_offsets[:-1]]
        is_rising = run_symbols[:-1] < run_symbols[1:]
        keys = (2 * run_symbols[:-1] + is_rising).repeat(np.diff(run_offsets)[:-1])
        peak_runs = np.flatnonzero(is_rising[:-1] & ~is_rising[1:]) + 1
        splits = np.append(0, run_offsets[peak_runs])
        lengths = run_offsets[peak_runs + 1] - splits[:-1]
        substrings = to_binary_array(
            keys[concat_ranges(splits[:-1], lengths)], lengths_to_offsets(lengths)
        )
        yield _build_substring_batch(base + splits[:-1], np.diff(splits), substrings)
        symbols = symbols[splits[-1] :]
        base = base + splits[-1]
    sentinel = to_binary_array(
        np.array([2 * max_symbol + FALLING], symbols.dtype), np.arange(2)
    )
    yield _build_substring_batch(np.array([base]), np.zeros(1), sentinel)


def _build_substring_batch(
    start: np.ndarray, offset: np.ndarray, substrings: pa.Array
) -> pa.RecordBatch:
    columns = {
        "start": start,
        "offset": offset.astype(np.int32),
        "substring": substrings,
    }
    return pa.record_batch(columns)
