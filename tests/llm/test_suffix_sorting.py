"""Test external induced sorting against a naive sort, using low memory limits and small blocks."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindrift.llm.substrings.queues import BucketQueue, Spool
from spindrift.llm.substrings.suffix_sorting import SuffixSorter


def run_induced_sort(
    text: bytes, spill_dir, max_lcp: int, block_rows: int, memory_bytes: int
) -> list[tuple]:
    symbols = np.frombuffer(text, np.uint8).astype(np.uint16) + 1
    blocks = (
        symbols[start : start + block_rows]
        for start in range(0, len(symbols), block_rows)
    )
    with Spool(str(spill_dir), memory_bytes) as spool:
        batches = list(SuffixSorter(spool, max_lcp, block_rows).sort(blocks, 256))
    return [
        (row["position"], row["lcp"]) for batch in batches for row in batch.to_pylist()
    ]


def naive_suffix_sort(text: bytes, max_lcp: int) -> list[tuple]:
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    prefixes = [b"", *(text[pos : pos + max_lcp] for pos in suffix_array)]
    return [
        (pos, len(os.path.commonprefix(pair)))
        for pos, pair in zip(suffix_array, zip(prefixes, prefixes[1:]))
    ]


def fibonacci_word(min_length: int) -> bytes:
    previous, word = b"a", b"ab"
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


def make_repeated_passages(min_length: int) -> bytes:
    rng, text = random.Random(1), b"abcdefgh"
    while len(text) < min_length:
        start = rng.randrange(len(text))
        text += text[start : start + rng.randrange(120)] + bytes(
            rng.choices(b"abcdefgh ", k=30)
        )
    return text


TEXTS = {
    "empty": b"",
    "one byte": b"x",
    "one run": b"a" * 300,
    "period": b"abc" * 400,
    "runs": b"".join(bytes([97 + i % 3]) * (i * 7 % 11) for i in range(300)),
    "all bytes": bytes(range(256)) * 2 + bytes(reversed(range(256))) * 2,
    "deep recursion": fibonacci_word(2500),
    "copies": make_repeated_passages(4000),
}


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize(
    ("max_lcp", "block_rows", "memory_bytes"),
    [(50, 100_000, 10**8), (7, 64, 5000), (999, 200, 0)],
)
def test_suffix_array_and_lcp_match_naive_sort(
    tmp_path, name, max_lcp, block_rows, memory_bytes
):
    text = TEXTS[name]
    assert run_induced_sort(
        text, tmp_path, max_lcp, block_rows, memory_bytes
    ) == naive_suffix_sort(text, max_lcp)
    assert not list(tmp_path.iterdir())


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    words=st.lists(st.text("abc", min_size=1, max_size=6), min_size=1, max_size=4),
    seed=st.integers(0, 1000),
    max_lcp=st.integers(1, 40),
    block_rows=st.sampled_from([16, 50, 5000]),
)
def test_small_vocabulary_texts_match_naive_sort(
    tmp_path_factory, words, seed, max_lcp, block_rows
):
    text = "".join(random.Random(seed).choices(words, k=150)).encode()
    actual = run_induced_sort(
        text, tmp_path_factory.getbasetemp(), max_lcp, block_rows, 10**7
    )
    assert actual == naive_suffix_sort(text, max_lcp)


def test_queue_drains_by_priority_then_insertion_order(tmp_path):
    with Spool(str(tmp_path), memory_bytes=30) as spool:
        queue = BucketQueue(spool)
        queue.push(np.array([5, -1, 5]), pa.record_batch({"value": [1, 2, 3]}))
        queue.push(np.array([-1, 2, 5]), pa.record_batch({"value": [4, 5, 6]}))
        assert spool.spilled_bytes > 0
        popped = [
            (priority, rows["value"].to_pylist()) for priority, rows in queue.drain()
        ]
    assert popped == [(-1, [2, 4]), (2, [5]), (5, [1, 3, 6])]


def test_peak_memory_stays_below_suffix_array_size(tmp_path):
    length, block_rows = 1_500_000, 8192
    symbols = np.random.default_rng(3).integers(1, 5, length).astype(np.uint16)
    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    row_count = 0
    last_prefix = []
    tracemalloc.start()
    with Spool(str(tmp_path), memory_bytes=500_000) as spool:
        blocks = (
            symbols[start : start + block_rows]
            for start in range(0, length, block_rows)
        )
        for batch in SuffixSorter(spool, 50, block_rows).sort(blocks, 4):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            prefixes = [
                symbols[pos : pos + 30].tolist()
                for pos in batch["position"].to_numpy()[::512]
            ]
            assert [*last_prefix, *prefixes] == sorted([*last_prefix, *prefixes])
            row_count, last_prefix = row_count + len(batch), prefixes[-1:]
    peak_bytes = tracemalloc.get_traced_memory()[1] + arrow_peak
    tracemalloc.stop()
    assert row_count == length
    assert peak_bytes < 8 * length
    assert spool.spilled_bytes > 10 * peak_bytes
