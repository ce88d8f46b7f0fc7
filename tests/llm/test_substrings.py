"""Test substring deduplication against a brute-force index of every byte window."""

import itertools
import random

import pytest

from spindrift.llm.substrings import ShardSettings, remove_repeated_substrings
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows

RESULT_COLUMNS = "doc_id", "removed_bytes", "kept_bytes", "text"


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = [False] * len(data)
        for offset in range(len(data) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    data[offset : offset + window_size], doc_id
                )
                < doc_id
            ):
                removed[offset : offset + window_size] = [True] * window_size
        runs = itertools.groupby(range(len(data)), removed.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(
            (doc_id, spans, kept_bytes, text and kept_bytes.decode(errors="replace"))
        )
    return results


def make_corpus() -> list[tuple]:
    """Generate duplicates, near-duplicates, repetitive texts and a passage shared by a third of the corpus."""
    rng = random.Random(1)
    passage = random_text(rng, 14)
    originals = [random_text(rng, 60) for _ in range(12)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(rng, rng.randrange(9))} {passage} {random_text(rng, 5)}"
        for _ in range(30)
    ]
    texts += [rng.choice(["a", "ab", "é"]) * rng.randrange(20, 120) for _ in range(12)]
    texts += [random_text(rng, 20) * 3, "x" * 49, "x" * 49, "y" * 50, "y" * 50]
    return list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))


@pytest.mark.parametrize("length", [50, 9])
def test_removes_windows_seen_in_earlier_documents(spark, length):
    rows = make_corpus()
    result_df = remove_repeated_substrings(documents(spark, rows), length)
    assert_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_substring_dedup(rows, length)
    )


def test_small_shards_skew_and_queue_spills_do_not_affect_results(spark, tmp_path):
    rows = make_corpus()
    settings = ShardSettings(
        800, 10_000, 300, str(tmp_path), max_holders=4, bucket_stretches=40
    )
    result_df = remove_repeated_substrings(documents(spark, rows), 50, settings)
    assert_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_substring_dedup(rows, 50)
    )
    assert not list(tmp_path.iterdir())


def test_handles_edge_cases_and_clashing_columns(spark):
    rng = random.Random(2)
    shared = random_text(rng, 20)
    long_text = random_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, shared),
        (3, shared),
        (4, f"{shared}é"),
        (5, f"{shared}è"),
    ]
    rows += [
        (5, f"{random_text(rng, 30)}{shared}"),
        (6, long_text),
        (7, replace_random_words(rng, long_text, 50)),
    ]
    rows += [
        (8, "p" * 30 + "q" * 30),
        (9, "r" * 30 + "s" * 30),
        (10, "q" * 30 + "r" * 30),
    ]
    input_df = with_clashing_columns(
        documents(spark, [*rows, (None, shared)]), "kept_bytes"
    )
    result_df = remove_repeated_substrings(
        input_df, settings=ShardSettings(memory_bytes=2_000_000)
    )
    unchanged_row = (None, [], shared.encode(), shared)
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [*brute_force_substring_dedup(rows, 50), unchanged_row],
    )
    assert_clashing_columns_kept(result_df)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
