"""Test the Jaccard similarity join against brute-force pairwise comparison of shingle sets."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from spindrift.llm.common.arrays import lengths_to_offsets
from spindrift.llm.jaccard import jaccard_components, without_near_duplicates
from spindrift.llm.jaccard.divide_skip import InvertedIndex
from tests.llm.support import (
    assert_clashing_columns_kept,
    compute_components_and_degrees,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def brute_force_clusters(rows: list[tuple], width: int, similarity: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1) if words else []
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    links = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if x and len(x & y) >= Fraction(similarity) * len(x | y)
    ]
    return [
        (n, len(shingles[n]), *stats)
        for n, stats in compute_components_and_degrees(shingles, links).items()
    ]


def make_corpus() -> list[tuple]:
    """Build a corpus covering several duplication patterns.

    It includes a large, loosely connected cluster, exact duplicates, a chain of overlapping
    texts, texts with a shared passage, and random texts from a two-word vocabulary.
    """
    rng = random.Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = random_text(rng, 400).split()
    texts = [replace_random_words(rng, base, rng.randrange(5)) for _ in range(90)] + [
        base.title()
    ] * 3
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [f"{random_text(rng, rng.randrange(30))} {passage}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [random_text(rng, 50) for _ in range(20)]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(("width", "similarity"), [(4, "0.85"), (2, "0.5")])
def test_tiled_components_and_link_counts_match_brute_force(spark, width, similarity):
    rows = make_corpus()
    result_df = jaccard_components(
        documents(spark, rows), width, float(similarity), part_documents=16
    )
    assert_rows(
        result_df.drop("version"), brute_force_clusters(rows, width, similarity)
    )


def test_link_is_counted_once_when_group_has_empty_partition(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 100) for _ in range(20)]
    rows = list(enumerate(texts + [f"{text} more" for text in texts]))
    result_df = jaccard_components(documents(spark, rows), part_documents=1)
    assert sum(row.n_links for row in result_df.collect()) == 40
    assert_rows(result_df.drop("version"), brute_force_clusters(rows, 5, "0.8"))


def test_components_are_unchanged_without_link_counting(spark):
    rows = make_corpus()
    result_df = jaccard_components(
        documents(spark, rows), count_links=False, part_documents=4
    )
    assert_rows(
        result_df.drop("version"),
        [row[:3] for row in brute_force_clusters(rows, 5, "0.8")],
    )


def test_merge_skip_and_probe_count_posting_lists_per_document():
    rng = np.random.default_rng(1)
    for density in (0.1, 0.5, 0.97):
        incidence = rng.random((80, 12)) < density
        incidence[0] = True
        index = InvertedIndex(
            np.nonzero(incidence)[1], lengths_to_offsets(incidence.sum(axis=1))
        )
        posting_lists, counts = index.lists_of(0, 0), incidence.sum(axis=1)
        for min_overlap, start in itertools.product((1, 3, 7, 12), (0, 30)):
            runs = index.merge_skip(posting_lists, min_overlap, start)
            merged = [
                (n, count)
                for first, size, count in runs
                for n in range(first, first + size)
            ]
            assert merged == [
                (n, counts[n]) for n in range(start, 80) if counts[n] >= min_overlap
            ]
        for candidates in (np.array([5, 79]), np.arange(80)):
            assert (index.probe(posting_lists, candidates) == counts[candidates]).all()


def test_handles_edge_case_rows_threshold_boundary_and_clashing_columns(spark):
    long_text = random_text(random.Random(2), 100_000)
    expected = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (None, "a b"),
        (5, "a b"),
    ]
    expected += [(7, "1 2 3 4 5 6 7 8"), (9, "1 2 3 4 5 6 7"), (10, long_text)]
    duplicates = [
        (5, "a b"),
        (6, "A\tB "),
        (8, "1 2 3 4 5 6 7 8 9"),
        (11, f"{long_text} more"),
    ]
    result_df = without_near_duplicates(
        with_clashing_columns(documents(spark, expected + duplicates))
    )
    assert_rows(result_df.select("doc_id", "text"), expected)
    assert_clashing_columns_kept(result_df)


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
