"""Test temperature-based source mixing: exponent selection, token quotas and sampling order."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from spindrift.llm.mixing import SourceSizeHistogram, mix_sources
from spindrift.operators.frames import create_literal_df
from tests.llm.support import assert_clashing_columns_kept, with_clashing_columns
from tests.support import assert_rows, tuples

SCHEMA = "doc_id long, source string, text string"
SKEWED_SOURCE_SIZES = SourceSizeHistogram(
    np.array([100.0, 900.0]), np.array([1.0, 1.0])
)


def test_exponent_achieves_target_entropy():
    target_entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert SKEWED_SOURCE_SIZES.exponent(1000, target_entropy, None) == pytest.approx(
        0.5
    )
    assert SKEWED_SOURCE_SIZES.exponent(1000, 0.1, None) == 1
    assert SKEWED_SOURCE_SIZES.exponent(1000, 1.0, None) == pytest.approx(0, abs=1e-6)


def test_repetition_limit_takes_precedence_over_target_entropy():
    assert SKEWED_SOURCE_SIZES.exponent(1000, 1.0, 2.5) == pytest.approx(0.5)
    with pytest.raises(ValueError, match="budget"):
        SKEWED_SOURCE_SIZES.exponent(3000, 1.0, 2.5)


def test_sampling_fills_quotas_in_contiguous_blocks(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None], [85, 12, 3], k=1500)
    rows = [(n, source, "w " * rng.randint(1, 30)) for n, source in enumerate(sources)]
    corpus_df = create_literal_df(spark, rows, SCHEMA)
    settings = {"target_entropy": 0.8, "token_budget": 20_000, "block_tokens": 200}
    mixture = mix_sources(corpus_df, **settings)
    sampled_rows = sorted(mixture.documents.collect(), key=lambda row: row.position)

    sizes = Counter(source for _, source, text in rows for _ in text.split())
    raw_weights = {source: size**mixture.exponent for source, size in sizes.items()}
    weights = {
        source: raw_weight / sum(raw_weights.values())
        for source, raw_weight in raw_weights.items()
    }
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.8)
    assert dict(tuples(mixture.sources.select("source", "weight"))) == pytest.approx(
        weights
    )
    for source, weight in weights.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert 0 <= 20_000 * weight - sum(row.n_tokens for row in source_rows) < 31
        sample_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            20_000 * weight // sizes[source],
        )
        repeats = {sample_counts[n] for n, name in enumerate(sources) if name == source}
        assert repeats == {epochs, epochs + 1}
    blocks = [
        key
        for key, _ in itertools.groupby(
            (r.source, r.epoch, r.block) for r in sampled_rows
        )
    ]
    assert len(blocks) == len(set(blocks)) < 120
    assert_rows(
        mix_sources(corpus_df.repartition(3), **settings).documents,
        map(tuple, sampled_rows),
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    eligible_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, None, "w " * 200_000),
    ]
    input_df = create_literal_df(
        spark, [*eligible_rows, (3, "a", None), (4, "b", ""), (5, "b", " \n")], SCHEMA
    )
    mixture = mix_sources(
        with_clashing_columns(input_df, "epoch", "weight"), target_entropy=0
    )
    assert mixture.exponent == 1
    expected = [(*row, 0) for row in eligible_rows]
    assert_rows(mixture.documents.select("doc_id", "source", "text", "epoch"), expected)
    assert_clashing_columns_kept(mixture.documents)


def test_handles_empty_input(spark):
    assert mix_sources(create_literal_df(spark, [], SCHEMA)).documents.isEmpty()
