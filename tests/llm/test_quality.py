"""Test the compression-based quality classifier's accuracy on held-out texts."""

import random

import numpy as np
import pytest

from spindrift.llm import quality
from spindrift.llm.quality import fit_quality_model, score_quality
from spindrift.operators.frames import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, tuples

LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text, label) rows, corrupting every third text as a negative example."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        text = random_text(rng, rng.randint(20, 300))
        corrupted = rng.choice(
            [text.upper().replace(" ", "!! "), text.replace(" ", " | $$$ ")]
        )
        rows.append((doc_id, text, 1) if doc_id % 3 else (doc_id, corrupted, 0))
    return rows


def make_text_and_label_dfs(spark, rows: list[tuple]):
    texts_df = with_clashing_columns(documents(spark, [row[:2] for row in rows]))
    return texts_df, create_literal_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(1, 200)
    edge_cases = [
        (None, "x", 1),
        (900, None, 1),
        (901, "", 0),
        (902, "x", None),
        (903, "x", 7),
        rows[0],
    ]
    return fit_quality_model(*make_text_and_label_dfs(spark, rows + edge_cases))


def test_unseen_texts_get_calibrated_scores(spark, model):
    rows = make_labelled_texts(2, 300)
    scored_df = score_quality(make_text_and_label_dfs(spark, rows)[0], model)
    scores = dict(tuples(scored_df.select("doc_id", "score")))
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows]) >= 0.98
    )
    assert np.mean(list(scores.values())) == pytest.approx(2 / 3, abs=0.03)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    clean_text = random_text(random.Random(3), 100_000)
    mostly_corrupted = clean_text[:20_000] + clean_text.upper().replace(" ", "!! ")
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, mostly_corrupted),
    ]
    scored_df = score_quality(
        with_clashing_columns(documents(spark, rows), "score"), model
    )
    scores = [score for (score,) in tuples(scored_df.select("score"))]
    assert (
        scores[:2] == [0, 0]
        and scores[2] == scores[3] == scores[4] > 0.9
        and scores[5] < 0.1
    )
    assert_clashing_columns_kept(scored_df)
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0.5),
        ([(1, "a", 1), (2, "b", 1)], 0.75),
        ([(1, "same", 1), (2, "same", 0)], 0.5),
    ],
)
def test_uninformative_labels_fall_back_to_class_prior(spark, rows, score):
    model = fit_quality_model(*make_text_and_label_dfs(spark, rows))
    assert model.scores([b"any text"]) == pytest.approx([score])


def test_training_sample_deduplicates_texts(spark):
    rows = make_labelled_texts(1, 20)
    duplicates = [(100 + i, *rows[1][1:]) for i in range(50)]
    texts, _ = quality._collect_training_sample(
        *make_text_and_label_dfs(spark, rows + duplicates), 100, 10**9, 1
    )
    assert sorted(texts) == sorted(text.encode() for _, text, _ in rows)


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df, labels_df = make_text_and_label_dfs(spark, make_labelled_texts(1, 100))
    assert (
        len(quality._collect_training_sample(texts_df, labels_df, 30, 10**9, 1)[0])
        == 30
    )
    assert (
        4000
        < sum(
            map(
                len,
                quality._collect_training_sample(texts_df, labels_df, 100, 5000, 1)[0],
            )
        )
        <= 5000
    )
