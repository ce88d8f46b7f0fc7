"""Validate queries on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spindrift.llm import __main__ as command_line
from spindrift.llm import queries, queries_sql
from tests.llm.test_bpe import encode_with_reference
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_substrings import brute_force_substring_dedup
from tests.support import (
    assert_matches_sql,
    assert_rows,
    pairwise_auc,
    sample_dir,
    tuples,
)


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    return tuples(
        pq.read_table(f"{sample_dir(scale)}/{table}.parquet", columns=list(columns))
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["urls", "vectors", "documents"],
)
def test_query_matches_reference_sql(spark, query, sql):
    data_dir = sample_dir("sf0.01")
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0


def test_token_digests(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    rows = read_sample_rows("documents", "doc_id", "text")
    encoded = [
        (doc_id, text, encode_with_reference(tokenizer, text)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(text.encode()))
        for doc_id, text, ids in encoded
    ]
    assert_rows(queries.token_digests(spark, sample_dir("sf0.001")), expected)


def test_texts_without_repeated_lines(spark):
    result_df = queries.texts_without_repeated_lines(spark, sample_dir("sf0.001"))
    expected = brute_force_line_dedup(
        read_sample_rows("documents", "doc_id", "text"), 1, 1
    )
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_repeated_substrings(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes, _ in brute_force_substring_dedup(rows, 50)
    ]
    assert_rows(queries.repeated_substrings(spark, sample_dir("sf0.001")), expected)


def test_license_findings(spark):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = {
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        }
        hits = {
            pos: phrase_labels[ngram] for pos, ngram in ngrams if ngram in phrase_labels
        }
        hit_bounds = (min(hits, default=None), max(hits, default=None))
        labels = set(hits.values())
        expected.append(
            (doc_id, len(words), len(hits), *hit_bounds, ",".join(sorted(labels)))
        )
    actual = queries.license_findings(spark, sample_dir("sf0.01")).toArrow()
    assert_rows(actual.drop_columns(["labels", "score"]), expected)
    assert {"", "mit", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= set(
        actual["labels"].to_pylist()
    )


def test_quality_scores_on_held_out_labels(spark):
    actual = queries.quality_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    holdout = [
        (labels[row.doc_id], row)
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([label == row.predicted for label, row in holdout]) >= 0.95
    assert (
        pairwise_auc([label for label, _ in holdout], [row.score for _, row in holdout])
        >= 0.97
    )


def test_embedding_duplicates_does_not_link_dissimilar_vectors(spark):
    ids, vectors = zip(*read_sample_rows("embeddings", "vec_id", "embedding"))
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = queries.embedding_duplicates(spark, sample_dir("sf0.001")).select(
        "vec_id", "n_links"
    )
    assert_rows(
        result_df,
        zip(ids, ((normalized @ normalized.T >= 0.9).sum(axis=1) - 1).tolist()),
    )


def test_source_mixture_respects_token_budget(spark):
    total_tokens = sum(
        len(text.split()) for (text,) in read_sample_rows("documents", "text")
    )
    sampled = queries.source_mixture(spark, sample_dir("sf0.001")).toPandas()
    assert 0.8 * total_tokens < sampled.n_tokens.sum() <= total_tokens
    assert not sampled.duplicated(["doc_id", "epoch"]).any()


def test_cli_saves_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    data_dir = sample_dir("sf0.001")
    command_line.main(
        ["url_verdicts", "--data", data_dir, "--save", f"{tmp_path}/urls"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/urls"), queries_sql.URL_VERDICTS, data_dir
    )
