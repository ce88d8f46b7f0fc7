"""Test top-k search against brute-force scoring and sorting."""

import math

import numpy as np
import pytest

from spindrift.llm.search import top_k_by_inner_product
from spindrift.llm.search.ball_tree import NO_ID, BallTree, TopKAccumulator
from spindrift.llm.search.top_k import plan_search_rounds
from spindrift.session import session_setting
from tests.llm.support import make_embeddings_df, with_clashing_columns
from tests.support import assert_rows


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (vec_id, sum(a * b for a, b in zip(query, vec)))
            for vec_id, vec in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]
        rows += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return rows


def test_breaks_ties_across_shards_and_search_rounds(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (900, 4))
    points[::3] = [3, 3, 0, 1]
    vectors = list(zip(rng.permutation(900).tolist(), points.tolist()))
    input_dfs = make_embeddings_df(spark, vectors[:40], "int"), make_embeddings_df(
        spark, vectors, "int"
    )
    result_df = top_k_by_inner_product(*input_dfs, k=7, shard_rows=60, block_rows=16)
    assert_rows(result_df, brute_force_top_k(vectors[:40], vectors, 7))


def test_handles_multi_batch_tiles_and_empty_shards(spark):
    points = np.random.default_rng(3).integers(-8, 9, (30, 3)) / 4
    vectors = list(enumerate(points.tolist()))
    df = make_embeddings_df(spark, vectors, "float")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        result_df = top_k_by_inner_product(df, df, k=3, shard_rows=15, block_rows=15)
        sparse_result_df = top_k_by_inner_product(
            df, df.filter("vec_id < 8"), k=3, shard_rows=1
        )
    assert_rows(result_df, brute_force_top_k(vectors, vectors, 3))
    assert_rows(sparse_result_df, brute_force_top_k(vectors, vectors[:8], 3))


@pytest.mark.parametrize("extreme", [-128, 128, -32_769, 2**31])
def test_components_at_integer_type_boundaries_do_not_overflow(spark, extreme):
    queries = [(1, [extreme, 127])]
    vectors = [(2, [127, 127]), (3, [-128, 1])]
    input_dfs = make_embeddings_df(spark, queries, "long"), make_embeddings_df(
        spark, vectors, "long"
    )
    assert_rows(
        top_k_by_inner_product(*input_dfs), brute_force_top_k(queries, vectors, 20)
    )


def test_search_rounds_grow_to_max_size_and_cover_all_shards():
    assert list(plan_search_rounds(60, longest=20)) == [
        (0, 0),
        (1, 7),
        (8, 27),
        (28, 47),
        (48, 59),
    ]
    assert list(plan_search_rounds(0, longest=20)) == []


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [-1]),
        (5, []),
    ]
    edge_cases = [
        (1, [2**30 + 1, 1]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (8, [2**40, 0]),
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, valid_rows + edge_cases, "long"),
        "score",
        "rank",
        "block",
    )
    assert_rows(
        top_k_by_inner_product(df, df), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_handles_non_finite_doubles_and_empty_inputs(spark):
    valid_rows = [(1, [0.5, 0.25]), (2, [-1.5, 0.0]), (3, [0.0, 0.0])]
    df = make_embeddings_df(
        spark, [*valid_rows, (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])]
    )
    assert_rows(
        top_k_by_inner_product(df, df), brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert top_k_by_inner_product(df, df.limit(0)).isEmpty()
    assert top_k_by_inner_product(df.limit(0), df).isEmpty()


def test_bounds_and_shared_score_threshold_prune_most_pairs():
    points = np.random.default_rng(2).normal(size=(4000, 3))
    queries = points[:50]
    exact_scores = np.sort(points[:50] @ points.T)[:, :-6:-1]
    scored_fractions = []
    for thresholds in (np.full(50, -np.inf), exact_scores[:, -1] - 1e-9):
        tree = BallTree(points, np.arange(4000), 16)
        accumulator = TopKAccumulator(thresholds, np.full(50, NO_ID), 5)
        tree.search(queries, accumulator, None)
        np.testing.assert_allclose(accumulator.scores, exact_scores)
        scored_fractions.append(tree.scored_pairs / (50 * 4000))
    assert scored_fractions[1] < scored_fractions[0] < 0.3
