"""Test graph-based near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spindrift.llm.embedding_dedup import (
    GraphSettings,
    clusters,
    near_duplicate_vectors,
)
from spindrift.llm.embedding_dedup.audit import (
    Recall,
    measure_recall,
    compute_ground_truth_links,
)
from spindrift.llm.embedding_dedup.geometry import l2_normalise
from spindrift.llm.embedding_dedup.graph import FlatGraph, find_medoids, robust_prune
from spindrift.llm.embedding_dedup.links import _AnnIndex
from spindrift.operators.frames import create_literal_df
from spindrift.storage.scratch import Workspace
from tests.llm.support import (
    compute_components_and_degrees,
    make_embeddings_df,
    with_clashing_columns,
)
from tests.support import assert_rows, tuples


def make_nearby_vectors(
    rng: np.random.Generator, points: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Generate a neighbour for each unit vector, with cosine similarity between `low` and `high`."""
    noise = rng.normal(size=points.shape)
    orthogonal = l2_normalise(
        noise - (noise * points).sum(axis=1, keepdims=True) * points
    )
    cosine = rng.uniform(low, high, (len(points), 1))
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("overlap", "branching"), [(3, 1024), (1, 1024), (3, 12)])
def test_recall_with_near_threshold_pairs_and_dense_cluster(spark, overlap, branching):
    rng = np.random.default_rng(1)
    base_points = l2_normalise(rng.normal(size=(900, 48)))
    dense_cluster = make_nearby_vectors(
        rng, base_points[[899] * (500 if overlap > 1 else 1)], 0.97, 1.0
    )
    points = np.concatenate(
        [
            base_points,
            make_nearby_vectors(rng, base_points[:400], 0.88, 0.94),
            base_points[:20],
            dense_cluster,
        ]
    )
    rows = enumerate((points * rng.choice([1, 1, 3.7], (len(points), 1))).tolist())
    settings = GraphSettings(overlap=overlap, shard_rows=200, branching=branching)
    result = (
        near_duplicate_vectors(make_embeddings_df(spark, rows), 0.9, settings)
        .sort("vec_id")
        .toPandas()
    )

    links = np.argwhere(np.triu(points @ points.T >= 0.9, 1)).tolist()
    component, degree = np.array(
        list(compute_components_and_degrees(range(len(points)), links).values())
    ).T
    assert (result.n_links <= degree).all() and (
        component[result.component_id] == component
    ).all()
    assert result.n_links.sum() >= 0.95 * degree.sum()
    assert result.n_links[degree < 5].sum() >= 0.95 * degree[degree < 5].sum()
    assert result.audited_recall[0] == pytest.approx(
        result.n_links.sum() / degree.sum(), abs=0.02
    )
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_cluster_tree_scales_beyond_per_task_cluster_limit(spark, monkeypatch):
    monkeypatch.setattr(clusters, "SLICE_ROWS", 300)
    points = np.random.default_rng(3).normal(size=(3000, 8)).tolist()
    nodes_df = make_embeddings_df(spark, enumerate(points), "float").toDF(
        "node", "embedding"
    )
    tree = clusters.ClusterTree(width=8, branching=6, overlap=2, max_cosine=0.99)
    with Workspace(spark) as workspace:
        groups_by_node = dict(tuples(tree.groups(workspace, nodes_df, clusters=30)))
    sizes = Counter(group for groups in groups_by_node.values() for group in groups)
    assert len(groups_by_node) == 3000 and all(
        len(set(groups)) == 2 for groups in groups_by_node.values()
    )
    assert 25 <= len(sizes) <= 36 and max(sizes.values()) < 400


def test_large_group_does_not_mask_missed_pairs_in_audit(spark):
    ground_truth_df = create_literal_df(
        spark, [(1, 996), (2, 2), (3, 2)], "node long, true_links long"
    )
    detected_df = create_literal_df(
        spark, [(1, 900), (1, 96), (2, 1), (9, 5)], "node long, n_links long"
    )
    assert measure_recall(ground_truth_df, detected_df) == Recall(
        overall=0.997, isolated=0.25
    )
    assert measure_recall(ground_truth_df.limit(0), detected_df) == Recall(1.0, 1.0)


def test_audit_covers_rare_pairs_absent_from_first_block(spark):
    rng = np.random.default_rng(4)
    base_points = l2_normalise(rng.normal(size=(2000, 64)))
    points = np.concatenate(
        [base_points, make_nearby_vectors(rng, base_points[:20], 0.901, 0.91)]
    )
    settings = GraphSettings(overlap=1, shard_rows=200, audit_rows=8)
    input_df = make_embeddings_df(spark, enumerate(points.tolist()))
    result = near_duplicate_vectors(input_df, 0.9, settings).toPandas()
    assert result.audited_recall[0] == result.n_links.sum() / 40 >= 0.95


def test_audit_stops_after_sampling_enough_links(spark):
    rng = np.random.default_rng(5)
    base_points = l2_normalise(rng.normal(size=(300, 32)))
    points = np.concatenate(
        [base_points, make_nearby_vectors(rng, base_points, 0.91, 0.95)]
    )
    input_df = make_embeddings_df(spark, enumerate(points.tolist()))
    nodes_df = input_df.selectExpr("vec_id AS node", "embedding", "1L AS copies")
    with Workspace(spark) as workspace:
        link_counts = dict(
            tuples(compute_ground_truth_links(workspace, nodes_df, 32, 60, 0.9))
        )
    assert 60 <= len(link_counts) < 300 and set(link_counts.values()) == {1}


def test_overlap_grows_with_cluster_count():
    counts = 1, 10_000, 400_000, 4_000_000
    assert [GraphSettings().scaled_to(count).overlap for count in counts] == [
        3,
        3,
        7,
        11,
    ]


@pytest.mark.parametrize("parts", [[0, 0], [0, 1]])
def test_link_missed_by_first_cluster_search_is_counted_once(monkeypatch, parts):
    def count_links(
        parts: list[int], high_part: int, earlier: list[int], later: list[int]
    ) -> Counter:
        id_list_type = pa.list_(pa.int64())
        tile = {"node": [1, 2], "copies": [1, 1], "embedding": [[1.0, 0.0], [1.0, 0.1]]}
        tile |= {"part": parts, "low_part": [0, 0], "high_part": [high_part] * 2}
        list_columns = {
            "neighbours": [],
            "earlier_groups": earlier,
            "later_groups": later,
        }
        tile |= {
            name: pa.array([values] * 2, id_list_type)
            for name, values in list_columns.items()
        }
        summary = _AnnIndex(2, 0.9, GraphSettings())._search(pa.table(tile))
        return Counter(dict(tuples(summary.select(["node", "n_links"]))))

    second_cluster_counts = count_links([0, 0], 0, earlier=[1], later=[])
    monkeypatch.setattr(FlatGraph, "range_search", lambda *_: (np.empty(0, int),) * 2)
    assert count_links(
        parts, max(parts), earlier=[], later=[2]
    ) + second_cluster_counts == {1: 1, 2: 1}
    assert not count_links([0, 0], 1, earlier=[], later=[2])


def test_floats_are_compared_in_double_precision(spark):
    y = float(np.float32(0.4843221))
    cosine = 1 / math.hypot(1, y)
    input_df = make_embeddings_df(spark, [(1, [1.0, 0.0]), (2, [1.0, y])], "float")
    for margin, n_links in (-1e-12, 1), (1e-12, 0):
        assert_rows(
            near_duplicate_vectors(input_df, cosine + margin).select("n_links"),
            [(n_links,)] * 2,
        )


def test_range_search_from_medoids_finds_neighbours_of_unseen_queries():
    rng = np.random.default_rng(2)
    points = l2_normalise(rng.normal(size=(1500, 32)))
    neighbours = robust_prune(points, degree=16, alpha=1.1)
    graph = FlatGraph(
        points,
        np.nonzero(neighbours >= 0)[0],
        neighbours[neighbours >= 0],
        find_medoids(points, 0.9),
    )
    query_ids, match_ids = graph.range_search(
        make_nearby_vectors(rng, points[:300], 0.9, 0.92), 0.9, steps=12
    )
    assert (query_ids == match_ids).all() and len(match_ids) >= 290


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.25])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(points, degree=3, alpha=1.1)[0].tolist() == [1, 4, -1]


def test_pruning_keeps_cross_cluster_edges_when_cluster_exceeds_candidate_limit():
    angles = np.concatenate([np.linspace(0, 0.01, 200), np.linspace(2, 2.01, 200)])
    neighbours = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=8, alpha=1.0
    )
    assert (neighbours[:200] >= 200).any() and (
        neighbours != np.arange(400)[:, None]
    ).all()
    assert all(len(set(row[row >= 0])) == (row >= 0).sum() for row in neighbours)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    duplicates = [(1, [1.0, 0.0])] * 2 + [
        (2, [1.0, -0.0]),
        (3, [1e300, 1e299]),
        (4, [1e-300]),
    ]
    singletons = [None, [], [0.0, 0.0], [0.0, 0.0]]
    singletons += [[1.0, None], [1.0, math.nan], [math.inf, 0.0], [-1.0]]
    input_df = make_embeddings_df(
        spark, [*duplicates, (None, [1.0, 0.0]), *enumerate(singletons, 5)]
    )
    result_df = near_duplicate_vectors(
        with_clashing_columns(input_df, "n_links", "kept")
    )
    expected = [(n, 3, 1, n == 1, 1.0) for n in range(1, 5)]
    assert_rows(result_df, expected + [(n, 0, n, True, 1.0) for n in range(5, 13)])


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
