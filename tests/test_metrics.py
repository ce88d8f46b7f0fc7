"""Test evaluation metrics and SavedForest against MLlib evaluators and pure-Python references."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.models import metrics
from spindrift.models.saved_forest import SavedForest
from spindrift.models.scoring import with_prediction
from spindrift.operators.frames import create_literal_df
from spindrift.operators.labels import label_index
from spindrift.sources.tables import SCHEMAS, double_columns_ddl
from tests.support import assert_rows, pairwise_auc, tuples

SCORED_SCHEMA = "part string, label string, probability double"


def _generate_scored_rows(group, rng, spread=1.0, digits=2):
    for _ in range(300):
        is_storm = rng.random() < 0.2
        score = rng.betavariate(3, 2) if is_storm else rng.betavariate(2, 3)
        yield group, "yes" if is_storm else "no", round(spread * score, digits)


def _auc(rows, group):
    group_rows = [row for row in rows if row[0] == group]
    return pairwise_auc(
        [row[1] == "yes" for row in group_rows], [row[2] for row in group_rows]
    )


def test_weighted_metrics_match_mllib(spark):
    rows = [*_generate_scored_rows("a", random.Random(0)), ("a", "yes", 0.5)]
    scored_df = create_literal_df(spark, rows, SCORED_SCHEMA)
    result = metrics.evaluate(scored_df, ["part"]).first()

    predictions_df = with_prediction(scored_df).select(
        "prediction", label_index().alias("label")
    )
    mllib_metric_by_column = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for column, mllib_metric in mllib_metric_by_column.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            predictions_df
        )
        assert result[column] == pytest.approx(expected)
    assert result.test_error == pytest.approx(1 - result.weighted_f1)
    assert result.auc == pytest.approx(_auc(rows, "a"))


def test_precision_is_zero_for_label_with_no_predictions(spark):
    rows = [("a", "yes", 0.1), ("a", "no", 0.1), ("a", "no", 0.1), ("a", "no", 0.1)]
    result = metrics.evaluate(
        create_literal_df(spark, rows, SCORED_SCHEMA), ["part"]
    ).first()
    assert (result.accuracy, result.weighted_precision, result.auc) == (
        0.75,
        0.75 * 0.75,
        0.5,
    )


def test_approximate_auc_is_within_tolerance_when_all_scores_share_a_bin(spark):
    rng = random.Random(1)
    rows = [
        *_generate_scored_rows("spread", rng, digits=12),
        *_generate_scored_rows("crowded", rng, spread=1e-6, digits=12),
        ("one label", "no", 0.3),
    ]
    auc_df = metrics.approximate_area_under_roc(
        create_literal_df(spark, rows, SCORED_SCHEMA), ["part"]
    )
    assert dict(tuples(auc_df.select("part", "auc"))) == {
        "spread": pytest.approx(_auc(rows, "spread"), abs=metrics.AUC_TOLERANCE),
        "crowded": pytest.approx(_auc(rows, "crowded"), abs=metrics.AUC_TOLERANCE),
        "one label": None,
    }


def test_probability_equal_to_threshold_does_not_alert(spark):
    rows = [
        ("a", "yes", 0.1 + 0.2),
        ("a", "yes", 1.0),
        ("a", "no", 0.0),
        ("a", "no", 0.07),
    ]
    sweep_df = metrics.sweep_thresholds(create_literal_df(spark, rows, SCORED_SCHEMA))
    assert_rows(
        sweep_df.filter(F.col("threshold_pct").isin(0, 7, 29, 30, 100)),
        [
            (0, 2, 1, 1.0, 0.5, 2 / 3),
            (7, 2, 0, 1.0, 0.0, 1.0),
            (29, 2, 0, 1.0, 0.0, 1.0),
            (30, 1, 0, 0.5, 0.0, 1.0),
            (100, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_saved_forest_matches_recursive_tree_traversal(spark):
    rng = random.Random(2)
    nodes = {}
    for tree_no in range(25):
        for node_no in range(1, 32):
            feature = rng.choice([*FEATURES * 2, None]) if node_no < 16 else None
            nodes[tree_no, node_no] = (
                feature,
                float(rng.randrange(-3, 4)),
                rng.random(),
            )
    rows = [tuple(float(rng.randrange(-3, 4)) for _ in FEATURES) for _ in range(100)]

    def score_tree(row, tree_no, node_no=1):
        feature, threshold, probability = nodes[tree_no, node_no]
        if feature is None:
            return probability
        return score_tree(
            row, tree_no, 2 * node_no + (row[FEATURES.index(feature)] > threshold)
        )

    node_rows = [(*key, *node) for key, node in nodes.items()]
    forest = SavedForest.from_nodes(
        create_literal_df(spark, node_rows, SCHEMAS["forest_nodes"])
    )
    totals = [sum(score_tree(row, tree_no) for tree_no in range(25)) for row in rows]
    assert_rows(
        forest.score(create_literal_df(spark, rows, double_columns_ddl(FEATURES))),
        [
            (*row, total, total / 25, float(total / 25 > 0.5))
            for row, total in zip(rows, totals)
        ],
    )


@pytest.mark.parametrize(
    "nodes, complaint",
    [
        ([], "at least one tree"),
        ([(1, 1, "gst", 5.0, 0.5), (1, 2, None, None, 0.1)], "lacks its node 3"),
        ([(1, 1, "salt", 5.0, 0.5)], "unknown feature"),
    ],
)
def test_from_nodes_rejects_invalid_forest(spark, nodes, complaint):
    with pytest.raises(ValueError, match=complaint):
        SavedForest.from_nodes(create_literal_df(spark, nodes, SCHEMAS["forest_nodes"]))


def test_saved_forest_scores_with_over_twenty_thousand_nodes(spark):
    def make_node(node_no: int) -> tuple:
        """Build a node of a full depth-8 tree that binary-searches gust values from 0 to 255."""
        depth = node_no.bit_length() - 1
        if depth == 8:
            return None, None, (node_no - 256) / 256
        return "gst", (node_no - 2**depth + 0.5) * 2 ** (8 - depth) - 0.5, 0.5

    nodes = [
        (tree_no, node_no, *make_node(node_no))
        for tree_no in range(40)
        for node_no in range(1, 512)
    ]
    forest = SavedForest.from_nodes(
        create_literal_df(spark, nodes, SCHEMAS["forest_nodes"])
    )
    scored_df = forest.score(
        create_literal_df(spark, [(0.0,), (64.0,), (192.0,)], "gst double")
    )
    assert_rows(
        scored_df.select("gst", "probability"),
        [(0.0, 0.0), (64.0, 0.25), (192.0, 0.75)],
    )
