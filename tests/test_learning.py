"""Evaluate full-size models on held-out sample data against a gust-speed baseline."""

import numpy as np
import pytest
from spindrift.jobs import storm_ahead
from spindrift.models.saved_forest import SavedForest
from spindrift.operators.sampling import split_train_test_balanced
from spindrift.plans import learning
from spindrift.plans.examples import load_labelled_readings
from spindrift.plans.examples_sql import LABELLED_READINGS, STORM_LABEL_SET
from spindrift.sources.tables import read_table
from spindrift.streaming import forecast
from spindrift.streaming.results_sql import PUBLISHED_MESSAGES
from tests.support import pairwise_auc, run_sql, sample_dir

pytestmark = pytest.mark.slow

# Maximum amount by which a model's AUC may fall below the gust-speed baseline.
AUC_TOLERANCE = 0.05

PREDICTION_QUERIES = [
    learning.zero_missing_boosting_predictions,
    learning.boosted_trees_predictions,
    learning.random_forest_predictions,
]
MODEL_ANALYSIS_QUERIES = [
    learning.boosting_round_curve,
    learning.forest_tuning,
    learning.model_save_reload,
    learning.forest_feature_importance,
    learning.yearly_backtest,
    learning.logistic_baseline,
    forecast.live_forecast_job,
    forecast.plain_forest_scoring_job,
    storm_ahead.storm_ahead_forecast_job,
]


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def readings(data_dir):
    return run_sql(LABELLED_READINGS, data_dir).to_pandas()


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def _auc(pdf, score_col):
    return pairwise_auc(pdf.label == "yes", pdf[score_col])


def _expected_holdout_counts(pdf):
    return (pdf.label.value_counts() * 0.2).round()


def test_exported_forest_meets_baseline_auc_within_tolerance(spark, data_dir):
    forest = SavedForest.from_nodes(learning.forest_node_export(spark, data_dir))
    holdout_df = load_labelled_readings(spark, sample_dir("sf0.001"))
    scored_pdf = forest.score(holdout_df).toArrow().to_pandas()
    assert _auc(scored_pdf, "probability") >= _auc(scored_pdf, "gst") - AUC_TOLERANCE
