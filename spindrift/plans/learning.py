"""Training, tuning and evaluation of storm classifiers on historical readings."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.functions.numbers import all_present
from spindrift.measures import PER_MEASURE_MISSING_CODES
from spindrift.models import classifiers, studies
from spindrift.models.classifiers import (
    LatestModelScorer,
    StormModel,
    publish_model,
    prepare_training_data,
)
from spindrift.models.export import build_node_table
from spindrift.models.metrics import compute_overall_metrics
from spindrift.operators.sampling import TEST, undersample
from spindrift.plans.examples import (
    READING_KEY,
    build_balanced_split,
    load_labelled_readings,
    stage_labelled_readings,
)
from spindrift.session import map_concurrently
from spindrift.storage.scratch import create_scratch_folder


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest (40 trees, depth 3) and score the examples in every subset."""
    return _fit_and_predict(spark, data_dir, classifiers.random_forest())


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees (50 trees, depth 5) and score the examples in every subset."""
    return _fit_and_predict(spark, data_dir, classifiers.boosted_trees())


def zero_missing_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train deeper boosted trees that treat zero as missing and score every subset."""
    return _fit_and_predict(spark, data_dir, classifiers.zero_missing_boosting())


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's probability before and after a model save/load round trip.

    A decision stump is published first, so loading the stale model would show up as a mismatch.
    """
    examples = stage_labelled_readings(spark, data_dir)
    training_data = prepare_training_data(undersample(examples, READING_KEY))
    pipelines = [
        classifiers.random_forest(trees=1, depth=1),
        classifiers.random_forest(),
    ]
    stale_model, latest_model = map_concurrently(
        spark, lambda pipeline: StormModel.fit(pipeline, training_data), pipelines
    )
    model_dir = create_scratch_folder(spark, "models")
    publish_model(spark, stale_model, model_dir)
    publish_model(spark, latest_model, model_dir)

    original_scores = latest_model.score(examples).withColumnRenamed(
        "probability", "fitted_probability"
    )
    return (
        LatestModelScorer(spark, model_dir)
        .score(original_scores.drop("prediction"))
        .select(
            "reading_id",
            "label",
            "fitted_probability",
            F.col("probability").alias("loaded_probability"),
            (F.col("probability") == F.col("fitted_probability")).alias("same"),
        )
    )


def forest_node_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on historical readings and export the node table that scorers load."""
    training_data = prepare_training_data(
        undersample(stage_labelled_readings(spark, data_dir), READING_KEY)
    )
    return build_node_table(
        spark, StormModel.fit(classifiers.random_forest(), training_data)
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation of forests with 20 or 40 trees and a depth of 3 or 5."""
    return studies.cross_validate_forests(
        stage_labelled_readings(spark, data_dir), READING_KEY
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by random forest feature importance."""
    return studies.compute_feature_importances(
        stage_labelled_readings(spark, data_dir), READING_KEY
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and held-out loss for each of 50 boosting rounds to tune the round count."""
    return studies.compute_boosting_loss_curve(
        stage_labelled_readings(spark, data_dir), READING_KEY
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each year with a forest trained on earlier years."""
    return studies.backtest_by_year(
        stage_labelled_readings(spark, data_dir, "observed_at"), READING_KEY
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression baseline for the tree ensembles.

    Rows with the pressure missing-value code are excluded. Trees can isolate that value with a
    split, but it would skew a linear model.
    """
    examples = load_labelled_readings(spark, data_dir).filter(
        all_present(["pres"], PER_MEASURE_MISSING_CODES)
    )
    return studies.fit_logistic_coefficients(examples)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, pipeline: Pipeline
) -> DataFrame:
    """Fit on the balanced training set and score all examples.

    The attached report contains the learner and the test set metrics.
    """
    split = build_balanced_split(spark, data_dir)
    model = StormModel.fit(pipeline, prepare_training_data(split))
    test_metrics = compute_overall_metrics(model.score(split.rows(TEST)))
    scored = model.score(split.examples)
    predictions = scored.select(
        "reading_id", "label", "subset", "probability", "prediction"
    )
    return with_report(predictions, learner=model.learner, **test_metrics)
