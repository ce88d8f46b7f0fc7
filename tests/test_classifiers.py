"""Test model training, persistence and versioning on small datasets with known label rules."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.models import classifiers, studies
from spindrift.models.classifiers import (
    LatestModelScorer,
    StormModel,
    publish_model,
    prepare_training_data,
)
from spindrift.models.export import build_node_table
from spindrift.models.saved_forest import SavedForest
from spindrift.operators.labels import label_index, label_where
from spindrift.operators.sampling import undersample, split_train_test_balanced
from spindrift.storage.folders import Folder
from tests.support import assert_rows, get_physical_plan, tuples

HIGH_GUST_PAYLOAD = b'{"WDIR":1,"WSPD":1,"GST":9,"PRES":1,"ATMP":1}'


def _make_examples(spark, label_condition):
    """Generate examples with integer-valued features in [-9, 9], labelled by a SQL condition."""
    features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(19)) - 9.0
        for name in FEATURES
    }
    return (
        spark.range(3000)
        .withColumns(features)
        .withColumn("label", label_where(F.expr(label_condition)))
    )


def _fit_forest(examples_df):
    training_data = prepare_training_data(undersample(examples_df, ["id"]))
    return StormModel.fit(classifiers.random_forest(trees=9), training_data)


def test_training_is_independent_of_partitioning(spark):
    examples_df = _make_examples(spark, "gst + wspd > 6")
    expected = tuples(_fit_forest(examples_df).score(examples_df))
    assert_rows(_fit_forest(examples_df.repartition(3)).score(examples_df), expected)


def test_exported_forest_matches_trained_model_scores(spark):
    examples_df = _make_examples(spark, "gst + wspd - pres > 6")
    trained = _fit_forest(examples_df)
    exported = SavedForest.from_nodes(build_node_table(spark, trained))
    assert_rows(
        exported.score(examples_df).drop("raw_score"),
        tuples(trained.score(examples_df)),
    )


def test_loading_standalone_forest_with_custom_columns_preserves_probabilities(
    spark, tmp_path
):
    examples_df = _make_examples(spark, "gst - atmp > 4")
    assembled_df = (
        classifiers.build_assembler()
        .transform(examples_df)
        .withColumnRenamed("features", "x")
    )
    estimator = RandomForestClassifier(
        featuresCol="x", labelCol="y", probabilityCol="p", numTrees=3
    )
    forest = estimator.fit(assembled_df.withColumn("y", label_index()))
    forest.save(f"{tmp_path}/forest")
    expected = tuples(
        forest.transform(assembled_df).select("id", vector_to_array("p")[1])
    )
    loaded = StormModel.load_bare_forest(f"{tmp_path}/forest")
    assert_rows(loaded.score(examples_df).select("id", "probability"), expected)


def test_zero_missing_boosting_treats_zeros_as_missing(spark):
    split = split_train_test_balanced(
        _make_examples(spark, "atmp = 0 OR atmp > 6"), ["id"]
    )
    decision_stump = classifiers.zero_missing_boosting(trees=1, depth=1)
    scored_df = StormModel.fit(decision_stump, prepare_training_data(split)).score(
        split.rows("test")
    )
    assert scored_df.filter(F.col("prediction") != label_index()).isEmpty()


@pytest.mark.parametrize("depth, in_batches", [(0, True), (6, True), (9, False)])
def test_boosted_tree_scoring_matches_mllib_and_is_vectorized_when_shallow(
    spark, depth, in_batches
):
    examples_df = _make_examples(spark, "gst + pmod(xxhash64(id), 40) > 20")
    booster = classifiers.boosted_trees(trees=3, depth=depth)
    model = StormModel.fit(
        booster, prepare_training_data(undersample(examples_df, ["id"]))
    )
    # Split thresholds lie halfway between integers, so the scaled values fall on and beyond them.
    scaled_df = examples_df.withColumns({name: F.col(name) * 1.5 for name in FEATURES})
    expected_df = model.pipeline.transform(scaled_df).select(
        "id", vector_to_array("probability")[1]
    )
    scored_df = model.score(scaled_df)
    assert_rows(scored_df.select("id", "probability"), tuples(expected_df))
    assert get_physical_plan(scored_df).count(") ArrowEvalPython") == in_batches


def test_training_requires_both_labels(spark):
    negatives_df = _make_examples(spark, "false")
    with pytest.raises(ValueError, match="both labels"):
        prepare_training_data(undersample(negatives_df, ["id"]))
    assert studies.fit_logistic_coefficients(negatives_df).isEmpty()


def test_load_rejects_mismatched_feature_order(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json(
        classifiers.MODEL_CARD_FILE,
        {"features": FEATURES[::-1], "labels": ["no", "yes"]},
    )
    with pytest.raises(ValueError, match="other features"):
        StormModel.load(folder)


def test_models_are_versioned_independently(spark, tmp_path):
    examples_df = _make_examples(spark, "gst > 0")
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no random_forest"):
        LatestModelScorer(spark, model_dir).current()
    model = _fit_forest(examples_df)
    for name in (classifiers.RANDOM_FOREST, "boosted_trees"):
        publish_model(spark, model, model_dir, name)
    assert (
        LatestModelScorer(spark, model_dir).score(examples_df).first().model_version
        == 0
    )
