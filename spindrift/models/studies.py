"""Classifier experiments: cross-validation, backtests, learning curves and a linear baseline.

Each takes labelled examples with the five features and scans them repeatedly, so stage them first.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.models.classifiers import (
    LABEL_COLUMN,
    StormModel,
    build_assembler,
    boosted_trees,
    random_forest,
    prepare_training_data,
)
from spindrift.models.metrics import area_under_roc, evaluate
from spindrift.operators.frames import create_literal_df, create_empty_df
from spindrift.operators.labels import LABELS, is_yes, label_index
from spindrift.operators.sampling import (
    SEED,
    TEST,
    TRAIN,
    undersample,
    assign_folds,
    split_train_test_balanced,
)
from spindrift.session import map_concurrently

TUNING_SCHEMA = (
    "tree_count int, max_depth int, example_count bigint, "
    "mean_auc double, min_auc double, max_auc double, best boolean"
)
BACKTEST_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, test_yes bigint, "
    "auc double, accuracy double"
)
LOSS_CURVE_SCHEMA = (
    "round_no int, train_rows bigint, test_rows bigint, "
    "train_loss double, test_loss double, best boolean"
)
IMPORTANCE_SCHEMA = (
    "feature string, importance double, importance_rank int, train_rows bigint"
)
COEFFICIENT_SCHEMA = "term string, coefficient double"


def cross_validate_forests(
    examples_df: DataFrame,
    id_columns: Sequence[str],
    tree_counts: Sequence[int] = (20, 40),
    depths: Sequence[int] = (3, 5),
    num_folds: int = 3,
) -> DataFrame:
    """Grid-search tree count and depth on the same folds, and flag the best pair by mean AUC.

    Unlike MLlib's CrossValidator, this balances each training set and evaluates on the full
    held-out fold.
    """
    spark = examples_df.sparkSession
    param_grid = sorted(product(tree_counts, depths))
    split = assign_folds(examples_df, id_columns, num_folds)

    def build_training_set(held_out_fold: str) -> DataFrame:
        train_df = split.examples.filter(F.col("subset") != held_out_fold)
        # Use a different seed: reusing the fold assignment seed would sample from only one fold.
        return prepare_training_data(undersample(train_df, id_columns, SEED + 1))

    train_by_fold = dict(
        zip(split.sizes, map_concurrently(spark, build_training_set, split.sizes))
    )

    def fit_and_score(trial: tuple[str, tuple[int, int]]) -> DataFrame:
        fold, (num_trees, depth) = trial
        model = StormModel.fit(random_forest(num_trees, depth), train_by_fold[fold])
        scored_df = model.score(split.rows(fold))
        return scored_df.withColumns({"trees": F.lit(num_trees), "depth": F.lit(depth)})

    trials = product(split.sizes, param_grid)
    scored_df = reduce(DataFrame.union, map_concurrently(spark, fit_and_score, trials))
    auc_df = area_under_roc(
        scored_df, ["trees", "depth", "subset"], F.col("probability")
    )
    results = sorted(
        auc_df.groupBy("trees", "depth")
        .agg(
            F.sum(F.col("yes_count") + F.col("no_count")),
            F.avg("auc").alias("mean_auc"),
            F.min("auc"),
            F.max("auc"),
        )
        .collect()
    )
    best = max(results, key=lambda result: result.mean_auc or 0.0)
    return create_literal_df(
        spark, [(*result, result is best) for result in results], TUNING_SCHEMA
    )


def backtest_by_year(examples_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Evaluate each year with a forest trained only on prior years, if they contain both labels."""
    spark = examples_df.sparkSession
    examples_df = examples_df.withColumn("test_year", F.year("observed_at"))
    year_labels = examples_df.select("test_year", "label").distinct().collect()
    test_years = [
        year
        for year in sorted({year for year, _ in year_labels})
        if {label for train_year, label in year_labels if train_year < year}
        == set(LABELS)
    ]
    if not test_years:
        return create_empty_df(spark, BACKTEST_SCHEMA)

    def fit_and_score(year: int) -> DataFrame:
        train_split = undersample(
            examples_df.filter(F.col("test_year") < year), id_columns
        )
        model = StormModel.fit(random_forest(), prepare_training_data(train_split))
        scored_df = model.score(examples_df.filter(F.col("test_year") == year))
        return scored_df.withColumn(
            "train_rows", F.lit(train_split.size(TRAIN)).cast("bigint")
        )

    scored_df = reduce(
        DataFrame.union, map_concurrently(spark, fit_and_score, test_years)
    )
    return evaluate(scored_df, ["test_year", "train_rows"]).select(
        "test_year",
        "train_rows",
        F.col("example_count").alias("test_rows"),
        F.col("yes_count").alias("test_yes"),
        "auc",
        "accuracy",
    )


def compute_boosting_loss_curve(
    examples_df: DataFrame, id_columns: Sequence[str], num_trees: int = 50
) -> DataFrame:
    """Compute train and test log loss after each boosting round, weighting both classes equally."""
    spark = examples_df.sparkSession
    split = split_train_test_balanced(examples_df, id_columns)
    train_df = prepare_training_data(split)
    booster = StormModel.fit(boosted_trees(num_trees), train_df).classifier

    def compute_losses(df: DataFrame) -> list[float]:
        # MLlib's loss is twice the negative logarithm of the true label's probability.
        return [
            loss / 2
            for loss in booster.evaluateEachIteration(build_assembler().transform(df))
        ]

    test_df = split.rows(TEST).withColumn(LABEL_COLUMN, label_index())
    class_dfs = [
        test_df.filter(F.col("label") == label)
        for label in LABELS
        if split.sizes[TEST][label]
    ]
    if not class_dfs:
        raise ValueError(f"too few examples to hold any out: {split.sizes}")
    train_losses, *class_losses = map_concurrently(
        spark, compute_losses, [train_df, *class_dfs]
    )
    test_losses = [
        sum(round_losses) / len(round_losses) for round_losses in zip(*class_losses)
    ]
    best_index = test_losses.index(min(test_losses))
    curve = [
        (
            index + 1,
            split.size(TRAIN),
            split.size(TEST),
            train_loss,
            test_loss,
            index == best_index,
        )
        for index, (train_loss, test_loss) in enumerate(zip(train_losses, test_losses))
    ]
    return create_literal_df(spark, curve, LOSS_CURVE_SCHEMA)


def compute_feature_importances(
    examples_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Rank features by impurity-based importance in a forest trained on class-balanced examples."""
    split = undersample(examples_df, id_columns)
    forest = StormModel.fit(random_forest(), prepare_training_data(split)).classifier
    importances = dict(zip(FEATURES, forest.featureImportances.toArray().tolist()))
    ranking = sorted(FEATURES, key=lambda feature: (-importances[feature], feature))
    rows = [
        (name, importances[name], rank, split.size(TRAIN))
        for rank, name in enumerate(ranking, 1)
    ]
    return create_literal_df(examples_df.sparkSession, rows, IMPORTANCE_SCHEMA)


def fit_logistic_coefficients(
    examples_df: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on standardised features with balanced class weights.

    The objective is the mean log loss plus l2_penalty times the sum of the squared coefficients.
    Returns the coefficients, or an empty DataFrame if either label is absent.
    """
    spark = examples_df.sparkSession
    stats = examples_df.agg(
        F.count_if(is_yes()).alias("yes"),
        F.count_if(~is_yes()).alias("no"),
        *[F.array(F.avg(name), F.stddev_samp(name)).alias(name) for name in FEATURES],
    ).first()
    if not (stats.yes and stats.no):
        return create_empty_df(spark, COEFFICIENT_SCHEMA)

    standardised = []
    for name in FEATURES:
        mean, stddev = stats[name]
        z_score = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        standardised.append(z_score.alias(name))
    weight = (
        (stats.yes + stats.no) / 2 / F.when(is_yes(), stats.yes).otherwise(stats.no)
    )
    train_df = examples_df.select(
        *standardised, label_index().alias("label"), weight.alias("weight")
    )
    # MLlib's penalty is half of regParam times the sum of the squared coefficients.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    model = regression.fit(build_assembler().transform(train_df))
    terms = [
        ("intercept", model.intercept),
        *zip(FEATURES, model.coefficients.toArray().tolist()),
    ]
    return create_literal_df(spark, terms, COEFFICIENT_SCHEMA)
