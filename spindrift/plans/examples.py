"""Labelled examples built from historical readings, and their train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.operators.frames import aggregate_per_measure
from spindrift.operators.labels import (
    LABELS,
    NO,
    YES,
    label_index,
    label_per_observation,
    label_per_match,
    with_example_counts,
)
from spindrift.operators.sampling import (
    TRAIN,
    Split,
    split_train_test,
    split_train_test_balanced,
)
from spindrift.sources.readings import clean_readings, to_observations
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table
from spindrift.storage.scratch import stage_as_parquet

# Key columns for readings and examples. One reading can produce several examples.
READING_KEY = ("reading_id",)
EXAMPLE_KEY = ("reading_id", "copy_no")


def load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per reading that has all five features.

    The label is "yes" if the reading's timestamp equals the storm_hour of a typed storm.
    """
    readings = to_observations(
        read_table(spark, data_dir, "readings"), required=FEATURES
    )
    return label_per_observation(readings, read_storms(spark, data_dir))


def stage_labelled_readings(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Stage the labelled readings as Parquet, since splitting and fitting take several passes."""
    return stage_as_parquet(
        load_labelled_readings(spark, data_dir).select(
            *READING_KEY, "label", *FEATURES, *extra_cols
        )
    )


def build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the cleaned readings, repeating each once per matching storm; see label_per_match."""
    return label_per_match(
        _load_clean_readings(spark, data_dir), read_storms(spark, data_dir)
    )


def build_balanced_split(spark: SparkSession, data_dir: str) -> Split:
    """Stage the examples and split them into test, class-balanced train and unused subsets."""
    examples = build_training_examples(spark, data_dir).select(
        *EXAMPLE_KEY, "label", *FEATURES
    )
    return split_train_test_balanced(stage_as_parquet(examples), EXAMPLE_KEY)


def storm_label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-ready examples with a feature array, label and label index."""
    features = F.array(*FEATURES).alias("features")
    return build_training_examples(spark, data_dir).select(
        "reading_id", features, "label", label_index().alias("label_index")
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples and readings per label and flag the minority class ("yes" on a tie)."""
    count_exprs = {label: f"coalesce(sum({label}_examples), 0)" for label in LABELS}
    minority_label = f"if({count_exprs[YES]} <= {count_exprs[NO]}, '{YES}', '{NO}')"

    def build_aggregations(label: str) -> dict[str, str]:
        return {
            "example_count": count_exprs[label],
            "reading_count": f"count_if({label}_examples > 0)",
            "example_share": f"try_divide({count_exprs[label]}, {count_exprs[YES]} + {count_exprs[NO]})",
            "minority": f"{minority_label} = '{label}'",
        }

    readings = with_example_counts(
        _load_clean_readings(spark, data_dir), read_storms(spark, data_dir)
    )
    return aggregate_per_measure(readings, [], LABELS, build_aggregations, name="label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to train or test, holding out exactly 20% of each label for test."""
    split = split_train_test(
        stage_as_parquet(
            build_training_examples(spark, data_dir).select(*EXAMPLE_KEY, "label")
        ),
        EXAMPLE_KEY,
    )
    return split.examples.select("reading_id", "label", "subset")


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with the majority class undersampled to match the minority class."""
    return (
        build_balanced_split(spark, data_dir)
        .rows(TRAIN)
        .select("reading_id", "label", *FEATURES)
    )


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(
        read_table(spark, data_dir, "readings"), required=FEATURES
    ).rows
