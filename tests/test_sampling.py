"""Tests for exact-size random splits, checked against a full sort of the row hashes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindrift.operators import sampling
from spindrift.operators.labels import label_where
from spindrift.plans import examples as stored_examples
from spindrift.plans.examples_sql import STORM_LABEL_SET
from tests.support import run_sql, tuples


def _make_labeled_examples(spark, num_negative, num_positive):
    return spark.range(num_negative + num_positive).withColumn(
        "label", label_where(F.col("id") >= num_negative)
    )


def _get_subset_by_id(split):
    return dict(tuples(split.examples.select("id", "subset")))


def _count_labels_by_subset(split):
    counts = Counter(tuples(split.examples.select("subset", "label")))
    return {
        subset: {label: counts[subset, label] for label in ("no", "yes")}
        for subset in split.sizes
    }


@pytest.mark.parametrize(
    "no, yes, test, train",
    [
        (1003, 98, (201, 20), 78),
        (7, 12, (1, 2), 6),
        (2, 0, (0, 0), 0),
        (0, 0, (0, 0), 0),
    ],
)
def test_balanced_split_sizes_are_exact(spark, no, yes, test, train):
    split = sampling.split_train_test_balanced(
        _make_labeled_examples(spark, no, yes), ["id"]
    )
    assert (
        split.sizes
        == _count_labels_by_subset(split)
        == {
            "test": {"no": test[0], "yes": test[1]},
            "train": {"no": train, "yes": train},
            "unused": {"no": no - test[0] - train, "yes": yes - test[1] - train},
        }
    )


def test_multi_pass_split_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "MAX_SINGLE_DRAWS", 10)
    examples_df = _make_labeled_examples(spark, 2000, 500)
    subsets = _get_subset_by_id(sampling.split_train_test(examples_df, ["id"]))

    hashed_rows = sorted(
        tuples(
            examples_df.select(F.xxhash64(F.lit(sampling.SEED), "id"), "id", "label")
        )
    )
    for label, size in (("no", 2000), ("yes", 500)):
        ordered_subsets = [
            subsets[row_id]
            for _, row_id, row_label in hashed_rows
            if row_label == label
        ]
        assert ordered_subsets == ["test"] * (size // 5) + ["train"] * (
            size - size // 5
        )


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    examples_df = _make_labeled_examples(spark, 900, 100)
    subsets = _get_subset_by_id(sampling.split_train_test(examples_df, ["id"]))
    repartitioned_df = examples_df.repartition(5).sortWithinPartitions(F.desc("id"))
    assert (
        _get_subset_by_id(sampling.split_train_test(repartitioned_df, ["id"]))
        == subsets
    )
    assert (
        _get_subset_by_id(sampling.split_train_test(examples_df, ["id"], seed=7))
        != subsets
    )


def test_split_is_uniform_across_id_ranges(spark):
    split = sampling.split_train_test(_make_labeled_examples(spark, 20_000, 0), ["id"])
    decile_counts = Counter(
        row_id // 2000 for (row_id,) in tuples(split.rows("test").select("id"))
    )
    assert len(decile_counts) == 10 and all(
        330 < count < 470 for count in decile_counts.values()
    )


def test_folds_are_stratified_by_label(spark):
    split = sampling.assign_folds(_make_labeled_examples(spark, 100, 11), ["id"], 3)
    sizes = _count_labels_by_subset(split).values()
    assert [(fold["no"], fold["yes"]) for fold in sizes] == [(33, 3), (33, 4), (34, 4)]


def test_examples_with_same_key_share_a_subset(spark):
    duplicated_df = _make_labeled_examples(spark, 101, 52).withColumn(
        "copy_no", F.explode(F.lit([1, 2, 3]))
    )
    split = sampling.split_train_test(duplicated_df, ["id"])
    assert len(set(tuples(split.examples.select("id", "subset")))) == 153
    assert split.sizes == _count_labels_by_subset(split)
    assert split.sizes["test"] == {"no": 60, "yes": 30}


def test_split_covers_all_stored_examples_and_balanced_sample_uses_train_only(
    spark, awkward_dir
):
    labeled_rows = tuples(run_sql(STORM_LABEL_SET, awkward_dir))
    label_counts = Counter(label for _, _, label, _ in labeled_rows)
    features_by_id = {
        example_id: tuple(values) for example_id, values, _, _ in labeled_rows
    }

    split_rows = tuples(stored_examples.stratified_split(spark, awkward_dir))
    assert Counter(row[:2] for row in split_rows) == Counter(
        (row[0], row[2]) for row in labeled_rows
    )
    test_counts = Counter(label for _, label, subset in split_rows if subset == "test")
    assert test_counts == {
        label: round(0.2 * total) for label, total in label_counts.items()
    }

    sample_rows = tuples(stored_examples.balanced_training_sample(spark, awkward_dir))
    minority_count = min((label_counts - test_counts).values())
    assert Counter(row[1] for row in sample_rows) == {
        "no": minority_count,
        "yes": minority_count,
    }
    train_row_counts = Counter(row[:2] for row in split_rows if row[2] == "train")
    assert Counter(row[:2] for row in sample_rows) <= train_row_counts
    assert all(row[2:] == features_by_id[row[0]] for row in sample_rows)
