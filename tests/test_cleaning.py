"""Test missing-value codes, sparse measure handling and median imputation."""

import math

from pyspark.sql import functions as F

from spindrift.measures import PER_MEASURE_MISSING_CODES
from spindrift.operators import cleaning
from spindrift.operators.cleaning import CleaningRules
from spindrift.operators.frames import create_literal_df
from tests.support import assert_rows, tuples

MEASURES = ["wdir", "wspd", "pres"]
SCHEMA = "id int, wdir double, wspd double, pres double"
# With the default missing-value codes, wdir is present in exactly 60% of rows and wspd in 40%.
ROWS = [
    (1, 10.0, 5.0, 1010.0),
    (2, 20.0, math.nan, 9999.0),
    (3, 99.0, 99.5, 1012.0),
    (4, 999.0, 99.0, 1013.0),
    (5, 0.0, math.inf, 999.0),
]


def test_default_missing_codes_nullify_valid_values_and_keep_9999(spark):
    df = create_literal_df(spark, ROWS[1:], SCHEMA)
    assert tuples(cleaning.nullify_missing_codes(df, MEASURES)) == [
        (2, 20.0, None, 9999.0),
        (3, None, 99.5, 1012.0),
        (4, None, None, 1013.0),
        (5, 0.0, None, None),
    ]


def test_per_measure_codes_nullify_only_missing_values(spark):
    df = create_literal_df(spark, ROWS[1:], SCHEMA)
    assert tuples(
        cleaning.nullify_missing_codes(df, MEASURES, PER_MEASURE_MISSING_CODES)
    ) == [
        (2, 20.0, None, None),
        (3, 99.0, 99.5, 1012.0),
        (4, None, None, 1013.0),
        (5, 0.0, None, 999.0),
    ]


def test_measure_at_completeness_threshold_is_kept(spark):
    df = create_literal_df(spark, ROWS, SCHEMA)
    cleaned = cleaning.drop_incomplete_rows(df, MEASURES)
    assert_rows(cleaned.rows, [(1, 10.0, None, 1010.0), (2, 20.0, None, 9999.0)])
    assert cleaned.report == {
        "dropped_measures": ["wspd"],
        "rows_before": 5,
        "rows_after": 2,
        "missing_before": {"wdir": 2, "wspd": 3, "pres": 1},
        "missing_after": {"wdir": 0, "wspd": 1, "pres": 0},
    }
    assert_rows(
        cleaning.profile_missing_values(df, MEASURES),
        [
            ("wdir", 2, 3, 0.6, True),
            ("wspd", 3, 2, 0.4, False),
            ("pres", 1, 4, 0.8, True),
        ],
    )


def test_required_measures_are_kept_regardless_of_sparsity(spark):
    rules = CleaningRules(min_share=0.9)
    cleaned = cleaning.drop_incomplete_rows(
        create_literal_df(spark, ROWS, SCHEMA), MEASURES, ["wspd"], rules
    )
    assert_rows(cleaned.rows, [(1, None, 5.0, None), (3, None, 99.5, None)])


def test_ineligible_rows_count_towards_completeness_but_are_dropped(spark):
    df = create_literal_df(spark, ROWS, SCHEMA)
    cleaned = cleaning.drop_incomplete_rows(
        df, MEASURES, eligible=F.when(F.col("id") == 1, True)
    )
    assert cleaned.kept == ["wdir", "pres"]
    assert cleaned.report["rows_after"] == cleaned.rows.count() == 1


def test_empty_table_keeps_all_measures(spark):
    cleaned = cleaning.drop_incomplete_rows(
        create_literal_df(spark, [], SCHEMA), MEASURES
    )
    assert cleaned.kept == MEASURES and cleaned.rows.isEmpty()


def test_nulls_are_imputed_with_group_median(spark):
    rows = [
        (1, 1.0),
        (1, 2.0),
        (1, 4.0),
        (1, 10.0),
        (1, None),
        (2, 7.0),
        (2, None),
        (3, None),
    ]
    df = create_literal_df(spark, rows, "poll int, gst double")
    assert_rows(
        cleaning.fill_with_medians(df, ["poll"]),
        [*rows[:4], (1, 3.0), (2, 7.0), (2, 7.0), (3, None)],
    )


def test_imputes_integer_columns_but_not_strings_or_group_keys(spark):
    rows = [(None, 1, "a"), (None, 2, None), (None, None, "b")]
    df = create_literal_df(spark, rows, "poll int, wdir int, station string")
    expected = [(None, 1.0, "a"), (None, 2.0, None), (None, 1.5, "b")]
    assert_rows(cleaning.fill_with_medians(df, ["poll"]), expected)
