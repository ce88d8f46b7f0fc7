"""Test the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from spindrift.plans import examples, quality, skill, storms
from tests.support import get_physical_plan, sample_dir


def _get_query_plan(spark, query):
    return get_physical_plan(query(spark, sample_dir("sf0.001")))


def _extract_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in the plan."""
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\), ", plan)
    return [set(re.findall(r"(\w+)#\d+", key)) for key in keys]


@pytest.mark.parametrize(
    "query",
    [
        quality.readings_standardize,
        quality.complete_readings,
        quality.watched_station_series,
        storms.reading_event_types,
        storms.hourly_storm_labels,
        examples.storm_label_set,
        examples.stratified_split,
        skill.saved_forest_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_queries_do_not_shuffle_readings(spark, query):
    assert all(
        "storm_hour" in keys
        for keys in _extract_shuffle_keys(_get_query_plan(spark, query))
    )


def test_first_readings_applies_partial_limit_before_shuffle(spark):
    assert "row_number(), 5, Partial" in _get_query_plan(spark, quality.first_readings)


def test_watchlist_filter_is_pushed_down_to_scan(spark):
    plan = _get_query_plan(spark, quality.watched_station_series)
    assert re.search(r"PushedFilters: .*In\(station_id", plan)


@pytest.mark.parametrize(
    "query", [examples.stratified_split, examples.balanced_training_sample]
)
def test_splits_read_staged_examples_without_rescanning_readings(spark, query):
    files = query(spark, sample_dir("sf0.001")).inputFiles()
    assert files and not any("readings.parquet" in file for file in files)
