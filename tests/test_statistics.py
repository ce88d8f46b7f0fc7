"""Tests for summary statistics, sigma clipping and spans, checked against NumPy and pure Python."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from spindrift.operators import spans
from spindrift.operators.clipping import compute_clipped_baseline
from spindrift.operators.frames import create_literal_df
from spindrift.operators.statistics import describe
from tests.support import assert_rows

OBSERVATION_SCHEMA = "station_id string, observed_at timestamp_ntz, value double"
SPAN_COLUMNS = ("station_id", "started_at", "ended_at", "time_count", "peak", "peak_at")


def test_describe_matches_numpy(spark):
    rng = random.Random(0)
    columns = {
        "spread": [rng.gauss(1e6, 3) for _ in range(500)],
        "hot": [rng.choice([5.0, 5.0, rng.random(), None]) for _ in range(500)],
        "few": [1.0, 2.0, 4.0, 10.0] + [None] * 496,
        "single": [0.1] + [None] * 499,
        "none": [None] * 500,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_literal_df(spark, list(zip(*columns.values())), schema)

    def compute_expected_summary(name):
        values = np.array([value for value in columns[name] if value is not None])
        if not len(values):
            return (name, 0, *[None] * 7)
        stddev = float(values.std(ddof=1)) if len(values) > 1 else None
        quantiles = np.percentile(values, [0, 25, 50, 75, 100]).tolist()
        return (name, len(values), float(values.mean()), stddev, *quantiles)

    assert_rows(describe(df, list(columns)), map(compute_expected_summary, columns))


def _expected_clipped_stats(station_id, values):
    retained, iterations = np.array(values), 0
    while len(retained) > 1:
        inliers = retained[
            np.abs(retained - retained.mean()) <= 2 * retained.std(ddof=1) + 1e-9
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = float(retained.std(ddof=1)) if len(retained) > 1 else None
    return (
        station_id,
        len(values),
        len(retained),
        iterations,
        float(retained.mean()),
        stddev,
    )


@pytest.mark.parametrize(
    "max_in_task", [1000, 3, 0], ids=["in tasks", "mixed", "in passes"]
)
def test_sigma_clipping_matches_reference_for_each_execution_strategy(
    spark, max_in_task
):
    values_by_station = {
        "gusty": [4.0, 4.5, 5.0, 5.5, 6.0] * 8 + [0.5, 9.0, 15.0, 40.0],
        "stuck": [0.1] * 50 + [7.0],
        "pair": [1.0, 80.0],
        "single": [3.0],
    }
    rows = [
        (station_id, value)
        for station_id, values in values_by_station.items()
        for value in values
    ]
    df = create_literal_df(spark, rows, "station_id string, wspd double")
    expected = [
        _expected_clipped_stats(*station) for station in values_by_station.items()
    ]
    assert expected[0][3] >= 3
    assert_rows(compute_clipped_baseline(df, "wspd", max_in_task), expected)


def _generate_observations(rng, station_id):
    observed_at = datetime(2019, 12, 20)
    for _ in range(400):
        observed_at += timedelta(minutes=rng.choice([10, 60, 180, 360, 361, 1500]))
        yield station_id, observed_at, rng.choice([3.9, 4.0, 4.0, 5.0, 6.0])


def _expected_spans(observations, threshold, max_gap):
    runs, previous = [], None
    for station_id, observed_at, value in observations:
        if value >= threshold:
            if not (
                previous
                and previous[0] == station_id
                and observed_at - previous[1] <= max_gap
            ):
                runs.append([])
            runs[-1].append((station_id, observed_at, value))
        previous = (station_id, observed_at) if value >= threshold else None
    for run in runs:
        station_id, peak_at, peak = max(run, key=lambda observation: observation[2])
        yield station_id, run[0][1], run[-1][1], len(run), peak, peak_at


def test_runs_above_threshold_match_sequential_scan(spark):
    rng = random.Random(1)
    max_gap = timedelta(hours=6)
    observations = [
        *_generate_observations(rng, "a"),
        *_generate_observations(rng, "b"),
    ]
    runs_df = spans.find_runs_above_threshold(
        create_literal_df(spark, observations, OBSERVATION_SCHEMA),
        "value",
        4.0,
        max_gap,
    )
    assert_rows(
        runs_df.select(*SPAN_COLUMNS), _expected_spans(observations, 4.0, max_gap)
    )


def test_spans_can_be_merged_incrementally(spark):
    observations = list(_generate_observations(random.Random(2), "a"))
    max_gap = timedelta(hours=6)
    first_batch_df, second_batch_df = (
        spans.points_to_spans(
            create_literal_df(spark, batch, OBSERVATION_SCHEMA), "value"
        )
        for batch in (observations[::2], observations[1::2])
    )
    partial_df = spans.merge_spans(first_batch_df, max_gap)
    merged_df = spans.merge_spans(
        partial_df.union(second_batch_df.select(*partial_df.columns)), max_gap
    )
    assert_rows(
        merged_df.select(*SPAN_COLUMNS), _expected_spans(observations, 0.0, max_gap)
    )


def test_find_runs_rejects_max_gap_of_one_day(spark):
    with pytest.raises(ValueError, match="shorter than a day"):
        spans.find_runs_above_threshold(
            create_literal_df(spark, [], OBSERVATION_SCHEMA),
            "value",
            4.0,
            timedelta(days=1),
        )
