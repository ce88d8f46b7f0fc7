"""Test lookup, range and as-of joins against nested-loop references, and storm labelling."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spindrift.operators import joins, labels
from spindrift.operators.frames import create_literal_df
from tests.support import assert_rows, get_physical_plan

START = datetime(2017, 12, 30)


def _random_timestamps(rng, count, days):
    return [START + timedelta(hours=rng.randrange(days * 24)) for _ in range(count)]


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (10, False)])
def test_join_lookup_broadcasts_when_small_and_otherwise_salts_hot_keys(
    spark, monkeypatch, plain_shuffles, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 10)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 100)
    keys = ["hot"] * 900 + ["cold"] * 50 + ["unknown", None]
    values = {"hot": 1, "cold": 2, "unused": 3}
    df = create_literal_df(
        spark, list(zip(keys, range(len(keys)))), "key string, place int"
    )
    lookup_df = create_literal_df(spark, list(values.items()), "key string, value int")

    joined_df = joins.join_lookup(df, lookup_df, ["key"], "place", "left")
    assert ("hashpartitioning" not in get_physical_plan(joined_df)) == broadcast
    assert_rows(
        joined_df, [(key, index, values.get(key)) for index, key in enumerate(keys)]
    )
    if not broadcast:
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
        )
        assert max(size for _, size in partition_sizes) < len(keys) / 3


def test_salted_key_list_is_bounded_and_includes_all_hot_keys(spark, monkeypatch):
    for name, value in {
        "MAX_BROADCAST_BYTES": 0,
        "ROWS_PER_PART": 1,
        "MAX_SALTED_KEYS": 4,
    }.items():
        monkeypatch.setattr(joins, name, value)
    checkpointed_dfs = []
    monkeypatch.setattr(
        joins, "checkpointed", lambda df: checkpointed_dfs.append(df) or df
    )
    keys = "a" * 51 + "b" * 26 + "cdefg" * 4 + "hhh"
    df = create_literal_df(spark, list(zip(keys, range(100))), "key string, place int")
    lookup_df = create_literal_df(spark, [(key,) for key in "abcdefgh"], "key string")
    assert joins.join_lookup(df, lookup_df, ["key"], "place").count() == 100
    assert_rows(checkpointed_dfs[-1], [("a", 3), ("b", 2)])


@pytest.mark.parametrize("limit, surely_not", [(10_000, ["b", None]), (1, [])])
def test_split_by_keys_preserves_all_rows_and_matches(
    spark, monkeypatch, limit, surely_not
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rows = [("a",), ("a",), ("b",), (None,)]
    keys_df = create_literal_df(spark, [("a",), ("a",), ("c",)], "key string")
    candidates_df, unmatched_df = joins.split_by_keys(
        create_literal_df(spark, rows, "key string"), keys_df
    )
    assert_rows(candidates_df, [row for row in rows if row[0] not in surely_not])
    assert_rows(unmatched_df, [row for row in rows if row[0] in surely_not])


def test_join_time_range_matches_timestamps_within_each_interval(spark):
    rng = random.Random(0)
    timestamps = _random_timestamps(rng, 60, 10)
    end_times = [
        start + timedelta(hours=rng.choice([0, 5, 70])) for start in timestamps[:12]
    ]
    intervals = [
        *zip(timestamps, end_times),
        (START - timedelta(days=9), START - timedelta(days=8)),
    ]
    joined_df = joins.join_time_range(
        create_literal_df(
            spark, intervals, "opens timestamp_ntz, closes timestamp_ntz"
        ),
        create_literal_df(spark, [(ts,) for ts in timestamps], "at timestamp_ntz"),
        "opens",
        "closes",
        "at",
    )
    expected = [
        (start, end, ts)
        for start, end in intervals
        for ts in timestamps
        if start <= ts <= end
    ]
    assert_rows(joined_df.dropna(), expected)
    assert_rows(joined_df.select("opens", "closes").distinct(), set(intervals))


@pytest.mark.parametrize("mark_count", [0, 1, 30])
def test_join_nearest_finds_events_at_any_distance(spark, mark_count):
    rng = random.Random(mark_count)
    event_times = [ts for ts in _random_timestamps(rng, 100, 1200) if ts.year != 2019][
        :mark_count
    ]
    timestamps = [
        *_random_timestamps(rng, 100, 1300),
        *event_times,
        datetime(1999, 1, 1),
        datetime(2050, 1, 1),
    ]
    joined_df = joins.join_nearest(
        create_literal_df(spark, [(ts,) for ts in timestamps], "at timestamp_ntz"),
        "at",
        create_literal_df(
            spark,
            [(ts,) for ts in [*event_times, *event_times, None]],
            "mark timestamp_ntz",
        ),
        "before",
        "after",
    )

    def find_nearest_events(ts):
        earlier = [t for t in event_times if t <= ts]
        later = [t for t in event_times if t > ts]
        return ts, max(earlier, default=None), min(later, default=None)

    assert_rows(joined_df, map(find_nearest_events, timestamps))


@pytest.fixture
def observations_and_storms(spark):
    no_storm_ts, single_storm_ts, multi_storm_ts, unobserved_ts = (
        START + timedelta(hours=n) for n in range(4)
    )
    observations = [
        (1, no_storm_ts),
        (2, single_storm_ts),
        (3, multi_storm_ts),
        (4, single_storm_ts + timedelta(minutes=10)),
    ]
    storms = [
        (10, "Gale", single_storm_ts),
        (11, "Gale", multi_storm_ts),
        (11, "Gale", multi_storm_ts),
        (12, None, multi_storm_ts),
        (13, "Hail", unobserved_ts),
        (14, "Hail", None),
    ]
    return (
        create_literal_df(spark, observations, "id int, observed_at timestamp_ntz"),
        create_literal_df(
            spark, storms, "event_id int, event_type string, storm_hour timestamp_ntz"
        ),
    )


def test_each_storm_with_event_type_yields_two_positive_examples(
    observations_and_storms,
):
    examples_df = labels.label_per_match(*observations_and_storms)
    assert_rows(
        examples_df.groupBy("id", "label").agg(
            F.count_distinct("copy_no"), F.count("*")
        ),
        [
            (1, "no", 1, 1),
            (2, "yes", 2, 2),
            (3, "yes", 4, 4),
            (3, "no", 1, 1),
            (4, "no", 1, 1),
        ],
    )


def test_label_per_observation_does_not_duplicate_rows(observations_and_storms):
    labelled_df = labels.label_per_observation(*observations_and_storms).select(
        "id", "event_count", "label"
    )
    assert_rows(labelled_df, [(1, 0, "no"), (2, 1, "yes"), (3, 1, "yes"), (4, 0, "no")])


def test_join_keeps_storms_without_observations(observations_and_storms):
    observations_df, storms_df = observations_and_storms
    assert_rows(
        labels.join_storms_to_observations(storms_df, observations_df).select(
            "event_id", "id"
        ),
        [(10, 2), (11, 3), (11, 3), (12, 3), (13, None), (14, None)],
    )
