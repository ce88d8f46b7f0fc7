"""Test queries on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from spindrift.findings import get_report
from spindrift.jobs import loading, replay, storm_ahead
from spindrift.plans import climate, examples, feed, quality, skill
from spindrift.plans import storms as storm_plans
from spindrift.sources.storms import read_storms
from spindrift.sources.tables import read_table
from spindrift.streaming import publisher
from tests.support import (
    assert_rows,
    append_rows,
    make_file_lines,
    make_reading,
    make_report_line,
    make_snapshot,
)

DAY = datetime(2020, 1, 2)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
NON_GUST_FEATURES = {"wdir": 10.0, "wspd": 5.0, "pres": 1000.0, "atmp": 8.0}

# A single tree that predicts 0.1 for gusts up to 10, 0.6 up to 20, and 0.9 above 20.
TREE = [(1, "gst", 10.0, 0.5), (2, None, None, 0.1), (3, "gst", 20.0, 0.7)]
TREE += [(6, None, None, 0.6), (7, None, None, 0.9)]


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes tables plus the one-tree forest and returns the directory."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        columns = ("tree_no", "node_no", "feature", "threshold", "yes_share")
        append_rows(
            tmp_path, "forest_nodes", [dict(zip(columns, (1, *node))) for node in TREE]
        )
        for table, rows in rows_by_table.items():
            append_rows(tmp_path, table, rows)
        return str(tmp_path)

    return write_tables


def make_gust_readings(*hours_and_gusts: tuple[float, float | None]) -> list[dict]:
    return [
        make_reading(reading_id, "a", DAY + hours * HOUR, gst=gust, **NON_GUST_FEATURES)
        for reading_id, (hours, gust) in enumerate(hours_and_gusts)
    ]


def make_storms(*hours_and_types: tuple[int, str | None]) -> list[dict]:
    return [
        {
            "event_id": n,
            "begin_date": "01/02/2020",
            "begin_time": 100 * hour,
            "event_type": event_type,
        }
        for n, (hour, event_type) in enumerate(hours_and_types)
    ]


def test_file_quality_includes_files_without_data_lines(spark, tables):
    header = "#YY MM DD hh mm\nunits"
    lines = make_file_lines(
        "a.txt", f"{header}\n2020 01 02 00 00\njunk"
    ) + make_file_lines("b.txt", header)
    result_df = quality.station_file_quality(spark, tables(history_lines=lines))
    assert_rows(result_df, [("a.txt", 1, 1, DAY, DAY), ("b.txt", 0, 0, None, None)])


def test_stuck_sensor_detection_requires_twelve_full_hours(spark, tables):
    minutes = {"short": (59, 59, 720, 720), "full": (59, 59, 779, 779)}
    rows = [
        make_reading(0, station, DAY + m * MINUTE, wspd=4.0)
        for station in minutes
        for m in minutes[station]
    ]
    result_df = quality.stuck_sensor_days(spark, tables(readings=rows))
    assert_rows(result_df, [("full", date(2020, 1, 2), "wspd", 4.0, 4)])


def test_reports_are_available_without_logging(spark, tables):
    data_dir = tables(readings=make_gust_readings((0, 5.0), (1, 25.0), (2, 99.0)))
    assert get_report(skill.saved_forest_scores(spark, data_dir)) == {
        "unscorable_readings": 1
    }
    cleaning_report = get_report(quality.complete_readings(spark, data_dir))
    assert (cleaning_report["rows_before"], cleaning_report["rows_after"]) == (3, 2)
    assert (
        cleaning_report["dropped_measures"]
        == "wvht dpd apd mwd wtmp dewp vis tide".split()
    )
    counts = get_report(replay.replay_scoring_job(spark, data_dir))
    assert counts == {
        "published_messages": 3,
        "scored_messages": 2,
        "rejected_messages": 1,
    }


def test_monthly_climatology_weights_days_equally(spark, tables):
    timestamps = [DAY, DAY + HOUR, DAY + 2 * HOUR, DAY.replace(year=2021), DAY]
    rows = [
        make_reading(0, "a", ts, wspd=wspd)
        for ts, wspd in zip(timestamps, (1.0, 2.0, 3.0, 10.0, 99.0))
    ]
    result_df = climate.monthly_climatology(spark, tables(readings=rows))
    assert_rows(result_df, [("a", 1, "wspd", 2, 6.0, 1.0, 10.0)])


def test_storm_detection_rate_and_warning_lead_time(spark, tables):
    data_dir = tables(
        readings=make_gust_readings(
            (0, 15.0), (1.5, 5.0), (2, 15.0), (2.5, 5.0), (3, 15.0), (23, 15.0)
        ),
        storm_events=make_storms((2, "Gale"), (3, "Gale"), (9, "Hail"), (0, None)),
    )
    detection_df = skill.storm_detection_by_type(spark, data_dir)
    assert_rows(detection_df, [("Gale", 2, 2, 1, 0.5), ("Hail", 1, 0, 0, None)])
    lead_time_df = skill.storm_warning_lead(spark, data_dir)
    assert_rows(lead_time_df, [(2, 1, 1, 1.0), (1, 1, 0, 0.0), (0, 3, 2, 2 / 3)])


def test_drift_is_measured_in_historical_standard_deviations(spark, tables):
    payloads = [
        b'{"WDIR":1,"WSPD":1,"GST":%d,"PRES":1,"ATMP":1}' % gust for gust in (9, 11)
    ]
    messages = [
        {"message_id": n, "payload": payload}
        for n, payload in enumerate([*payloads, b"{}"])
    ]
    data_dir = tables(
        readings=make_gust_readings((0, 2.0), (1, 4.0), (2, 6.0)),
        feed_messages=messages,
    )
    result_df = skill.training_serving_drift(spark, data_dir).filter("feature = 'gst'")
    assert_rows(result_df, [("gst", 3, 4.0, 2.0, 2, 10.0, math.sqrt(2), 3.0)])


def test_calibration_pools_non_monotonic_levels(spark, tables):
    calm_gusts = [(1, 5.0), (2, 5.0), (2, 5.0), (2, 5.0)]
    readings = make_gust_readings(*calm_gusts, (1, 15.0), (1, 25.0), (2, 25.0))
    data_dir = tables(
        readings=readings, storm_events=make_storms((1, "Gale"), (1, "Hail"))
    )
    result_df = (
        skill.forest_calibration(spark, data_dir)
        .groupBy("probability", "calibrated")
        .count()
    )
    assert_rows(result_df, [(0.1, 0.25, 4), (0.6, 2 / 3, 1), (0.9, 2 / 3, 2)])


def test_calibration_is_empty_without_readings(spark, tables):
    assert skill.forest_calibration(
        spark, tables(readings=[], storm_events=[])
    ).isEmpty()


def test_wind_rose_sector_boundaries(spark, tables):
    winds = [
        (360, 4.9),
        (348.75, 0.1),
        (11.25, 5),
        (99, 33),
        (99, 0),
        (361, 5),
        (0, 99),
        (0, -1),
    ]
    rows = [
        make_reading(0, "a", DAY, wdir=float(wdir), wspd=float(wspd))
        for wdir, wspd in winds
    ]
    assert_rows(
        climate.wind_rose(spark, tables(readings=rows)).drop("station_id"),
        [("N", 0, 2, 0.4), ("NNE", 5, 1, 0.2), ("E", 20, 1, 0.2), ("calm", 0, 1, 0.2)],
    )


def test_correlation_requires_variance_in_both_variables(spark, tables):
    readings = make_gust_readings((0, 1.0), (1, 2.0), (2, 3.0), (3, 99.0))
    data_dir = tables(
        readings=readings, storm_events=make_storms((2, "Gale"), (2, "Gale"))
    )
    correlations = {
        row[:2]: row[2:]
        for row in climate.measure_correlations(spark, data_dir).collect()
    }
    assert len(correlations) == 66 and correlations["gst", "storm"] == pytest.approx(
        (3, math.sqrt(3) / 2)
    )
    assert correlations["storm", "wspd"] == (4, None) and correlations[
        "gst", "tide"
    ] == (0, None)


def test_cross_station_imputation_causes_missed_and_false_alerts(spark, tables):
    lines = [
        make_report_line("a", DAY, **NON_GUST_FEATURES | {"gst": 30, "wdir": 350}),
        make_report_line("b", DAY, **NON_GUST_FEATURES | {"gst": 4}),
        make_report_line("c", DAY, gst=6),
    ]
    watchlist = [{"station_id": station} for station in "abcc"]
    data_dir = tables(
        feed_snapshots=[make_snapshot(1, DAY, *lines)], watch_stations=watchlist
    )
    assert_rows(
        feed.median_fill_validation(spark, data_dir).filter(
            "feature IN ('gst', 'wdir')"
        ),
        [
            ("a", "gst", 1, 25.0, 1, 1, 0),
            ("b", "gst", 1, 14.0, 0, 0, 1),
            ("a", "wdir", 1, 20.0, 1, 0, 0),
            ("b", "wdir", 1, 20.0, 0, 0, 0),
        ],
    )


def test_hourly_labels_use_six_hour_lookahead(spark, tables):
    readings = make_gust_readings(
        *[(hours, 5.0) for hours in (0, 1, 3, 3.5, 4, 7, 9, 10)]
    )
    for row, pressure in zip(readings, (1000, 1001, 990, 992, 1001, 1005, 1000, 1002)):
        row["pres"] = float(pressure)
    data_dir = tables(
        readings=readings, storm_events=make_storms((10, "Gale"), (5, None))
    )
    inputs = read_table(spark, data_dir, "readings"), read_storms(spark, data_dir)
    hourly_df = storm_ahead.build_hourly_examples(*inputs)
    result_df = hourly_df.selectExpr("hour(hour_start)", "pres_change", "label")
    assert_rows(
        result_df, [(3, -9.0, "no"), (4, 0.0, "yes"), (7, 4.0, "yes"), (10, -3.0, "no")]
    )
    assert storm_ahead.storm_ahead_forecast_job(spark, data_dir).isEmpty()


def test_evaluation_metrics_on_five_examples(spark, tables):
    readings = make_gust_readings(
        (1, 25.0), (1, 5.0), (2, 15.0), (2, 6.0), (2, 4.0), (2, 99.0)
    )
    data_dir = tables(
        readings=readings, storm_events=make_storms((1, "Gale"), (2, None))
    )
    assert_rows(
        skill.station_confusion_counts(spark, data_dir), [("a", 1, 1, 1, 2, 0.5, 0.5)]
    )
    assert_rows(skill.weighted_metrics(spark, data_dir), [(5, 0.6, 0.6, 0.6, 0.6, 0.4)])
    assert_rows(
        skill.roc_auc(spark, data_dir), [("forest", 2, 3, 4 / 6), ("gst", 2, 3, 4 / 6)]
    )
    sweep_df = skill.threshold_sweep(spark, data_dir)
    assert sweep_df.count() == 101
    assert_rows(
        sweep_df.filter("threshold_pct IN (9, 10, 60, 90)"),
        [
            (9, 2, 3, 1.0, 1.0, 0.4),
            (10, 1, 1, 0.5, 1 / 3, 0.5),
            (60, 1, 0, 0.5, 0.0, 1.0),
            (90, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_readings_at_and_between_storm_hours(spark, tables):
    data_dir = tables(
        readings=make_gust_readings((1, 20.0), (1.5, 9.0), (3, 8.0), (6, 7.0)),
        storm_events=make_storms((1, "Gale"), (1, "Hail"), (3, None), (5, "Gale")),
    )
    hour_1, hour_3, hour_5 = (DAY + hours * HOUR for hours in (1, 3, 5))
    assert_rows(
        storm_plans.storm_reading_matches(spark, data_dir),
        [
            (0, "Gale", hour_1, 0, "a", 5.0, 20.0),
            (1, "Hail", hour_1, 0, "a", 5.0, 20.0),
            (2, None, hour_3, 2, "a", 5.0, 8.0),
            (3, "Gale", hour_5, None, None, None, None),
        ],
    )
    assert_rows(
        storm_plans.nearest_storm_hours(spark, data_dir).drop("observed_at"),
        [
            (0, hour_1, hour_5, 0, 240),
            (1, hour_1, hour_5, 30, 210),
            (2, hour_1, hour_5, 120, 120),
        ]
        + [(3, hour_5, None, 60, None)],
    )
    balance_df = examples.label_balance(spark, data_dir)
    assert_rows(balance_df, [("yes", 4, 1, 4 / 7, False), ("no", 3, 3, 3 / 7, True)])


def test_storm_interval_bounds_are_inclusive(spark, tables):
    events = make_storms((1, "Gale"), (9, None), (5, "Hail"))
    for event, end_time in zip(events, (230, 930, 400)):
        event.update(end_date="01/02/2020", end_time=end_time)
    readings = make_gust_readings(
        (0.5, 40.0), (1, 12.0), (2, 99.0), (2.5, 18.0), (2.75, 50.0)
    )
    result_df = storm_plans.storm_peak_conditions(
        spark, tables(readings=readings, storm_events=events)
    )
    assert_rows(
        result_df.drop("began_at", "ended_at"),
        [(0, "Gale", 3, 18.0, None, 1000.0, 5.0), (1, None, 0, None, None, None, None)],
    )


def test_missing_code_audit_counts_nullified_valid_values_and_missed_codes(
    spark, tables
):
    values = [
        (None, math.nan),
        (999.0, 999.0),
        (9999.0, 99.0),
        (9999.0, 5.0),
        (1000.0, 6.0),
    ]
    rows = [make_reading(0, "a", DAY, pres=pres, wdir=wdir) for pres, wdir in values]
    result_df = quality.missing_code_audit(spark, tables(readings=rows)).drop(
        "station_id"
    )
    expected = [("pres", 1, 0, 2, 1, 1), ("wdir", 1, 1, 0, 1, 2)]
    assert_rows(result_df.filter("measure IN ('pres', 'wdir')"), expected)


def test_high_wave_spell_ends_at_low_wave_or_gap_over_six_hours(spark, tables):
    waves = [(0, 4.0), (6, 5.0), (6, 1.0), (7, 5.0), (8, 3.9), (9, 4.5), (15.5, 6.0)]
    rows = [
        make_reading(0, "a", DAY + hours * HOUR, wvht=wvht) for hours, wvht in waves
    ]
    spells_df = climate.high_wave_spells(spark, tables(readings=rows))
    result_df = spells_df.selectExpr(
        "hour(started_at)", "hour(ended_at)", "time_count", "peak_wvht", "hour(peak_at)"
    )
    assert_rows(result_df, [(0, 7, 3, 5.0, 6), (9, 9, 1, 4.5, 9), (15, 15, 1, 6.0, 15)])


def test_iterative_clipping_removes_masked_outlier(spark, tables):
    rows = [make_reading(0, "a", DAY, wspd=wspd) for wspd in [2.0] * 8 + [6.0, 80.0]]
    result_df = climate.wind_clipped_baseline(spark, tables(readings=rows))
    assert_rows(result_df, [("a", 10, 8, 2, 2.0, 0.0)])


def test_expected_files_are_reported_as_loaded_empty_or_missing(spark, tables):
    header = "#YY MM DD hh mm\nunits"
    lines = make_file_lines("x/ah2020.txt", f"{header}\njunk") + make_file_lines(
        "y/ah2020.txt", header
    )
    lines += make_file_lines("x/b.txt", header) + make_file_lines(
        "x/C.txt", f"{header}\njunk"
    )
    entries = [("a", 2020), ("a", 2020), ("b", None), ("c", None)]
    expected_files = [
        {"station_id": station, "file_year": year} for station, year in entries
    ]
    assert_rows(
        quality.missing_file_report(
            spark, tables(history_lines=lines, wanted_files=expected_files)
        ),
        [
            ("a", "ah2020.txt", 2020, 2, 1, "loaded"),
            ("b", "b.txt", None, 1, 0, "empty"),
            ("c", "c.txt", None, 0, 0, "missing"),
        ],
    )


def test_published_empty_and_failed_polls(spark, tables):
    lines = [make_report_line("a", DAY, gst=gust) for gust in (4, 99, "7,5")]
    unwatched_line = make_report_line("A", DAY, gst=1)
    polls = [
        make_snapshot(1, DAY, "# head", *lines),
        make_snapshot(2, DAY, unwatched_line),
        make_snapshot(3, DAY, *lines),
    ]
    polls[2]["status_code"] = 500
    data_dir = tables(feed_snapshots=polls, watch_stations=[{"station_id": "a"}])
    reports_df = loading.snapshot_reports(spark, data_dir).select(
        "snapshot_id", "line_no", "gst"
    )
    assert_rows(reports_df, [(1, 2, 4.0), (1, 3, 99.0), (1, 4, None), (2, 1, 1.0)])
    medians_df = publisher.snapshot_medians(spark, data_dir).filter(
        "feature IN ('gst', 'pres')"
    )
    assert_rows(medians_df, [(1, "gst", 2, 1, 51.5), (1, "pres", 0, 3, None)])
    poll_log_df = publisher.snapshot_poll_log(spark, data_dir)
    outcomes_df = poll_log_df.select("snapshot_id", "outcome", "message_count")
    assert_rows(outcomes_df, [(1, "published", 3), (2, "empty", 0), (3, "failed", 0)])
