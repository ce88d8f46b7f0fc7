"""Test the secondary outputs, reports and idempotency of the batch jobs."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from spindrift.jobs import analysis, loading
from spindrift.jobs.history import CurrentHistory
from spindrift.session import session_setting
from spindrift.sources.tables import read_table
from spindrift.storage.folders import OwnFolder
from spindrift.storage.outputs import EXTRA_FILES, STATION_BUCKETS_SETTING
from tests.support import (
    assert_rows,
    make_file_lines,
    get_physical_plan,
    make_reading,
    count_rows_written,
    make_table_df,
    tuples,
)

MISSING_FILES = [
    ("Busy", "Busyh2020.txt"),
    ("42", "42h2019.txt"),
    ("never", "never.txt"),
]


@pytest.fixture
def stored(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


def test_load_station_files_is_idempotent(stored, tmp_path):
    output = loading.load_station_files(stored("history_lines"), str(tmp_path))
    first_run_rows = tuples(loading.read_loaded_observations(output))
    loading.load_station_files(stored("history_lines"), str(tmp_path))
    assert_rows(loading.read_loaded_observations(output), first_run_rows)

    reason_counts = Counter(
        reason for *_, reason in tuples(loading.read_loaded_rejects(output))
    )
    assert reason_counts == {"no header": 1, "no valid time": 6, "too many fields": 2}
    assert output.report() == {"rejected_lines": reason_counts}


def test_storm_records_without_an_hour_are_reported(stored, tmp_path):
    output = loading.load_storm_files(stored("storm_exports"), str(tmp_path))
    null_hour_rows = [row for row in tuples(output.table("storms")) if row[-1] is None]
    assert_rows(output.table("hourless"), null_hour_rows)
    assert output.report()["records_without_hour"] == len(null_hour_rows) > 0


def test_failed_polls_and_lines_with_extra_fields_are_reported(stored, tmp_path):
    output = loading.load_snapshot_archive(stored("feed_snapshots"), str(tmp_path))
    assert output.report() == {"problems": {"failed poll": 3, "too many fields": 1}}


def test_wind_analysis_writes_secondary_tables(stored, tmp_path):
    output = analysis.analyse_wind(
        stored("history_lines"), stored("wanted_files"), str(tmp_path)
    )
    report = output.report()
    assert report["dropped_measures"] == ["dewp", "vis", "tide", "ptdy"]
    assert (report["missing_files"], report["short_stations"]) == (3, 2)
    assert_rows(output.table("missing_files"), MISSING_FILES)
    assert_rows(output.table("short_stations"), [("off", 3), ("h2020", 1)])

    counts = dict(tuples(output.table("summary").select("measure", "value_count")))
    assert len(counts) == 10 and set(counts.values()) == {report["rows_after"]}
    wind_days_df = (
        output.table("daily").dropna(subset="wspd").select("station_id", "obs_date")
    )
    matrix_days_df = output.table("hour_by_day").select("station_id", "obs_date")
    assert_rows(matrix_days_df, tuples(wind_days_df))


def test_wave_analysis_keeps_all_measures(stored, tmp_path):
    output = analysis.analyse_waves(
        stored("history_lines"), stored("wanted_files"), str(tmp_path)
    )
    report = output.report()
    assert report["dropped_measures"] == []
    assert report["missing_before"] == {"wvht": 1, "dpd": 1, "apd": 1, "mwd": 1}
    assert_rows(output.table("missing_files"), MISSING_FILES)
    assert_rows(output.table("hour_by_day").select("measure").distinct(), [("wvht",)])


def test_merge_is_atomic_and_idempotent_and_applies_corrections(
    spark, tmp_path, monkeypatch
):
    unchanged_ts = datetime(2019, 12, 31)
    updated_ts = datetime(2020, 1, 1)
    inserted_ts = datetime(2020, 1, 2)
    history = CurrentHistory(spark, str(tmp_path))

    def merge_file(path, *lines):
        text = "\n".join(["#YY MM DD hh mm WSPD", "units", *lines])
        history.merge_files(
            make_table_df(spark, "history_lines", make_file_lines(path, text))
        )

    def read_history():
        return history.read().select("observed_at", "wspd", "gst", "action")

    readings = [
        make_reading(n, "a", ts, wspd=1.0, gst=2.0)
        for n, ts in enumerate((unchanged_ts, updated_ts))
    ]
    history.merge_readings(make_table_df(spark, "readings", readings))
    incoming_file = ("d2/ah2020.txt", "2020 01 01 00 00 5", "2020 01 02 00 00 6")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OwnFolder, "move_to", lambda *_: 1 / 0)
        merge_file(*incoming_file)
    assert_rows(
        read_history(),
        [(unchanged_ts, 1.0, 2.0, "kept"), (updated_ts, 1.0, 2.0, "kept")],
    )

    merge_file(*incoming_file)
    merge_file(*incoming_file)
    merge_file("d1/ah2020.txt", "2020 01 01 00 00 40")
    merged_rows = [(unchanged_ts, 1.0, 2.0, "kept"), (updated_ts, 5.0, None, "updated")]
    assert_rows(read_history(), [*merged_rows, (inserted_ts, 6.0, None, "inserted")])

    merge_file("d2/ah2020.txt", "2020 01 02 00 00 3")
    assert_rows(read_history(), [*merged_rows, (inserted_ts, 3.0, None, "inserted")])


def test_merge_rewrites_only_affected_partition_and_rerun_is_noop(spark, tmp_path):
    keys = [
        (station, datetime(2020, month, 9))
        for station in "abcdefghijkl"
        for month in (1, 2)
    ]
    history = CurrentHistory(spark, str(tmp_path))
    readings = [make_reading(n, *key, wspd=1.0) for n, key in enumerate(keys)]
    history.merge_readings(make_table_df(spark, "readings", readings))
    incoming_lines = make_file_lines(
        "ah2020.txt", "#YY MM DD hh mm WSPD\nunits\n2020 02 09 00 00 5"
    )
    for _ in range(2):
        history.merge_files(make_table_df(spark, "history_lines", incoming_lines))

    load_counts, merge_counts = count_rows_written(tmp_path / "history")
    ((partition, row_count),) = merge_counts.items()
    assert (
        partition.startswith("2020-02-01") and row_count == load_counts[partition] < 12
    )
    assert_rows(history.read().groupBy("wspd").count(), [(1.0, 23), (5.0, 1)])


def test_merge_shuffles_once_and_copies_unmatched_rows_without_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffles(writer, path):
        if path.startswith(f"{tmp_path}/history"):
            shuffle_counts.append(get_physical_plan(writer._df).count(") Exchange"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffles)
    keys = [
        (station, datetime(2020, 2, day))
        for station in "abcdefghijkl"
        for day in (8, 9)
    ]
    history = CurrentHistory(spark, str(tmp_path))
    readings = [make_reading(n, *key, wspd=1.0) for n, key in enumerate(keys)]
    history.merge_readings(make_table_df(spark, "readings", readings))
    incoming_lines = make_file_lines(
        "ah2020.txt", "#YY MM DD hh mm WSPD\nunits\n2020 02 09 00 00 5"
    )
    history.merge_files(make_table_df(spark, "history_lines", incoming_lines))
    assert shuffle_counts == [1, 0]
    assert_rows(history.read().groupBy("wspd").count(), [(1.0, 23), (5.0, 1)])


def test_merge_deduplicates_readings_with_skewed_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spindrift.jobs.history.CROWDED_MONTH_ROWS", 10)
    early_ts = datetime(2020, 2, 8)
    late_ts = datetime(2020, 2, 9)
    history = CurrentHistory(spark, str(tmp_path))
    incoming_lines = make_file_lines(
        "ah2020.txt", "#YY MM DD hh mm WSPD\nunits\n2020 02 09 00 00 0.5"
    )
    history.merge_files(make_table_df(spark, "history_lines", incoming_lines))
    keys = [("a", early_ts), ("a", late_ts)] * 20 + [("b", early_ts)] * 2
    readings = [make_reading(n, *key, wspd=float(n)) for n, key in enumerate(keys)]
    history.merge_readings(make_table_df(spark, "readings", readings))
    assert_rows(
        history.read().select("station_id", "observed_at", "wspd", "action"),
        [
            ("a", early_ts, 38.0, "kept"),
            ("a", late_ts, 0.5, "updated"),
            ("b", early_ts, 41.0, "kept"),
        ],
    )


def test_repeated_merges_compact_small_files(spark, tmp_path):
    spark.conf.set(STATION_BUCKETS_SETTING, "1")
    history = CurrentHistory(spark, str(tmp_path))
    spark.conf.unset(STATION_BUCKETS_SETTING)
    stations = [f"s{n}" for n in range(EXTRA_FILES + 2)]
    with session_setting(spark, "spark.sql.files.openCostInBytes", "1g"):
        for n, station in enumerate(stations):
            row = make_reading(n, station, datetime(2020, 2, 8))
            history.merge_readings(make_table_df(spark, "readings", [row]))
    assert len(history.read().inputFiles()) == 1
    assert_rows(
        history.read().select("station_id"), [(station,) for station in stations]
    )
