"""Helpers for building small test tables and comparing results with reference SQL."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spindrift.operators.frames import parse_arrow_schema
from spindrift.sources.snapshots import MEASURE_FIELDS
from spindrift.sources.tables import SCHEMAS, table_path

RELATIVE_ERROR, ABSOLUTE_ERROR = 1e-9, 1e-10


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def append_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> Path:
    """Append rows to a table as one Parquet file, filling missing columns with nulls."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / f"_{file_name}")
    return (table_dir / f"_{file_name}").rename(table_dir / file_name)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def _to_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), parse_arrow_schema(SCHEMAS[table_name]))


def make_reading(
    reading_id: int, station_id: str, at: datetime, **columns: Any
) -> dict[str, Any]:
    """Build a readings row; extra keyword arguments add measures or override time fields."""
    return {
        "reading_id": reading_id,
        "station_id": station_id,
        "obs_year": at.year,
        "obs_month": at.month,
        "obs_day": at.day,
        "obs_hour": at.hour,
        "obs_minute": at.minute,
        "loaded_at": at.replace(hour=3, minute=0),
        **columns,
    }


def make_file_lines(file_path: str, text: str) -> list[dict[str, Any]]:
    """Build the history_lines table rows for one file."""
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def make_report_line(station_id: str, at: datetime, **measures: Any) -> str:
    """Build a live feed line, using the missing-value marker MM for omitted measures."""
    values = " ".join(str(measures.get(name, "MM")) for name in MEASURE_FIELDS)
    return f"{station_id}  37.5 -122.25 {at:%Y %m %d %H %M} {values}"


def make_snapshot(
    snapshot_id: int, fetched_at: datetime, *lines: str
) -> dict[str, Any]:
    """Build a feed_snapshots table row for a successful poll."""
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": fetched_at,
        "status_code": 200,
        "body_text": "".join(f"{line}\n" for line in lines),
    }


def count_rows_written(table_dir: Path) -> list[dict[str, int]]:
    """Count the rows written per partition in each version of an upserted table."""
    return [
        {
            partition_dir.name.removeprefix("part="): pq.read_table(
                partition_dir
            ).num_rows
            for partition_dir in version_dir.glob("part=*")
        }
        for version_dir in sorted(table_dir.glob("version=*"))
    ]


def pairwise_auc(labels: Iterable[bool], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    is_positive = np.array(labels, bool)
    y_score = np.array(scores, float)
    negatives = y_score[~is_positive]
    return float(
        np.mean(
            [
                (negatives < s).mean() + (negatives == s).mean() / 2
                for s in y_score[is_positive]
            ]
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples of Python values."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual_rows = sorted(tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(*pair), [
                    tuples(table.slice(index, 1)) for table in (actual, expected)
                ]
    return len(actual)


def _sorted(table: pa.Table) -> pa.Table:
    """Sort like _sort_key, but fast enough for full tables. Nested columns are not used as sort keys."""
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    exact_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pc.round(column, 6)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): key for index, key in enumerate(exact_keys + rounded_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-floats first, so floating-point error cannot reorder keyed rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    return exact_keys, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(
            found, wanted, rel_tol=RELATIVE_ERROR, abs_tol=ABSOLUTE_ERROR
        )
    return found == wanted
