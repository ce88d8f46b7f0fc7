"""Input table schemas and readers. Each table is a NAME.parquet file or directory in data_dir."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spindrift.measures import MEASURES


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "readings": (
        "reading_id bigint, station_id string, obs_year int, obs_month int, obs_day int, "
        f"obs_hour int, obs_minute int, {double_columns_ddl(MEASURES)}, loaded_at timestamp_ntz"
    ),
    "history_lines": "file_path string, line_no bigint, line_text string",
    "wanted_files": "station_id string, file_year int",
    "storm_events": (
        "event_id bigint, zone_name string, begin_date string, begin_time int, event_type string, "
        "magnitude double, end_date string, end_time int, event_narrative string"
    ),
    "storm_exports": "file_name string, csv_text string",
    "feed_snapshots": (
        "snapshot_id bigint, fetched_at timestamp_ntz, status_code int, body_text string"
    ),
    "feed_messages": "message_id bigint, sent_at timestamp_ntz, payload binary",
    "watch_stations": "station_id string",
    "forest_nodes": (
        "tree_no bigint, node_no bigint, feature string, threshold double, yes_share double"
    ),
}

# Limit the micro-batch size so a stream processes a large backlog incrementally.
MAX_BATCH_BYTES = 256 * 1024**3
# By default, Spark silently skips new files dated more than a week before the latest one.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts late-arriving files and limits the micro-batch size."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file source only accepts a single file via a glob; this one matches only the table path.
    pattern = re.sub(r"t\Z", "[t]", table_path(data_dir, name))
    return create_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(pattern)
