"""Read storm events from the storm_events table or from CSV exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.functions.text import (
    split_csv_fields,
    split_csv_records,
    csv_value,
    index_of,
    parse_integer,
)
from spindrift.functions.times import parse_listing_hour
from spindrift.operators.frames import with_column_evaluated_once
from spindrift.sources.tables import read_table

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def with_storm_hour(storms: DataFrame) -> DataFrame:
    """Add storm_hour: the start truncated to the hour, or null if the date or time is invalid."""
    hour = parse_listing_hour(F.col("begin_date"), F.col("begin_time"))
    return with_column_evaluated_once(storms, "storm_hour", hour)


def read_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the storm_events table and add storm_hour."""
    return with_storm_hour(read_table(spark, data_dir, "storm_events"))


def scan_storm_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the CSV exports under the given paths as (file_name, csv_text).

    Quoted fields may contain line breaks, so a file cannot be split before it is parsed.
    """
    files = spark.read.text(
        paths, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.select("_metadata.file_name", F.col("value").alias("csv_text"))


def parse_storm_files(exports: DataFrame) -> DataFrame:
    """Parse CSV exports into one typed row per record and add storm_hour.

    Columns and column order vary between exports, which Spark's CSV source cannot handle
    in a single scan, so fields are looked up by each file's own header.
    """
    text = F.regexp_replace("csv_text", rf"\A{BYTE_ORDER_MARK}", "")
    files = with_column_evaluated_once(exports, "records", split_csv_records(text))
    header = F.transform(split_csv_fields(F.get("records", 0)), csv_value)
    records = (
        with_column_evaluated_once(files, "header", header)
        .select(
            "file_name", "header", F.posexplode("records").alias("record_no", "record")
        )
        .filter(F.col("record_no") > 0)
    )

    def get_field(column_name: str) -> Column:
        return csv_value(F.get("fields", index_of(F.col("header"), column_name)))

    storms = with_column_evaluated_once(
        records, "fields", split_csv_fields(F.col("record"))
    ).select(
        "file_name",
        parse_integer(get_field("EVENT_ID"), "bigint").alias("event_id"),
        get_field("BEGIN_DATE").alias("begin_date"),
        parse_integer(get_field("BEGIN_TIME"), "int").alias("begin_time"),
        get_field("EVENT_TYPE").alias("event_type"),
    )
    return with_storm_hour(storms)
