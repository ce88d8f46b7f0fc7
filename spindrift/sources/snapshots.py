"""Parse latest-observations feed snapshots: one response per poll, one station report per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.functions import text
from spindrift.functions.times import timestamp_from_parts
from spindrift.operators.frames import with_column_evaluated_once
from spindrift.sources.tables import create_file_stream_reader

# Report fields, in the order they appear in the feed.
FIELDS = (
    "station_id",
    "lat",
    "lon",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "wdir",
    "wspd",
    "gst",
    "wvht",
    "dpd",
    "apd",
    "mwd",
    "pres",
    "ptdy",
    "atmp",
    "wtmp",
    "dewp",
    "vis",
    "tide",
)
POSITION_FIELDS = FIELDS[1:3]
TIME_FIELDS = FIELDS[3:8]
MEASURE_FIELDS = FIELDS[8:]
HTTP_OK = 200


def stream_snapshot_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream snapshots from a directory where a poller writes one text file per response."""
    return (
        create_file_stream_reader(spark)
        .text(input_dir, wholetext=True)
        .select(
            F.xxhash64("_metadata.file_path").alias("snapshot_id"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("fetched_at"),
            F.lit(HTTP_OK).alias("status_code"),
            F.col("value").alias("body_text"),
        )
    )


def poll_succeeded() -> Column:
    """Check that the poll returned HTTP 200 and a non-null body. Never evaluates to null."""
    return F.col("status_code").eqNullSafe(HTTP_OK) & F.col("body_text").isNotNull()


def parse_reports(snapshots: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Parse successful polls into one typed row per report, in batch or streaming mode.

    If stations is given, lines from other stations are dropped before numeric parsing. Fields
    that are MM, missing or malformed become null; 99 and 999 are valid values in this feed.
    """
    lines = _extract_report_lines(snapshots)
    if stations is not None:
        lines = lines.join(stations, "station_id", "left_semi")
    lines = with_column_evaluated_once(
        lines, "fields", text.split_fields(F.col("line_text"))
    )
    reports = lines.filter(F.size("fields") <= len(FIELDS))
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(FIELDS)}
    time_parts = [text.parse_integer(raw_fields[name], "int") for name in TIME_FIELDS]

    def parse_decimals(names: tuple[str, ...]) -> list[Column]:
        return [text.decimal_number(raw_fields[name]).alias(name) for name in names]

    return with_column_evaluated_once(
        reports, "observed_at", timestamp_from_parts(*time_parts)
    ).select(
        "snapshot_id",
        "line_no",
        "fetched_at",
        "station_id",
        *parse_decimals(POSITION_FIELDS),
        "observed_at",
        *parse_decimals(MEASURE_FIELDS),
    )


def find_feed_errors(snapshots: DataFrame) -> DataFrame:
    """Return what parse_reports rejects: failed polls (null line_no) and lines with extra fields."""
    poll_columns = ("snapshot_id", "fetched_at", "status_code")
    failed_polls = snapshots.filter(~poll_succeeded()).select(
        *poll_columns, F.lit("failed poll").alias("problem")
    )
    malformed_lines = (
        _extract_report_lines(snapshots)
        .filter(text.has_more_fields_than(F.col("line_text"), len(FIELDS)))
        .select(
            *poll_columns,
            F.lit("too many fields").alias("problem"),
            "line_no",
            "line_text",
        )
    )
    return malformed_lines.unionByName(failed_polls, allowMissingColumns=True)


def _extract_report_lines(snapshots: DataFrame) -> DataFrame:
    """Explode successful polls into lines, stripping comments and dropping blank lines."""
    lines = snapshots.filter(poll_succeeded()).select(
        "snapshot_id",
        "fetched_at",
        "status_code",
        F.posexplode(F.split("body_text", "\n")).alias("index", "line"),
    )
    line_without_comment = F.substring_index("line", "#", 1)
    lines = lines.withColumns(
        {"line_no": F.col("index") + 1, "line_text": line_without_comment}
    )
    lines = with_column_evaluated_once(
        lines, "station_id", text.get_first_field(F.col("line_text"))
    )
    return lines.filter(F.col("station_id") != "")
