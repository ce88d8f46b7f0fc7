"""Versioned output directories of plain Parquet, published atomically.

Nothing is overwritten in place. An interrupted run or micro-batch leaves existing data intact,
a replayed micro-batch is detected by its batch ID, and readers never see a partial write.
Each output has one writer at a time.
"""

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.findings import with_report
from spindrift.operators.frames import create_empty_df
from spindrift.session import session_setting
from spindrift.storage.folders import Folder, OwnFolder
from spindrift.storage.scratch import cached, staging, write_and_reload

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"
PARTITION_INDEX_FILE = "_partitions.json"
# How long an upsert table retains superseded files, so that in-flight reads can finish.
RETENTION = timedelta(hours=12)
# Number of station buckets per period in a new table. Size it so that one month of one bucket
# is at most a few gigabytes.
STATION_BUCKETS_SETTING = "spark.spindrift.stationBuckets"
DEFAULT_STATION_BUCKETS = 4
# Keep splits small: write tasks sort rows by partition, at about 20x their Parquet size.
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
COPY_SPLIT_SIZE = "8m"
# Compaction threshold: EXTRA_FILES files per partition, plus one per SMALL_FILE_ROWS rows.
EXTRA_FILES = 4
SMALL_FILE_ROWS = 100_000


class VersionedFolder:
    """A directory with one subdirectory per version, named version=NUMBER."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def version(self, version: int) -> Folder:
        return self.folder / self._name(version)

    def has(self, version: int) -> bool:
        return self.version(version).exists()

    def numbers(self) -> list[int]:
        """Return the published version numbers in descending order."""
        return sorted(map(int, self.folder.names("version=")), reverse=True)

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return max(self.numbers(), default=-1) + 1

    def latest_number(self) -> int:
        """Return the latest published version number."""
        version = self.next_number() - 1
        if version < 0:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return version

    def publish(self, version: int | None = None) -> AbstractContextManager[OwnFolder]:
        """Open a staging directory, committed on exit as the given version (default: the next)."""
        version = self.next_number() if version is None else version
        return self.folder.new_atomically(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"version={version:010d}"


class JobOutput(VersionedFolder):
    """The tables and report of a batch job. Each run supersedes all of them atomically."""

    def latest(self) -> Folder:
        """Return the directory of the latest completed run."""
        return self.version(self.latest_number())

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest completed run."""
        return self.spark.read.parquet(f"{self.latest().path}/{name}")

    def report(self) -> dict[str, Any]:
        """Read the report of the latest completed run."""
        return self.latest().read_json(REPORT_FILE)

    def result(self, name: str) -> DataFrame:
        """Read a table from the latest completed run and attach the run's report for get_report."""
        return with_report(self.table(name), **self.report())


def write_table(staging_dir: Folder, name: str, rows: DataFrame) -> DataFrame:
    """Write one table of a job run and read it back for use in downstream steps."""
    return write_and_reload(rows, f"{staging_dir.path}/{name}")


def write_report(staging_dir: Folder, **findings: Any) -> None:
    """Log a job run's findings and write them as a JSON report alongside its tables."""
    for name, finding in findings.items():
        log.info("%s: %s", name, finding)
    staging_dir.write_json(REPORT_FILE, findings)


class AppendTable(VersionedFolder):
    """A Parquet table to which each micro-batch is appended exactly once."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, skipping it if its batch ID is already committed."""
        if not self.has(batch_id):
            with self.publish(batch_id) as staging_dir:
                rows.write.mode("append").parquet(staging_dir.path)

    def read(self, schema: str) -> DataFrame:
        """Read all committed batches with the given schema."""
        if not self.folder.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )


class UpsertTable(VersionedFolder):
    """A copy-on-write Parquet table, partitioned by date or bucket and updated per partition.

    Spark's built-in partition overwrite deletes the old files before moving the new ones in, so a
    failure in between loses rows. Here, each version stores the partitions it changed and an index
    mapping every partition to its current version. Upsert cost depends only on the affected
    partitions, not on the length of the history, and reads need no shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition = partition_expr.cast("string")
        self._written: dict[int, OwnFolder] = {}
        self._superseded_at: dict[int, float] = {}

    def partitions(self) -> Mapping[str, int]:
        """Return a mapping from each partition to the version that holds its current rows."""
        next_version = self.next_number()
        return (
            self.version(next_version - 1).read_json(PARTITION_INDEX_FILE)
            if next_version
            else {}
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the rows' distinct partition values, bounded by date range or bucket count."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        paths = [
            f"{self.folder.path}/{self._name(version)}/part={partition}"
            for partition, version in self.partitions().items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(
        self, version: int, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Publish a version that replaces the contents of the given partitions with these rows."""
        # Rebalance so that each task does not write a small file to every partition. Unlike
        # repartition(), the hint lets Spark split a skewed partition across tasks.
        rows = rows.withColumn("part", self.partition).hint("rebalance", "part")
        self._write(version, partitions, rows)

    def replace_clustered(
        self, version: int, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Like replace, for clustered input where each task or file spans only a few partitions.

        Rows are written without a shuffle. The partitions are compacted only once repeated calls
        have accumulated too many small files.
        """
        existing_df = self.read(partitions)
        file_count = len(existing_df.inputFiles())
        excess_files = file_count - EXTRA_FILES * len(partitions)
        if excess_files > 0 and existing_df.count() < excess_files * SMALL_FILE_ROWS:
            self.replace(version, partitions, rows)
            return
        small_splits = session_setting(self.spark, SPLIT_SIZE_SETTING, COPY_SPLIT_SIZE)
        with small_splits if file_count else nullcontext():
            self._write(version, partitions, rows.withColumn("part", self.partition))

    def upsert(
        self,
        version: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert updates_df, which has one row per key. Do nothing if the version already exists.

        merge_fn receives the union of the updates and the existing rows in their partitions, and
        reduces it to one row per key. A key must always map to the same partition.
        """
        if self.has(version):
            return
        with cached(updates_df):
            affected = self.partitions_of(updates_df)
            if affected & self.partitions().keys():
                self.replace(
                    version,
                    affected,
                    merge_fn(updates_df.unionByName(self.read(affected))),
                )
            elif affected:
                self.replace(version, affected, updates_df)

    def revise(
        self, version: int, key: Sequence[str], old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace the existing rows in old_df with new_df. Both must have one row per key.

        Only partitions in which the two differ are rewritten. If there are no differences, no
        version is published.
        """
        signed_df = old_df.selectExpr("*", "-1 AS sign")
        signed_df = signed_df.unionByName(new_df.selectExpr("*", "1 AS sign"))
        net_df = signed_df.groupBy(old_df.columns).agg(F.sum("sign").alias("sign"))
        with staging(net_df.filter("sign != 0")) as diff_df:
            affected = self.partitions_of(diff_df)
            if affected:
                unchanged_df = self.read(affected).join(
                    diff_df.filter("sign < 0"), [*key], "anti"
                )
                added_df = diff_df.filter("sign > 0").drop("sign")
                self.replace(version, affected, unchanged_df.unionByName(added_df))

    def _write(
        self, version: int, partitions: Collection[str], rows: DataFrame
    ) -> None:
        index = {
            name: ver
            for name, ver in self.partitions().items()
            if name not in partitions
        }
        with self.publish(version) as staging_dir:
            rows.write.mode("append").partitionBy("part").parquet(staging_dir.path)
            index.update(dict.fromkeys(staging_dir.names("part="), version))
            staging_dir.write_json(PARTITION_INDEX_FILE, index)
        self._written[version] = staging_dir
        self._discard_superseded({version, *index.values()})

    def _discard_superseded(self, active_versions: set[int]) -> None:
        """Delete versions written by this instance that have been unreferenced for RETENTION."""
        now = time.monotonic()
        for version in self._written.keys() - active_versions:
            if (
                now - self._superseded_at.setdefault(version, now)
                >= RETENTION.total_seconds()
            ):
                del self._superseded_at[version]
                self._written.pop(version).discard()


class StationTable(UpsertTable):
    """An UpsertTable partitioned by period and station bucket, e.g. 2020-01-01_3of4.

    The bucket count is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, period: Column):
        super().__init__(spark, path, schema, period)
        num_buckets = (
            spark.conf.get(STATION_BUCKETS_SETTING, None) or DEFAULT_STATION_BUCKETS
        )
        if existing_partition := next(iter(self.partitions()), None):
            _, separator, num_buckets = existing_partition.rpartition("of")
            if not separator:
                raise ValueError(
                    f"{path} has no station buckets; start in a new folder"
                )
        self.bucket = F.pmod(F.xxhash64("station_id"), F.lit(int(num_buckets)))
        bucket = self.bucket.cast("string")
        self.partition = F.concat(
            self.partition, F.lit("_"), bucket, F.lit(f"of{num_buckets}")
        )

    def partitions_from(self, start_partitions: Collection[str]) -> set[str]:
        """Return the existing partitions at or after a start partition in the same bucket."""
        earliest = {
            name.partition("_")[2]: name
            for name in sorted(start_partitions, reverse=True)
        }
        existing = ((name, name.partition("_")[2]) for name in self.partitions())
        return {
            name
            for name, bucket in existing
            if bucket in earliest and name >= earliest[bucket]
        }
