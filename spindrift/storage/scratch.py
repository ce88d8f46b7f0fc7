"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spindrift.session import session_setting
from spindrift.storage.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. It may be unset only on a single machine."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = OwnFolder(
            Folder(spark, Path(tempfile.gettempdir()).as_uri()), "spindrift"
        )
        temp_dir.discard_at_exit()
        shared_dir = temp_dir.path
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    folder = _create_folder(spark, purpose)
    folder.discard_at_exit()
    return folder.path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later scans benefit from column pruning."""
    return write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    )


@contextmanager
def staging(df: DataFrame) -> Iterator[DataFrame]:
    """Like stage_as_parquet, but delete the files as soon as the context exits."""
    folder = _create_folder(df.sparkSession, "stage")
    try:
        yield write_and_reload(df, f"{folder.path}/rows")
    finally:
        folder.discard()


class Workspace:
    """A context manager that holds a multi-step job's intermediate tables and deletes them on exit.

    Each step is written as Parquet and its shuffle files are then cleaned up, so the job needs
    disk space only for its largest shuffle rather than for all shuffles combined.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = _create_folder(spark, "work")
        self._steps = itertools.count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.discard()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is kept until the context exits."""
        return self._stored(df, f"{self.folder.path}/step-{next(self._steps)}")

    def succession(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that stages iterative state, keeping at most two tables on disk.

        Once a table is written, the previous one is deleted and must not be read again.
        """
        folders: list[OwnFolder] = []

        def stage_state(df: DataFrame) -> DataFrame:
            folder = OwnFolder(self.folder, "state")
            staged_df = self._stored(df, f"{folder.path}/rows")
            if folders:
                folders.pop().discard()
            folders.append(folder)
            return staged_df

        return stage_state

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a table that outlives the workspace and is deleted on application exit."""
        return self._stored(df, f"{create_scratch_folder(self.spark, 'stage')}/rows")

    def _stored(self, df: DataFrame, path: str) -> DataFrame:
        with session_setting(self.spark, SHUFFLE_CLEANUP_SETTING, "true"):
            return write_and_reload(df, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _create_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    return OwnFolder(Folder(spark, get_shared_folder(spark)), f"spindrift-{purpose}")
