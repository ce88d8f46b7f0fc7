"""Helpers for running streaming queries that can be safely stopped and restarted at any time.

A stream stores its checkpoint in its output directory, alongside its tables. On restart, Spark
replays the unfinished batch with the same batch ID, and the tables commit each ID only once, so no
rows are lost or duplicated. Always move or delete the checkpoint and the tables together.

trigger_seconds is the processing-time trigger interval of a stream that runs until stopped. If it
is None, the stream processes all available data (availableNow) and terminates.
"""

import signal
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spindrift.storage.folders import Folder

OWNER_FILE = "stream.json"
MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def claim_output(spark: SparkSession, job_name: str, output_dir: str) -> str:
    """Reserve output_dir for one stream of the job and return an ID that is stable across restarts.

    Fail if the checkpoint is missing or belongs to another job, since new batches would be
    mistaken for replays and dropped.
    """
    folder = Folder(spark, output_dir)
    if not (folder / "owner").exists():
        (folder / "checkpoint").create()
        with folder.new_atomically("owner") as staging_dir:
            staging_dir.write_json(
                OWNER_FILE, {"job": job_name, "id": uuid.uuid4().hex}
            )
    owner = (folder / "owner").read_json(OWNER_FILE)
    if owner["job"] != job_name:
        raise FileExistsError(
            f"{output_dir} belongs to the stream {owner['job']}, not to {job_name}"
        )
    if not (folder / "checkpoint").exists():
        raise FileNotFoundError(
            f"{output_dir} has lost its checkpoint; start in a new folder"
        )
    return owner["id"]


def create_stream_writer(
    df: DataFrame, job_name: str, output_dir: str, trigger_seconds: int | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in output_dir, with the trigger for trigger_seconds."""
    claim_output(df.sparkSession, job_name, output_dir)
    writer = df.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    job_name: str,
    output_dir: str,
    trigger_seconds: int | None,
) -> StreamingQuery:
    """Start a stream that calls batch_handler with each micro-batch and its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Set on the stream's own session so small batches are cached and written in few partitions.
        batch_df.sparkSession.conf.set(MERGE_CACHED_PARTITIONS, "true")
        batch_handler(batch_df, batch_id)

    return (
        create_stream_writer(df, job_name, output_dir, trigger_seconds)
        .foreachBatch(process_batch)
        .start()
    )


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates or fails. Stop it gracefully on Ctrl-C or SIGTERM."""
    interrupted = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not interrupted.is_set() and not query.awaitTermination(timeout=1):
            pass
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
