"""Task-local priority queues of Arrow batches that spill from memory to files.

Spill files are written once and read by byte range, so any PyArrow file system can store them.
They are scoped to one task attempt; if the executor is lost, the retry writes its own.
"""

import heapq
import itertools
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs

from spindrift.llm.common.arrays import get_run_offsets


class Spool:
    """The memory budget and temporary spill directory shared by all queues in a task."""

    def __init__(self, parent_uri: str, memory_bytes: int):
        self._parent_uri = parent_uri
        self._room = memory_bytes
        self._resident: dict[_Run, int] = {}
        self._numbers = itertools.count()
        self.spilled_bytes = 0

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *_: object) -> None:
        if self.spilled_bytes:
            filesystem, spill_dir = self._own_folder
            filesystem.delete_dir(spill_dir)

    @cached_property
    def _own_folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, parent_dir = fs.FileSystem.from_uri(
            self._parent_uri.replace("s3a://", "s3://")
        )
        spill_dir = f"{parent_dir}/spool-{uuid.uuid4().hex}"
        filesystem.create_dir(spill_dir)
        return filesystem, spill_dir

    def admit(self, run: "_Run", size_bytes: int) -> None:
        """Register a new run, then spill the oldest runs until memory use is within budget."""
        self._resident[run] = size_bytes
        self._room -= size_bytes
        while self._room < 0:
            filesystem, spill_dir = self._own_folder
            oldest_run = next(iter(self._resident))
            self.spilled_bytes += self._resident[oldest_run]
            oldest_run.write(filesystem, f"{spill_dir}/{next(self._numbers)}")
            self.release(oldest_run)

    def release(self, run: "_Run") -> None:
        self._room += self._resident.pop(run)


class _Run:
    """The rows from one push, sliced by priority. Storage is freed only once all are popped."""

    def __init__(
        self, spool: Spool, batch: pa.RecordBatch, slices: dict[int, tuple[int, int]]
    ):
        self._spool = spool
        self._batch = batch
        self._schema = batch.schema
        self._slices = slices
        spool.admit(self, batch.get_total_buffer_size())

    def write(self, filesystem: fs.FileSystem, path: str) -> None:
        with filesystem.open_output_stream(path) as file:
            for priority, row_slice in self._slices.items():
                serialised = self._batch.slice(*row_slice).serialize()
                self._slices[priority] = serialised.size, file.tell()
                file.write(serialised)
        self._batch, self._files, self._path = None, filesystem, path

    def read(self, priority: int) -> pa.RecordBatch:
        if self._batch is not None:
            return self._batch.slice(*self._slices[priority])
        with self._files.open_input_file(self._path) as file:
            return pa.ipc.read_record_batch(
                file.read_at(*self._slices[priority]), self._schema
            )

    def pop(self, priority: int) -> pa.RecordBatch:
        batch = self.read(priority)
        del self._slices[priority]
        if not self._slices and self._batch is None:
            self._files.delete_file(self._path)
        elif not self._slices:
            self._spool.release(self)
        return batch


class BucketQueue:
    """A bucket queue that pops rows in ascending priority order, FIFO within each priority."""

    def __init__(self, spool: Spool):
        self._spool = spool
        self._buckets: dict[int, deque[_Run]] = {}
        self._priorities: list[int] = []

    def append(self, priority: int, batch: pa.RecordBatch) -> None:
        """Push a batch whose rows all have the same priority."""
        self._add(batch, {priority: (0, len(batch))})

    def push(self, priorities: np.ndarray, batch: pa.RecordBatch) -> None:
        """Push a batch with per-row priorities."""
        if (priorities[1:] < priorities[:-1]).any():
            order = stable_argsort(priorities)
            priorities = priorities[order]
            batch = batch.take(order)
        offsets = get_run_offsets(priorities)
        slices = zip(offsets.tolist(), np.diff(offsets).tolist())
        self._add(batch, dict(zip(priorities[offsets[:-1]].tolist(), slices)))

    def _add(self, batch: pa.RecordBatch, slices: dict[int, tuple[int, int]]) -> None:
        if not len(batch):
            return
        run = _Run(self._spool, batch, slices)
        for priority in slices:
            if priority not in self._buckets:
                self._buckets[priority] = deque()
                heapq.heappush(self._priorities, priority)
            self._buckets[priority].append(run)

    def peek(self, priority: int) -> pa.RecordBatch:
        """Return all rows with the given priority without removing them."""
        return _concat_batches([run.read(priority) for run in self._buckets[priority]])

    def lowest(self) -> int | None:
        return self._priorities[0] if self._priorities else None

    def pop(self, about_rows: float = np.inf) -> pa.RecordBatch:
        """Pop the rows with the lowest priority, stopping early once about_rows is reached."""
        priority = self._priorities[0]
        batches = []
        num_rows = 0
        bucket = self._buckets[priority]
        while bucket and num_rows < about_rows:
            batches.append(bucket.popleft().pop(priority))
            num_rows += len(batches[-1])
        if not bucket:
            del self._buckets[heapq.heappop(self._priorities)]
        return _concat_batches(batches)

    def drain(self, about_rows: float = np.inf) -> Iterator[tuple[int, pa.RecordBatch]]:
        while (priority := self.lowest()) is not None:
            yield priority, self.pop(about_rows)


def stable_argsort(priorities: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting to the narrowest dtype so NumPy can use radix sort."""
    shifted = priorities - priorities.min(initial=0)
    return np.argsort(
        shifted.astype(np.min_scalar_type(shifted.max(initial=0))), kind="stable"
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly batch_size rows. The last batch may be smaller."""
    pending, num_rows = [], 0
    for batch in batches:
        while num_rows + len(batch) >= batch_size:
            yield pa.concat_batches([*pending, batch[: batch_size - num_rows]])
            batch = batch[batch_size - num_rows :]
            pending = []
            num_rows = 0
        pending.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
