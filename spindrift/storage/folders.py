"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system's scheme and host."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def matches_anything(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or directory."""
        return bool(self._files.globStatus(self._location))

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with the prefix, with the prefix removed."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(name, json.dumps(document, indent=2).encode())

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def new_atomically(self, name: str, unwrap: bool = False) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory, then publish it atomically under the given name.

        On failure, the staging directory is deleted. An existing target is never overwritten. If
        unwrap is set and Spark wrote a single part file, only that file is published.
        """
        staging_dir = OwnFolder(self, "_draft")
        try:
            yield staging_dir
            parts = staging_dir.names("part-") if unwrap else []
            staging_dir.move_to(
                self / name, f"part-{parts[0]}" if len(parts) == 1 else None
            )
        except BaseException:
            staging_dir.discard()
            raise


class OwnFolder(Folder):
    """A uniquely named directory created on instantiation; the only kind that can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def move_to(self, target: Folder, file_name: str | None = None) -> None:
        """Move the directory, or move one file and delete the rest. Fail if the target exists."""
        source = self / file_name if file_name else self
        if target.exists() or not self._files.rename(
            source._location, target._location
        ):
            raise FileExistsError(f"another writer has published {target.path}")
        if file_name:
            self.discard()
        self.path, self._location = target.path, target._location

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._location)
