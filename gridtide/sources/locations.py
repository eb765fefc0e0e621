"""Path utilities for Hadoop-compatible file systems and the cluster's shared scratch folder."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from gridtide.errors import ConcurrentWriteError, ConfigError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_STEP_FOLDERS: ContextVar[list[Location]] = ContextVar("step_folders")


@dataclass(frozen=True)
class Location:
    """A file or folder path. Direct reads and writes are for small JSON documents only."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path with the given name prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self) -> Any:
        """Read and parse the file as JSON."""
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        """Atomically create a JSON file, failing if the path already exists."""
        file_system, path = self._hadoop()
        temp_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, default=str).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise ConcurrentWriteError(
                f"{self.path} was already written by someone else"
            )

    def _hadoop(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch path under the cluster's shared checkpoint directory.

    If no checkpoint directory is configured, only local mode falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ConfigError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gridtide-"))
        checkpoint_dir = context.getCheckpointDir()
    return (Location(spark, checkpoint_dir) / "gridtide").fresh(prefix)


def new_step_folder(spark: SparkSession) -> Location:
    """Return a scratch path for an intermediate result, cleaned up by ``transient_steps``."""
    folder = new_scratch_folder(spark, "step")
    _STEP_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def transient_steps() -> Iterator[None]:
    """Delete only the step folders created within this context when it exits, even on error.

    DataFrames backed by them become unreadable, so write any results before exiting.
    """
    token = _STEP_FOLDERS.set(step_folders := [])
    try:
        yield
    finally:
        _STEP_FOLDERS.reset(token)
        for folder in step_folders:
            file_system, path = folder._hadoop()
            file_system.delete(path, True)


class CommitLog:
    """A log of JSON files numbered from 1. Appending an entry is the atomic step of a commit."""

    def __init__(self, folder: Location):
        self._folder = folder

    def length(self) -> int:
        """Return the entry count, using binary search to avoid listing a large log."""
        low, high = 0, 1
        while self._file(high).is_file():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._file(mid).is_file():
                low = mid
            else:
                high = mid
        return low

    def entry(self, version: int) -> dict:
        """Return the entry for the given version."""
        return self._file(version).read_json()

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [self.entry(version) for version in range(1, self.length() + 1)]

    def append(self, entry: dict, after: int | None = None) -> int:
        """Append an entry and return its version.

        For optimistic concurrency control, pass the last seen version as ``after``. The append
        then fails if the log has grown since.
        """
        version = (self.length() if after is None else after) + 1
        self._file(version).create_json(entry)
        return version

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"
