"""Shared infrastructure for streaming jobs.

Arbitrarily late data must be processed, so no watermark could ever evict state from Spark's state
store. State is kept in files instead, and each micro-batch reads only the affected days and
series. Every step is idempotent, so restarting from the checkpoint gives exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridtide.functions.times import day_of
from gridtide.operators.keys import keep_last_by_series
from gridtide.sources.locations import Location, transient_steps
from gridtide.sources.snapshots import Snapshot, materialize
from gridtide.sources.stored import StoredTable
from gridtide.tuning import get_shuffle_partitions, estimate_task_count

_ROWS_WORTH_A_FILE = 100_000


class LiveTable(ABC):
    """Base class for a result maintained by a stream, with tables and checkpoint in one folder."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: int) -> None:
        """Process a micro-batch. A restart may replay the last one with the same tag (batch ID)."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def follow(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            source.writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def run(self, source: DataFrame, every: str | None = None) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        self.follow(source, every).awaitTermination()
        return self.read()

    def table(self, name: str, keys: Sequence[str] = (), **options: Any) -> StoredTable:
        """Return a table in this stream's folder."""
        return StoredTable(self.folder / name, keys, **options)

    def quarantine(self, rows: DataFrame, tag: int) -> None:
        """Idempotently append a batch's rejected rows to the ``quarantine`` table."""
        table = self.table("quarantine")
        if table.last_tag() != tag:
            table.upsert(rows, tag)

    def _take_in(self, batch_df: DataFrame, tag: int) -> None:
        with transient_steps():
            self.apply(batch_df, tag)


class DayLog:
    """A Parquet log partitioned by day, so a batch lists and reads only the partitions it needs.

    The log is append-only. A batch replayed after a restart may be fully or partially
    duplicated, so readers must tolerate duplicates.

    Args:
        folder: Root folder of the log.
        time_col: The column from which the ``day`` partition is derived.
        keys: Optional deduplication keys. The row with the highest ``id`` is kept for each key.
    """

    def __init__(self, folder: Location, time_col: str, keys: Sequence[str] = ()):
        self.folder = folder
        self._time = time_col
        self._keys = keys

    def stage(self, rows: DataFrame, *, is_unique: bool = False) -> Snapshot:
        """Materialize a batch with its ``day`` column, without appending it to the log.

        Deduplication scans the input twice. Set ``is_unique`` to skip it when keys are unique.
        """
        df = (rows if is_unique else self._winners(rows)).withColumn(
            "day", day_of(self._time)
        )
        return materialize(df, days=F.collect_set(F.col("day").cast("string")))

    def add(self, staged: Snapshot) -> None:
        """Append a staged batch, balancing rows across tasks so skewed days span several files.

        Each file has a fixed overhead, so small batches covering many days are parallelized too.
        """
        n_files = len(staged.figures["days"]) + staged.n_rows // _ROWS_WORTH_A_FILE
        spark = self.folder.spark
        n_partitions = max(
            min(n_files, get_shuffle_partitions(spark)),
            estimate_task_count(spark, staged.n_rows),
        )
        df = staged.rows.repartitionByRange(
            n_partitions, "day", F.xxhash64(*staged.rows.columns)
        )
        df.write.parquet(self.folder.path, mode="append", partitionBy="day")

    def on_days_of(
        self, staged: Snapshot, *other_batches: Snapshot, where: Column | None = None
    ) -> DataFrame:
        """Read the day partitions affected by this log's staged batch or other logs' batches."""
        days = {
            day for batch in (staged, *other_batches) for day in batch.figures["days"]
        }
        folders = (self.folder / f"day={day}" for day in sorted(days))
        paths = [folder.path for folder in folders if folder.exists()]
        rows = self._read(staged.rows.schema, paths) if paths else staged.rows.limit(0)
        return self._winners(rows if where is None else rows.filter(where))

    def on_all_days(self, schema: StructType) -> DataFrame:
        """Read all partitions, deduplicating if keys are set. Requires a prior call to ``add``."""
        return self._winners(self.all_versions(schema))

    def all_versions(self, schema: StructType) -> DataFrame:
        """Read all partitions, leaving the caller to drop duplicate and superseded rows."""
        return self._read(schema, [self.folder.path])

    def _read(self, schema: StructType, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return keep_last_by_series(rows, self._keys, ["id"]) if self._keys else rows
