"""Output management for a job run: tables, snapshots, quarantined rows and the run report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import DataQualityError
from gridtide.sources.locations import Location, new_scratch_folder
from gridtide.sources.snapshots import Snapshot, write_snapshot
from gridtide.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, job: str, output_dir: str | None
) -> Location:
    """Return the location of ``output_dir``, or a new scratch folder if it is None."""
    return (
        new_scratch_folder(spark, job)
        if output_dir is None
        else Location(spark, str(output_dir))
    )


def resolve_stream_folder(
    spark: SparkSession, stream: str, output_dir: str | None
) -> Location:
    """Return the folder for a stream's tables and checkpoint."""
    return resolve_output_folder(spark, stream, output_dir) / "streams" / stream


class JobRun:
    """Context manager for a single job run.

    Tables that persist across runs are stored in ``<output_dir>/tables``. Run-specific output
    goes to a new folder in ``<output_dir>/runs``, where ``report.json`` is written on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_dir: str | None = None,
        fail_on_refusal: bool = False,
    ):
        self.spark = spark
        self.job = job
        self.fail_on_refusal = fail_on_refusal
        self.home = resolve_output_folder(spark, job, output_dir)
        started_at = datetime.now(timezone.utc)
        self.folder = (self.home / "runs").fresh(f"{job}-{started_at:%Y%m%dT%H%M%S}")
        self.figures: dict[str, Any] = {}

    def __enter__(self) -> JobRun:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        report = {"job": self.job, "error": error and str(error), **self.figures}
        (self.folder / "report.json").create_json(report)

    @property
    def is_refused(self) -> bool:
        """Whether the run's output was rejected by ``refuse``."""
        return "refused" in self.figures

    def child(self, job: str) -> JobRun:
        """Create a child run that shares this run's output folder."""
        return JobRun(self.spark, job, self.home.path, self.fail_on_refusal)

    def table(self, name: str, keys: Sequence[str] = (), **options: Any) -> StoredTable:
        """Return a persistent table in the output folder."""
        return StoredTable(self.home / "tables" / name, keys, **options)

    def snapshot(self, name: str, df: DataFrame, **options: Any) -> Snapshot:
        """Write a snapshot of the DataFrame to this run's folder."""
        return write_snapshot(df, self.folder / name, **options)

    def quarantine(self, name: str, rejected_df: DataFrame) -> Snapshot:
        """Quarantine rejected rows with their ``reason`` and report the row count."""
        snapshot = write_snapshot(rejected_df, self.folder / "quarantine" / name)
        self.report(**{f"{name}_quarantined": snapshot.n_rows})
        return snapshot

    def report(self, **metrics: Any) -> None:
        """Log metrics and add them to the run report."""
        logger.info("%s: %s", self.job, metrics)
        self.figures.update(metrics)

    def refuse(self, reason: str) -> None:
        """Mark the output as rejected. Raise if ``fail_on_refusal`` is set, otherwise warn."""
        self.report(refused=reason)
        if self.fail_on_refusal:
            raise DataQualityError(f"{self.job} stored nothing: {reason}")
        logger.warning("%s stored nothing: %s", self.job, reason)
