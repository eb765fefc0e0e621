"""Immutable DataFrame snapshots, with metrics collected during the write."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.sources.locations import Location, new_step_folder

# Text formats write timestamps with only millisecond precision by default.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame backed by written files, with its folder and write metrics."""

    rows: DataFrame
    folder: Location
    figures: dict[str, Any]

    @property
    def n_rows(self) -> int:
        """The number of rows written."""
        return self.figures["n_rows"]


def read_files(
    folder: Location, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a snapshot folder with an explicit schema."""
    reader = folder.spark.read.schema(schema).options(**_FORMAT_OPTIONS[file_format])
    return reader.load(folder.path, format=file_format)


def write_snapshot(
    rows: DataFrame,
    folder: Location,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **figures: Column,
) -> Snapshot:
    """Write rows to a new folder, computing the aggregates in ``figures`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in figures.items()]
    observed_df = rows.observe(observation, F.count("*").alias("n_rows"), *aggregates)
    writer = observed_df.write.options(**_FORMAT_OPTIONS[file_format])
    writer.save(folder.path, format=file_format, partitionBy=partition_by)
    written_df = read_files(folder, rows.schema, file_format)
    return Snapshot(written_df, folder, observation.get)


def write_buckets(
    rows: DataFrame, folder: Location, key: str, n_buckets: int
) -> DataFrame:
    """Write rows to a new Parquet folder, bucketed by ``key``, and read them back.

    The input should have no hot keys. Spark keeps bucketing metadata only in its catalog, so the
    folder is registered as an external table for the duration of this call.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    spark = rows.sparkSession
    table_name = f"gridtide_{uuid.uuid4().hex}"
    n_buckets = min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=folder.qualified)
    try:
        if folder.names():
            return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")

    # Empty buckets produce no files, so write an empty Parquet file to preserve the schema.
    rows.limit(0).write.parquet(folder.path, mode="append")
    return spark.read.parquet(folder.path)


def materialize(rows: DataFrame, **figures: Column) -> Snapshot:
    """Materialize rows in the shared scratch folder so they survive executor loss."""
    return write_snapshot(rows, new_step_folder(rows.sparkSession), **figures)
