"""File-based output tables with atomic commits.

A table is a list of snapshots (parts): a full load followed by deltas. The latest commit log entry
lists them, so partial writes are never visible and upsert cost scales with the rows upserted.
Files are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.errors import DataQualityError
from gridtide.operators.keys import keep_last
from gridtide.sources.locations import CommitLog, Location
from gridtide.sources.snapshots import Snapshot, read_files, write_snapshot
from gridtide.sources.tables import create_small_df
from gridtide.tuning import broadcast_rows, get_shuffle_partitions, estimate_task_count

_MAX_PARTS = 8
_MAX_WRITE_AMPLIFICATION = 32
_MIN_WRITE_ROWS = 10_000


class StoredTable:
    """A merge-on-read table that supports a single writer and concurrent readers.

    Args:
        folder: Table location, created on the first write.
        keys: Non-null primary key columns. Without keys, upserts only append.
        prefer: Precedence columns; the row version with the highest values is kept. If omitted,
            or on ties, the last write wins.
        schema: Schema of the empty DataFrame that ``read`` returns before the first write.
        file_format: ``parquet``, ``json`` or ``csv``.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str] = (),
        *,
        prefer: Sequence[str] = (),
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.keys = list(keys)
        self.prefer = list(prefer)
        self._schema = schema
        self._file_format = file_format
        self._journal = CommitLog(folder / "journal")

    @classmethod
    def open(cls, folder: Location) -> StoredTable:
        """Open an existing table using the layout recorded in its latest commit."""
        _, entry = cls(folder)._current()
        if entry is None:
            raise FileNotFoundError(f"No table is stored in {folder.path}")
        layout = entry["layout"]
        return cls(
            folder, **{name: layout[name] for name in ("keys", "prefer", "file_format")}
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.length() > 0

    def last_tag(self) -> int | None:
        """Return the latest commit's tag, so a retry can detect that it already committed."""
        _, entry = self._current()
        return entry and entry["tag"]

    def read(self) -> DataFrame:
        """Read the current table version. Later commits do not affect the returned DataFrame."""
        _, entry = self._current()
        if entry is not None:
            return self._combine(entry["parts"], StructType.fromJson(entry["schema"]))
        if self._schema is None:
            raise FileNotFoundError(f"No table is stored in {self.folder.path}")
        return create_small_df(self.folder.spark, [], self._schema)

    def stage(self, rows: DataFrame, **metrics: Column) -> Snapshot:
        """Write rows without committing them. Rows must be unique by key."""
        folder = self.folder.fresh("part")
        return write_snapshot(rows, folder, file_format=self._file_format, **metrics)

    def replace(self, rows: DataFrame | Snapshot, tag: int | None = None) -> Snapshot:
        """Replace the table contents with a DataFrame or staged snapshot."""
        version = self._journal.length()
        staged = rows if isinstance(rows, Snapshot) else self.stage(rows)
        self._commit(version, [_part_metadata(staged)], staged.rows.schema, tag)
        return staged

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            staged = self.stage(rows)
            self._commit(0, [_part_metadata(staged)], staged.rows.schema, tag=None)

    def upsert(self, rows: DataFrame | Snapshot, tag: int | None = None) -> Snapshot:
        """Upsert a DataFrame or staged snapshot. Rows must be unique by key."""
        version, entry = self._current()
        staged = rows if isinstance(rows, Snapshot) else self.stage(rows)
        schema = StructType.fromJson(entry["schema"]) if entry else staged.rows.schema
        if _column_types(staged.rows.schema) != _column_types(schema):
            raise DataQualityError(
                f"{self.folder.path} has the columns {_column_types(schema)}, "
                f"but the new rows have {_column_types(staged.rows.schema)}"
            )
        parts = entry["parts"] if entry else []
        if staged.n_rows or not parts:
            parts = self._fold([*parts, _part_metadata(staged)], schema)
        self._commit(version, parts, schema, tag)
        return staged

    def compact(self) -> Snapshot:
        """Rewrite the table as a single snapshot, which any tool can read as plain files."""
        version, entry = self._current()
        staged = self.stage(self.read())
        self._commit(
            version,
            [_part_metadata(staged)],
            staged.rows.schema,
            entry and entry["tag"],
        )
        return staged

    def _current(self) -> tuple[int, dict | None]:
        version = self._journal.length()
        return version, self._journal.entry(version) if version else None

    def _commit(
        self, version: int, parts: list[dict], schema: StructType, tag: int | None
    ) -> None:
        layout = {
            "keys": self.keys,
            "prefer": self.prefer,
            "file_format": self._file_format,
        }
        entry = {
            "parts": parts,
            "schema": schema.jsonValue(),
            "layout": layout,
            "tag": tag,
        }
        self._journal.append(entry, after=version)

    def _fold(self, parts: list[dict], schema: StructType) -> list[dict]:
        """Compact the most recent parts when the part count exceeds ``_MAX_PARTS``.

        A part is merged with all later parts once their total row count reaches its own, unless
        that would exceed the write amplification limit. Larger merges are left to ``compact``.
        """
        sizes = [part["n_rows"] for part in parts]
        max_rewrite_rows = _MAX_WRITE_AMPLIFICATION * max(sizes[-1], _MIN_WRITE_ROWS)
        for start, size in enumerate(sizes[:-1] if len(parts) > _MAX_PARTS else []):
            if 2 * size <= sum(sizes[start:]) <= max_rewrite_rows:
                return [
                    *parts[:start],
                    _part_metadata(self.stage(self._combine(parts[start:], schema))),
                ]
        return parts

    def _combine(self, parts: list[dict], schema: StructType) -> DataFrame:
        """Merge parts into one row per key. Small deltas are applied without shuffling the base."""
        part_dfs = [
            read_files(self.folder / p["name"], schema, self._file_format)
            for p in parts
        ]
        if len(part_dfs) == 1 or not self.keys:
            return reduce(DataFrame.unionByName, part_dfs)

        base_df, *delta_dfs = (
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        )
        delta_df = reduce(DataFrame.unionByName, delta_dfs)
        order = [*self.prefer, "_part"]
        spark = self.folder.spark
        sizes = [part["n_rows"] for part in parts]
        if sum(sizes[1:]) > broadcast_rows(spark):
            # Keys are unique within each part, so map-side aggregation would not remove any rows.
            n_partitions = max(
                estimate_task_count(spark, sum(sizes)), get_shuffle_partitions(spark)
            )
            versions_df = base_df.unionByName(delta_df).repartition(
                n_partitions, *self.keys
            )
            return keep_last(versions_df, self.keys, order).select(schema.names)

        changed_keys_df = F.broadcast(delta_df.select(self.keys))
        if self.prefer:
            delta_df = delta_df.unionByName(
                base_df.join(changed_keys_df, self.keys, "left_semi")
            )
        unchanged_df = base_df.join(changed_keys_df, self.keys, "left_anti")
        return unchanged_df.unionByName(keep_last(delta_df, self.keys, order)).select(
            schema.names
        )


def _part_metadata(staged: Snapshot) -> dict:
    return {"name": staged.folder.name, "n_rows": staged.n_rows}


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
