"""Helpers for applying Python functions to text in size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.functions.columns import ColumnOrName, column

_SLICE_BYTES = 1 << 19
_MAX_SLICE_ROWS = 4096
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Arrow batch size limit, unless the session already sets one.

    With the 64 MB default, each task holds several times that amount, all of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_KEY, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_KEY)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[list[pa.Array], list[bytes]]]:
    """Yield (other columns, texts) slices of batches whose last column is ``encode_utf8`` output.

    A slice holds up to ``n_bytes`` of text or a single longer text, so working arrays stay small.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64
        )
        start_row = 0
        while start_row < len(end_offsets):
            max_offset = n_bytes + (end_offsets[start_row - 1] if start_row else 0)
            n_within_limit = (
                int(np.searchsorted(end_offsets, max_offset, "right")) - start_row
            )
            n_rows = min(max(n_within_limit, 1), _MAX_SLICE_ROWS)
            *other_columns, texts = batch.slice(start_row, n_rows).columns
            yield other_columns, texts.to_pylist()
            start_row += n_rows
            # Arrow's pool retains freed memory, and Python workers are reused in later stages.
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    new_fields_ddl: str,
    keep: Sequence[ColumnOrName] = ("doc_id",),
    text: ColumnOrName = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed columns declared in ``new_fields_ddl``.

    ``func`` receives a slice of UTF-8 encoded texts and returns one tuple of new values per text.
    """
    new_fields = StructType.fromDDL(new_fields_ddl)
    arrow_types = to_arrow_schema(new_fields).types
    schema = StructType([*df.select(*keep).schema, *new_fields])
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_slices(batches, slice_bytes):
            new_columns = zip(*func(texts), strict=True)
            yield pa.record_batch(
                [*passthrough, *map(pa.array, new_columns, arrow_types)], names
            )

    return df.select(*keep, encode_utf8(text).alias("_text")).mapInArrow(
        map_batches, schema
    )
