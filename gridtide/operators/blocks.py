"""Pack readings into six-hour blocks for aggregations that must count each timestamp once.

Deduplicating with ``groupBy(meter, time)`` shuffles nearly every reading. Packing twelve half-hour
slots into a row gives the same result with a twelfth of the rows, and the row size stays fixed
regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import HALF_HOUR, shift_time

BLOCK_HOURS = 6

_SLOTS = range(2 * BLOCK_HOURS)
_BLOCK_KEY = ("meter_id", "block", "stray_time")


class ReadingAggregates(NamedTuple):
    """Aggregates of a meter's readings for one timestamp."""

    largest: Column
    smallest: Column
    n_copies: Column


def block_start() -> Column:
    """Return the start time of the block containing a reading."""
    return F.window("tstp", f"{BLOCK_HOURS} hours").start


def pack_blocks(
    readings: DataFrame,
    value_fn: Callable[[ReadingAggregates], Column] = attrgetter("largest"),
    per: Sequence[str] = (),
) -> DataFrame:
    """Group readings by meter and ``block`` start, with one ``values`` entry per half hour.

    A timestamp not aligned to a half hour gets its own row, identified by ``stray_time``.

    Args:
        readings: Valid readings, including duplicates.
        value_fn: Builds the entry for one timestamp, which must be null if it has no readings.
        per: Additional grouping columns.
    """

    def aggregate_slot(n: int) -> ReadingAggregates:
        aggregates = ("max", "min", "count")
        return ReadingAggregates(
            *(F.expr(f"{name}(kwh) FILTER (WHERE slot = {n})") for name in aggregates)
        )

    slot = F.hour("tstp") % BLOCK_HOURS * 2 + (F.minute("tstp") >= 30).cast("int")
    return (
        readings.withColumn("block", block_start())
        .withColumn("slot_start", F.window("tstp", "30 minutes").start)
        .withColumns({"slot": slot, "stray_time": F.nullif("tstp", "slot_start")})
        .groupBy(*_BLOCK_KEY, *per)
        .agg(F.array(*(value_fn(aggregate_slot(n)) for n in _SLOTS)).alias("values"))
    )


def merge_blocks(
    blocks: DataFrame, agg_fn: Callable[[Column], Column] = F.max
) -> DataFrame:
    """Merge separately packed blocks by aggregating their values element-wise."""
    values = (agg_fn(F.col("values")[n]) for n in _SLOTS)
    return blocks.groupBy(*_BLOCK_KEY).agg(F.array(*values).alias("values"))


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-null entry, with ``meter_id``, ``tstp`` and ``value``."""
    timestamp = F.coalesce("stray_time", shift_time("block", F.col("slot"), HALF_HOUR))
    return (
        blocks.select(*_BLOCK_KEY, F.posexplode("values").alias("slot", "value"))
        .filter(F.col("value").isNotNull())
        .select("meter_id", timestamp.alias("tstp"), "value")
    )
