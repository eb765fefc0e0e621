"""Type casting and validation of raw meter exports.

Raw rows have ``meter_id``, ``tstp``, ``energy_kwh`` (a string) and ``file_name``. A *reading* is a
valid raw row with the parsed value in ``kwh``. Duplicates for a meter and timestamp resolve to the
largest value; operators apply that rule in their own aggregation to avoid a separate shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.errors import ConfigError
from gridtide.functions.columns import ColumnOrName, any_null, first_matching_label
from gridtide.functions.numbers import is_number
from gridtide.operators.blocks import (
    ReadingAggregates,
    merge_blocks,
    pack_blocks,
    unpack_blocks,
)
from gridtide.operators.keys import join_lookup
from gridtide.sources.snapshots import materialize

READING_KEY = ("meter_id", "tstp")

# Placeholders that exports use when a meter reported no value.
_MISSING_ENERGY_VALUES = ("", "Null")


def file_stem(file_name: ColumnOrName = "file_name") -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name, ".", 1).alias("file_stem")


def energy_error_conditions(raw_energy: Column) -> dict[str, Column]:
    """Map each rejection reason for an energy value to its condition, least severe first."""
    return {
        "null_energy": raw_energy.isNull()
        | F.trim(raw_energy).isin(*_MISSING_ENERGY_VALUES),
        "not_numeric": ~is_number(raw_energy),
    }


def get_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a meter ID, a timestamp and a finite value, including duplicates."""
    valid_df = raw_df.filter(_is_valid()).withColumnRenamed("energy_kwh", "kwh")
    return valid_df.withColumn("kwh", F.col("kwh").try_cast("double"))


def get_rejected_readings(raw_df: DataFrame) -> DataFrame:
    """Return the rows that ``get_valid_readings`` filters out, with a rejection ``reason``."""
    return raw_df.filter(~_is_valid()).withColumn("reason", _validation_status())


def summarize_validation_by_file(raw_df: DataFrame) -> DataFrame:
    """Return the count and share of rows with each validation status, per file."""
    counts = raw_df.groupBy("file_name", _validation_status().alias("reason")).agg(
        F.count("*").alias("n_rows")
    )
    file_total = F.sum("n_rows").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", F.col("n_rows") / file_total)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the max value, the first file with it and the row count per meter and timestamp."""

    def agg_per_file(aggs: ReadingAggregates) -> Column:
        sort_key = F.struct((-aggs.largest).alias("negated"), "file_name")
        return F.when(
            aggs.n_copies > 0,
            F.struct(sort_key.alias("claim"), aggs.n_copies.alias("n")),
        )

    def agg_across_files(entry: Column) -> Column:
        merged = F.struct(
            F.min(entry["claim"]).alias("claim"), F.sum(entry["n"]).alias("n")
        )
        return F.when(F.sum(entry["n"]) > 0, merged)

    blocks = merge_blocks(
        pack_blocks(readings, agg_per_file, per=["file_name"]), agg_across_files
    )
    return unpack_blocks(blocks).select(
        *READING_KEY,
        (-F.col("value.claim.negated")).alias("kwh"),
        F.col("value.n").alias("n_copies"),
        file_stem("value.claim.file_name"),
    )


def filter_first_files(raw_df: DataFrame, n_files: int | str) -> DataFrame:
    """Return the rows from the first ``n_files`` files by name, or every row for ``"all"``."""
    if n_files == "all":
        return raw_df
    if not isinstance(n_files, int) or n_files < 1:
        raise ConfigError(
            f"n_files must be a positive number or 'all', not {n_files!r}"
        )
    file_names = (
        raw_df.select("file_name").distinct().orderBy("file_name").limit(n_files)
    )
    # Filter on a literal so predicate pushdown can skip the row groups of later files.
    return raw_df.filter(
        F.col("file_name") <= F.lit(file_names.agg(F.max("file_name")).first()[0])
    )


def drop_invalid_meters(raw_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Drop all rows of meters with any invalid energy value, also returning the dropped counts."""
    invalid_meters = materialize(
        raw_df.filter(F.col("meter_id").isNotNull())
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_sent"),
            F.count_if(is_number("energy_kwh")).alias("n_usable"),
        )
        .filter(F.col("n_usable") < F.col("n_sent")),
        n_sent=F.coalesce(F.sum("n_sent"), F.lit(0)),
    )
    filtered_df = join_lookup(
        raw_df, invalid_meters.rows, ["meter_id"], "left_anti", invalid_meters.n_rows
    )
    return filtered_df, {
        "meters_dropped": invalid_meters.n_rows,
        "rows_dropped": invalid_meters.figures["n_sent"],
    }


def _is_valid() -> Column:
    return ~any_null(READING_KEY) & is_number("energy_kwh")


def _validation_status() -> Column:
    status_conditions = {
        "valid": _is_valid(),
        "no_meter": F.col("meter_id").isNull(),
        "no_time": F.col("tstp").isNull(),
        **energy_error_conditions(F.col("energy_kwh")),
    }
    return first_matching_label(status_conditions)
