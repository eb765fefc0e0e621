"""Parsing of meter CSV files with per-file headers.

Spark's CSV reader applies one column order to all files and does not track line numbers, so the
text is split with array functions instead. Fields are assumed to be unquoted. Each input row holds
a whole file, which suits resent files; bulk exports go through ``read_meter_exports``, which
splits them across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.columns import all_of, first_matching_label
from gridtide.functions.numbers import parse_number
from gridtide.functions.times import parse_plain_time
from gridtide.operators.keys import keep_last
from gridtide.operators.readings import READING_KEY, energy_error_conditions

# For each meter and timestamp, keep the most recently received line; break ties by larger value.
RESEND_DEDUP_ORDER = ("received_at", "kwh")

_HEADER_NAMES = ("meter_id", "tstp", "energy_kwh")
_LINE_END = r"\r?\n"


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, with a rejection ``reason`` if it is invalid."""
    return _explode_lines(files).filter("is_data").drop("is_data", "has_columns")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines.filter(F.col("reason").isNull()).drop("reason", "line")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, source location and rejection ``reason``."""
    rejected = lines.filter(F.col("reason").isNotNull())
    return rejected.select("file_name", "line_no", "line", "reason")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the last valid line per meter and timestamp, ordered by ``RESEND_DEDUP_ORDER``."""
    readings = valid_lines(lines).select(*READING_KEY, "kwh", "received_at")
    return keep_last(readings, READING_KEY, RESEND_DEDUP_ORDER)


def audit_files(files: DataFrame) -> DataFrame:
    """Return line counts and a load ``verdict`` per file, tolerating only missing energy values."""
    is_data = F.col("is_data")
    reason = F.col("reason")
    counts = (
        _explode_lines(files)
        .groupBy("file_name", "has_columns")
        .agg(
            F.count_if(is_data).alias("n_lines"),
            F.count_if(is_data & reason.isNull()).alias("n_valid"),
            F.count_if(is_data & (reason == "null_energy")).alias("n_null"),
            F.count_if(is_data & (reason != "null_energy")).alias("n_bad"),
        )
    )
    error_conditions = {
        "empty": F.col("n_lines") == 0,
        "missing_columns": ~F.col("has_columns"),
        "skipped": F.col("n_bad") > 0,
    }
    return counts.withColumn(
        "verdict", first_matching_label(error_conditions, "loaded")
    ).drop("has_columns")


def _explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, including headers and blanks, so empty files still have a row."""
    first_line = F.split("content", _LINE_END, 2)[0]
    header = F.transform(F.split(first_line, ","), lambda name: F.trim(name))
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines = (
        files.withColumn("header", header)
        .withColumn("layout", _parse_header(F.col("header")))
        .select(
            *passthrough_cols, "layout", F.posexplode(F.split("content", _LINE_END))
        )
        .withColumn("cells", F.split("col", ","))
    )
    meter_id, timestamp, energy = (
        F.trim(F.get("cells", F.col("layout")[name])) for name in _HEADER_NAMES
    )
    has_columns = all_of(F.col("layout")[name] >= 0 for name in _HEADER_NAMES)
    error_conditions = {
        "missing_columns": ~has_columns,
        "cell_count": F.size("cells") != F.col("layout.width"),
        "no_meter": meter_id == "",
        "bad_time": parse_plain_time(timestamp).isNull(),
        **energy_error_conditions(energy),
    }
    return lines.select(
        *passthrough_cols,
        (F.col("pos") + 1).alias("line_no"),
        F.col("col").alias("line"),
        meter_id.alias("meter_id"),
        parse_plain_time(timestamp).alias("tstp"),
        parse_number(energy).alias("kwh"),
        first_matching_label(error_conditions).alias("reason"),
        ((F.col("pos") > 0) & (F.col("col") != "")).alias("is_data"),
        has_columns.alias("has_columns"),
    )


def _parse_header(header: Column) -> Column:
    """Return a struct of the column count and each required column's index (-1 if missing)."""
    indexes = (
        (F.array_position(header, n) - 1).cast("int").alias(n) for n in _HEADER_NAMES
    )
    return F.struct(F.size(header).alias("width"), *indexes)
