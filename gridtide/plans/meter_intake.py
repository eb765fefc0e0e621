"""Meter export ingestion: parsing, validation and lookup of raw readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.times import day_of
from gridtide.operators.meter_csv import (
    audit_files,
    parse_lines,
    get_rejected_lines,
    valid_lines,
)
from gridtide.operators.readings import (
    READING_KEY,
    file_stem,
    filter_first_files,
    get_rejected_readings,
    deduplicate_readings,
    get_valid_readings,
    summarize_validation_by_file,
    drop_invalid_meters,
)
from gridtide.sources.runs import JobRun
from gridtide.sources.tables import read_table
from gridtide.threads import run_concurrently

# Meters report under this factory default ID until they are registered.
UNREGISTERED_METER = "MTR00000000"


def meter_csv_parse(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid meter CSV lines into typed readings with their source file and line number.

    Invalid lines are quarantined individually, so a bad file does not block the rest of the load.
    """
    lines_df = parse_lines(read_table(spark, tables_dir, "meter_files"))
    with JobRun(spark, "meter_csv_parse", output_dir) as run:
        run.quarantine("lines", get_rejected_lines(lines_df))
    return valid_lines(lines_df).select(
        "file_name", "line_no", file_stem(), *READING_KEY, "kwh"
    )


def meter_csv_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each meter CSV's valid and invalid line counts and whether it passes a strict load."""
    return audit_files(read_table(spark, tables_dir, "meter_files"))


def meter_readings_clean(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed readings deduplicated by meter and timestamp, and quarantine invalid rows."""
    raw_df = read_table(spark, tables_dir, "meter_readings")
    with JobRun(spark, "meter_readings_clean", output_dir) as run:
        table = run.table("clean_readings", READING_KEY)
        write_result, _ = run_concurrently(
            spark,
            lambda: table.replace(deduplicate_readings(get_valid_readings(raw_df))),
            lambda: run.quarantine("readings", get_rejected_readings(raw_df)),
        )
        run.report(readings_stored=write_result.n_rows)
    return table.read()


def reading_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each export file's valid rows and its rejected rows by reason."""
    return summarize_validation_by_file(read_table(spark, tables_dir, "meter_readings"))


def first_files_load(
    spark: SparkSession, tables_dir: str, n_files: int | str = 20
) -> DataFrame:
    """Load valid rows from the first ``n_files`` exports by name (or ``"all"``) for a trial run."""
    raw_df = filter_first_files(
        read_table(spark, tables_dir, "meter_readings"), n_files
    )
    return get_valid_readings(raw_df).select(file_stem(), *READING_KEY, "kwh")


def meters_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct meters and total rows in each export file, including invalid rows."""
    raw_df = read_table(spark, tables_dir, "meter_readings")
    return raw_df.groupBy("file_name").agg(
        F.count_distinct("meter_id").alias("n_meters"), F.count("*").alias("n_rows")
    )


def drop_bad_meters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return readings from meters with no invalid energy values and report what was dropped."""
    with JobRun(spark, "drop_bad_meters", output_dir) as run:
        clean_df, drop_stats = drop_invalid_meters(
            read_table(spark, tables_dir, "meter_readings")
        )
        run.report(**drop_stats)
    return get_valid_readings(clean_df).select(*READING_KEY, "kwh")


def meter_day_lookup(
    spark: SparkSession,
    tables_dir: str,
    meter_id: str = UNREGISTERED_METER,
    day: date | str = "2021-06-15",
) -> DataFrame:
    """Return all valid readings for one meter and day, with their source file."""
    df = read_table(spark, tables_dir, "meter_readings")
    day_df = df.filter(
        (F.col("meter_id") == meter_id) & (day_of("tstp") == day_of(F.lit(day)))
    )
    return get_valid_readings(day_df)
