"""Tests for meter ingestion, using inputs small enough to verify by hand."""

import numpy as np
import pytest

from gridtide.config import DEFAULT_SETTINGS
from gridtide.errors import ConfigError
from gridtide.plans.meter_intake import (
    drop_bad_meters,
    first_files_load,
    meter_csv_parse,
)
from tests.support import (
    at,
    read_latest_report,
    collect_sorted_rows,
    list_run_folders,
    write_tables,
)

SLOTS_PER_WEEK = 7 * 48
THREE_DAY_SETTINGS = DEFAULT_SETTINGS.with_config(
    {"meters": {"span_dates": 3, "group_size": 2, "max_missing_ratio": 0.02}}
)
WEATHER = [(at(1), 5.0, 0.5, 9.0, 180, 3.0, 1000.0, "rain", "wet")]


def slot(index):
    return at(minutes=30 * index)


def exports(meter_id, kwh, slots):
    return [(meter_id, slot(index), str(kwh), "export_1.csv") for index in slots]


@pytest.fixture
def inputs():
    """Return input rows with three usable meters (one missing its first slot) and two to drop."""
    readings = [
        *exports("a", 1, range(144)),
        *exports("b", 2, range(1, 144)),
        *exports("c", 4, range(144)),
        *exports("holes", 8, range(0, 144, 2)),
        *exports("left", 16, range(96)),
        ("a", at(minutes=7), "32", "export_2.csv"),
        ("a", slot(0), "Null", "export_2.csv"),
    ]
    holidays = [(at(24).date(), "one name"), (at(24).date(), "another"), (None, None)]
    return {
        "meter_readings": readings,
        "bank_holidays": holidays,
        "weather_hourly": WEATHER * 2,
    }


def test_drops_meter_with_any_invalid_reading(spark, inputs, tmp_path):
    valid_df = drop_bad_meters(spark, write_tables(spark, tmp_path, **inputs), tmp_path)
    assert {row.meter_id for row in valid_df.collect()} == {"b", "c", "holes", "left"}
    report = read_latest_report(tmp_path, "drop_bad_meters")
    assert (report["meters_dropped"], report["rows_dropped"]) == (1, 146)


def test_file_limit_is_configurable(spark, inputs, tmp_path):
    tables_dir = write_tables(spark, tmp_path, **inputs)
    for n_files, expected_stems in (
        (1, {"export_1"}),
        ("all", {"export_1", "export_2"}),
    ):
        loaded_rows = first_files_load(spark, tables_dir, n_files).collect()
        assert {row.file_stem for row in loaded_rows} == expected_stems
    with pytest.raises(ConfigError, match="n_files"):
        first_files_load(spark, tables_dir, 0)


def test_malformed_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    # The malformed files are synthetic test data.
    timestamp = "2024-03-04 00:00:00"
    lines = [
        "tstp,energy_kwh,meter_id",
        f"{timestamp}, 1.5 ,m",
        "",
        f"{timestamp},1,5,m",
        "noon,1,m",
    ]
    files = [
        ("a.1.csv", at(), "\r\n".join(lines)),
        ("b.csv", at(), f"id,tstp,kwh\nm,{timestamp},1"),
    ]
    parsed_df = meter_csv_parse(
        spark, write_tables(spark, tmp_path, meter_files=files), tmp_path
    )
    assert collect_sorted_rows(parsed_df) == [("a.1.csv", 2, "a", "m", at(), 1.5)]

    [run_folder] = list_run_folders(tmp_path, "meter_csv_parse")
    assert collect_sorted_rows(
        spark.read.parquet(str(run_folder / "quarantine/lines")).drop("line")
    ) == [
        ("a.1.csv", 4, "cell_count"),
        ("a.1.csv", 5, "bad_time"),
        ("b.csv", 2, "missing_columns"),
    ]
