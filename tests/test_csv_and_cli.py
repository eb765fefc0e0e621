"""Tests for CSV ingestion and the CLI. The malformed values are synthetic test data."""

import gzip
import json
import os
from unittest import mock

import pytest

from gridtide.cli import main
from gridtide.errors import ConfigError, MissingColumnsError
from gridtide.jobs.csv_import import import_csv
from gridtide.plans.history_quality import sample_series
from gridtide.plans.meter_load import weather_hourly_fill
from gridtide.sources import csv_files
from gridtide.sources.csv_files import (
    read_hourly_file,
    read_meter_exports,
    read_meter_files,
)
from gridtide.sources.locations import Location
from gridtide.sources.snapshots import write_snapshot
from tests.support import at, collect_sorted_rows, session_settings, table


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return path


def test_exports_keep_malformed_rows_and_are_read_in_filename_order(spark, tmp_path):
    write_lines(tmp_path / "e_2.csv", "id,time,kWh", "c,2024-03-04 00:00:00,3")
    padded_line = "a,2024-03-04 00:30:00.0000000, 1 "
    write_lines(tmp_path / "e_10.csv", "id,time,kWh", padded_line, "b,x,Null")
    assert collect_sorted_rows(read_meter_exports(spark, tmp_path, n_files=1)) == [
        ("a", at(0, 30), " 1 ", "e_10.csv"),
        ("b", None, "Null", "e_10.csv"),
    ]
    assert read_meter_exports(spark, tmp_path).count() == 3


def test_exports_use_per_file_headers_and_utc_timestamps(spark, tmp_path):
    times = [
        "2024-03-04 05:30:00+05:30",
        "2024-03-03T23:00:00.000-0100",
        "2024-03-04T00:00Z",
    ]
    write_lines(
        tmp_path / "a.csv", "LCLid,tstp,energy(kWh/hh)", *(f'"",{t},1' for t in times)
    )
    write_lines(
        tmp_path / "b.csv", "energy_kwh,note,tstp,meter_id", *[f"0.5,,{at()},1001"] * 40
    )
    write_lines(tmp_path / "c.csv", "", "meter_id,tstp,energy_kwh", f",{at()},")
    write_lines(tmp_path / "empty.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        assert collect_sorted_rows(read_meter_exports(spark, tmp_path)) == [
            (None, at(), None, "c.csv"),
            *[("", at(), "1", "a.csv")] * 3,
            *[("1001", at(), "0.5", "b.csv")] * 40,
        ]


@pytest.mark.parametrize("header", ["who,tstp,kwh", "id,meter_id,tstp,kwh"])
def test_rejects_export_with_missing_or_ambiguous_columns(spark, tmp_path, header):
    write_lines(tmp_path / "unclear.csv", header, f"m,{at()},1")
    with pytest.raises(MissingColumnsError, match="unclear.csv"):
        read_meter_exports(spark, tmp_path)


def test_detects_headers_without_sorting_lines(spark, tmp_path, capsys):
    text = f"kwh,tstp,id\n1,{at()},m\n2,{at()},energy centre"
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    with mock.patch.object(
        csv_files, "materialize", wraps=csv_files.materialize
    ) as materialize_spy:
        readings_df = read_meter_exports(spark, tmp_path)
    assert collect_sorted_rows(readings_df, "meter_id", "energy_kwh") == [
        ("energy centre", "2"),
        ("m", "1"),
    ]
    materialize_spy.call_args.args[0].explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort")[2]

    write_lines(tmp_path / "late_header.csv", f"m,{at()},1", "id,tstp,kwh")
    with pytest.raises(MissingColumnsError, match="late_header.csv"):
        read_meter_exports(spark, tmp_path)


def test_imported_load_without_ids_deduplicates_to_last_valid_row(spark, tmp_path):
    write_lines(
        tmp_path / "in/1.csv", "unique_id,ds,y", f"007,{at()},9", f"007,{at(1)},2"
    )
    corrections = [f"007,{at()},8", f"007,{at()},1", f"007,{at(1)},Null"]
    write_lines(tmp_path / "in/2.csv", "unique_id,ds,y", *corrections)
    import_csv(spark, tmp_path / "in", tmp_path, "load_history")
    assert collect_sorted_rows(sample_series(spark, tmp_path)) == [
        ("007", at(), 1.0),
        ("007", at(1), 2.0),
    ]


def test_csv_snapshot_round_trips(spark, tmp_path):
    rows = [
        (5, "", at(0, 0, 1e-6), 0.1, 1, None, 0.5, 3),
        (6, None, at(1), None, 0, 2.0, 0.5, 3),
    ]
    snapshot_dir = Location(spark, str(tmp_path / "snapshot"))
    write_snapshot(table(spark, "load_history", rows), snapshot_dir, file_format="csv")
    assert (
        collect_sorted_rows(
            import_csv(spark, snapshot_dir.path, tmp_path, "load_history")
        )
        == rows
    )


def test_non_numeric_weather_values_are_filled_like_nulls(spark, tmp_path):
    lines = [f"{at()},4,1,sun", f"{at(1)},Null,Null,rain", f"{at(2)},6.5,3,sun"]
    path = write_lines(tmp_path / "w.csv", "time,temperature,dew_point,icon", *lines)
    import_csv(spark, path, tmp_path, "weather_hourly")
    filled = collect_sorted_rows(
        weather_hourly_fill(spark, tmp_path), "ds", "temperature", "dew_point"
    )
    assert filled == [(at(), 4.0, 1.0), (at(1), 4.0, 1.0), (at(2), 6.5, 3.0)]


def test_resent_files_are_read_with_full_content_and_utc_arrival_time(spark, tmp_path):
    mtime = 1709510400
    os.utime(write_lines(tmp_path / "r.csv", "a", "", "b"), (mtime, mtime))
    assert collect_sorted_rows(read_meter_files(spark, tmp_path)) == [
        ("r.csv", at(), "a\n\nb")
    ]


def test_hourly_file_accepts_timestamp_column_alias(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", "timestamp,y", "2024-03-04T05:30:00+05:30,1.5"
    )
    assert read_hourly_file(spark, path).first().asDict() == {
        "id": 0,
        "ds": at(),
        "y": 1.5,
    }
    with pytest.raises(MissingColumnsError, match="when"):
        read_hourly_file(spark, write_lines(tmp_path / "b.csv", "when,y", "1,2"))


def test_import_never_overwrites_existing_table(spark, tmp_path):
    path = write_lines(tmp_path / "h.csv", "day,name", "2024-03-04,Spring", "soon,")
    holidays_df = import_csv(spark, path, tmp_path, "bank_holidays")
    assert collect_sorted_rows(holidays_df) == [(None, None), (at().date(), "Spring")]
    with pytest.raises(ConfigError, match="exists already"):
        import_csv(spark, path, tmp_path, "bank_holidays")


def test_cli_end_to_end_from_csv_to_forecasts(spark, tmp_path, capsys):
    def run(command):
        assert main(command.format(tmp_path).split()) == 0

    readings = (f"m,{at(0, 30 * n)},{n // 2 % 24}" for n in range(16 * 48))
    write_lines(tmp_path / "exports/1.csv", "id,time,kWh", *readings)
    write_lines(tmp_path / "holidays.csv", "day,name", "2024-03-14,Spring")
    write_lines(tmp_path / "weather.csv", "temperature,time,icon", f"4.5,{at()},sun")
    config = {
        "meters": {"span_dates": 16, "whole_last_day": True},
        "history": {"table": "group_load"},
        "scoring": {"feature_table": "feature_calendar", "horizon": 3},
        "models": {"lin_reg": {"type": "linear", "params_list": [{}]}},
    }
    write_lines(tmp_path / "settings.json", json.dumps(config))

    run("import meter_readings {0}/exports --tables {0}/in")
    run("import bank_holidays {0}/holidays.csv --tables {0}/in")
    run("import weather_hourly {0}/weather.csv --tables {0}/in")
    run("run meter_etl_job --tables {0}/in --output {0}/out --config {0}/settings.json")
    run(
        "run training_job --tables {0}/out/tables --output {0}/out --config {0}/settings.json"
    )
    run(
        "run batch_scoring_job --tables {0}/out/tables --output {0}/out --config {0}/settings.json"
    )
    run("compact {0}/out/tables/forecasts")
    run("show {0}/out/tables/forecasts --save {0}/export")
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert collect_sorted_rows(exported_df, "ds", "y_pred") == [
        (at(16 * 24 + n), 2.0 * n) for n in range(3)
    ]

    capsys.readouterr()
    run("models {0}/out")
    assert "lin_reg_0" in capsys.readouterr().out


def test_list_command_describes_every_entry_point(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("meter_etl_job ") for line in lines)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing"], "There is no 'nothing'"),
        (["daily_presence", "--set", "x=1"], "not ['x']"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    assert main(["run", *arguments, "--tables", "anywhere"]) == 1
    assert complaint in capsys.readouterr().err
