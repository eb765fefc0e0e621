"""Test helpers for building small input tables and comparing results."""

import importlib
import importlib.util
import itertools
import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gridtide.sources.locations import Location
from gridtide.sources.stored import StoredTable
from gridtide.sources.tables import SCHEMAS, create_small_df
from gridtide.streaming.live_table import DayLog

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 4)

TABLE_SCHEMAS = SCHEMAS | {
    "backtest_rows": (
        "unique_id string, ds timestamp_ntz, cutoff timestamp_ntz, y double, "
        "gbt_0 double, gbt_1 double, lin_reg_0 double, lin_reg_1 double"
    )
}


def at(hours=0, minutes=0, seconds=0):
    """Offset START, a Monday midnight six days before the session time zone's DST change."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_small_df(spark, rows, TABLE_SCHEMAS[name])


def write_tables(spark, folder, **tables):
    """Write row lists or DataFrames as Parquet input tables and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        df = table(spark, name, rows) if isinstance(rows, list) else rows
        pq.write_table(df.toArrow(), Path(folder) / f"{name}.parquet")
    return str(folder)


def append_stream_file(tables_dir, name, arrow_table):
    """Atomically add a file to a table so that a running stream never reads a partial file."""
    table_dir = Path(tables_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_close(df, expected, n_keys, tolerance=1e-7):
    """Assert that rows approximately match a mapping keyed by their first n_keys columns."""
    rows = df.collect()
    assert sorted(row[:n_keys] for row in rows) == sorted(expected)
    for row in rows:
        expected_values = expected[row[:n_keys]]
        np.testing.assert_allclose(
            row[n_keys:], expected_values, tolerance, tolerance, err_msg=str(row)
        )


def stored(spark, folder):
    """Read the current rows of the stored table in the given directory."""
    return StoredTable.open(Location(spark, str(folder))).read()


def list_run_folders(output_dir, job):
    """Return a job's run directories in order of completion."""
    reports = Path(output_dir).glob(f"runs/{job}-*/report.json")
    return [
        path.parent
        for path in sorted(reports, key=lambda path: path.stat().st_mtime_ns)
    ]


def read_latest_report(output_dir, job):
    """Read the report from a job's latest run."""
    return json.loads(
        (list_run_folders(output_dir, job)[-1] / "report.json").read_text()
    )


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at_commit(number, path_part=""):
    """Simulate a crash at the nth commit whose path contains path_part.

    A JSON commit fails before creating the file. A day-partitioned log append fails halfway.
    """
    original_create = Location.create_json
    original_add = DayLog.add
    commit_counter = itertools.count(1)

    def create_or_fail(location, document):
        if path_part in location.path and next(commit_counter) == number:
            raise Stop(location.path)
        original_create(location, document)

    def add_or_fail(log, batch):
        if path_part in f"{log.folder.path}/" and next(commit_counter) == number:
            original_add(log, replace(batch, rows=batch.rows.limit(batch.n_rows // 2)))
            raise Stop(log.folder.path)
        original_add(log, batch)

    with (
        mock.patch.object(Location, "create_json", create_or_fail),
        mock.patch.object(DayLog, "add", add_or_fail),
    ):
        yield


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_reference_sql(query):
    """Return the DuckDB reference SQL from a query's sibling module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql, tables_dir):
    """Run a DuckDB query against the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare column names, types and rows of DataFrames or Arrow tables, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (a, b) for a, b in pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} != {expected_row}"
            )
