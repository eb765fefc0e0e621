"""Build copies of the sample tables with injected edge cases. All malformed text is synthetic.

The copies add nulls in every nullable column, non-finite values, duplicate rows and keys,
malformed numbers and timestamps, and a hot key that holds a third of each large table.
"""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, TABLE_SCHEMAS

EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "Null",
        " Null ",
        "null",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1f",
        "2D",
        "0x1p3",
    ),
    *("\t1", "1\t", "1\n", "1 2", "1,5", "1_0", "\u0661", ".", "+", "e3", "1e", "--1"),
    *("1.", ".5", "+.5e1", " 7 ", "-0", "-2.5", "007", "1E-400"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-02-30 01:00:00",
        "2024-02-01 24:00:00",
        "2024-02-01 01:00:60",
        "2024-2-1 01:00:00",
    ),
    *(
        "2024-02-01",
        "2024-02-01 01:00",
        "2024-02-01 01:00:00.5",
        "2024-02-01t01:00:00",
        "",
    ),
    *("2024-02-01T01:00:00Z", " 2024-02-29 23:30:00-03:30 ", "2024-03-10 02:30:00"),
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "FEEDER_1",
    "feeder_1 ",
    "z\u00fcrich",
    "\uff5e",
    "\U0001f50c",
    "x" * 3000,
]
EDGE_CASE_DOCUMENTS = [
    *(
        "[1]",
        "3.5",
        "null",
        '{"rmse": "1.5"}',
        '{"RMSE": 1}',
        '{"rmse": true}',
        '{"rmse": 1} x',
    ),
    '{"rmse": 1, "rmse_test": "0.1", "forecast_config": null, "all_candidates_cv_metrics": {}}',
    '{"rmse": 1e0, "all_candidates_cv_metrics": {"b": {"rmse": 2}, "a": {"rmse": 2.0}, "c": null}}',
    '{"rmse": 2, "forecast_config": {"lag_transforms": {"x": [{}], "2": [{}], "3": 1, "4": []}}}',
]

# Nullable columns by table. The first column of each table in SERIAL_ID_TABLES is a sequential ID.
NULLABLE_COLUMNS = {
    "meter_readings": ["meter_id", "tstp", "energy_kwh"],
    "weather_hourly": [
        "obs_time",
        "temperature",
        "humidity",
        "wind_bearing",
        "summary",
    ],
    "bank_holidays": ["holiday_date", "holiday_name"],
    "load_history": [
        "unique_id",
        "ds",
        "y",
        "is_holiday",
        "temperature",
        "humidity",
        "n_meters",
    ],
    "load_uploads": ["unique_id", "ts", "y", "temperature"],
    "exog_hours": ["is_holiday", "temperature", "humidity"],
    "forecast_batches": [
        "unique_id",
        "ds",
        "y_pred",
        "forecast_origin_ts",
        "horizon_index",
    ],
    "run_records": ["model_name", "metrics_json"],
}
SERIAL_ID_TABLES = (
    "load_history",
    "load_uploads",
    "exog_hours",
    "forecast_log",
    "forecast_batches",
    "run_records",
)


def write_edge_case_tables(samples_dir: Path, output_dir: Path) -> Path:
    """Write a copy of the sample tables with edge cases injected."""
    originals = {
        name: pq.read_table(samples_dir / f"{name}.parquet") for name in TABLE_SCHEMAS
    }
    tables = {name: table.to_pylist() for name, table in originals.items()}
    rng = Random(0)
    _add_hot_keys(tables, rng)
    _add_edge_case_values(tables, rng)
    for name, rows in tables.items():
        schema = originals[name].schema
        for column in NULLABLE_COLUMNS.get(name, ()):
            is_double = pa.types.is_floating(schema.field(column).type)
            rows += _make_conflicting_duplicates(
                rows, column, [None, NAN, INF] if is_double else [None], rng
            )
        if name not in ("meter_files", "saved_models", "forecast_log"):
            rows += rng.choices(rows, k=len(rows) // 50 + 2)
        rng.shuffle(rows)
        if name in SERIAL_ID_TABLES:
            rows = [row | {schema.names[0]: row_id} for row_id, row in enumerate(rows)]
        nullable_schema = pa.schema([field.with_nullable(True) for field in schema])
        table = pa.Table.from_pylist(rows, nullable_schema)
        pq.write_table(
            table, output_dir / f"{name}.parquet", row_group_size=len(rows) // 8 + 1
        )
    return output_dir


def write_empty_tables(samples_dir: Path, output_dir: Path) -> Path:
    """Write an empty copy of each table, except saved_models, which keeps its rows."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(samples_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "saved_models" else table[:0],
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _make_conflicting_duplicates(rows, column, values, rng):
    """Return duplicates of randomly chosen rows with one column set to the given values."""
    return [rng.choice(rows) | {column: value} for value in values * 3]


def _add_hot_keys(tables, rng):
    for name, key_col, time_col in (
        ("meter_readings", "meter_id", "tstp"),
        ("load_history", "unique_id", "ds"),
    ):
        rows = tables[name]
        for row in rng.choices(
            [row for row in rows if row[time_col]], k=len(rows) // 2
        ):
            jitter = timedelta(
                milliseconds=rng.choice([0, 0, 1, rng.randrange(3_600_000)])
            )
            rows.append(row | {key_col: "hot", time_col: row[time_col] - jitter})
    for name in ("load_uploads", "forecast_batches"):
        rows = tables[name]
        rows += [
            row | {"unique_id": "hot"} for row in rng.choices(rows, k=len(rows) // 2)
        ]
    runs = tables["run_records"]
    runs += [
        run | {"model_name": "hot", "run_id": -n}
        for n, run in enumerate(runs[::2], start=1)
    ]


def _add_edge_case_values(tables, rng):
    for name, column, values in (
        ("meter_readings", "energy_kwh", EDGE_CASE_NUMBERS),
        ("meter_readings", "meter_id", EDGE_CASE_NAMES),
        ("meter_readings", "file_name", [".csv", "Export.1.csv", "no_suffix"]),
        ("load_history", "unique_id", EDGE_CASE_NAMES),
        ("load_uploads", "unique_id", EDGE_CASE_NAMES),
        ("load_uploads", "y", EDGE_CASE_NUMBERS),
        ("load_uploads", "temperature", EDGE_CASE_NUMBERS),
        ("load_uploads", "ts", EDGE_CASE_TIMESTAMPS),
    ):
        tables[name] += _make_conflicting_duplicates(tables[name], column, values, rng)
    for row, value in zip(tables["forecast_log"], [NAN, INF, -INF], strict=False):
        row["y_pred"] = value
    runs = tables["run_records"]
    for run_id, metrics_json in enumerate(EDGE_CASE_DOCUMENTS, start=10**9):
        runs.append(runs[0] | {"run_id": run_id, "metrics_json": metrics_json})

    lines = [
        *(f"{number},M1,2021-03-01 00:00:00" for number in EDGE_CASE_NUMBERS),
        *(f"1,M2,{timestamp}" for timestamp in EDGE_CASE_TIMESTAMPS),
        *("1,,2021-03-01 00:00:00", "1,M3", "1,M3,2021-03-01 00:00:00,", "", " "),
    ]
    header = " energy_kwh , meter_id,tstp"
    contents = [
        "",
        "\n",
        header,
        "\r\n".join([header, *lines]),
        "\n".join(["", header, *lines]),
    ]
    files = tables["meter_files"]
    for index, content in enumerate(contents):
        files.append(files[0] | {"file_name": f"odd.{index}.csv", "content": content})
