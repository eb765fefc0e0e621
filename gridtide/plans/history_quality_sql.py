"""DuckDB reference queries for ``history_quality``, excluding random sampling."""

from gridtide.plans.inputs_sql import HISTORY, finite_or_null_sql


def _missing_counts_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows,
       n_missing, n_missing = 0 AS complete
FROM (
    UNPIVOT (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL OR (
            typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') THEN 1 END)
        FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing)"""


def _nearest_fill_sql(column: str) -> str:
    last_valid = f"last_value({finite_or_null_sql(column)} IGNORE NULLS)"
    return f"coalesce({last_valid} OVER up, {last_valid} OVER down) AS {column}"


def _describe_column_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {finite_or_null_sql(column)}::DOUBLE AS v FROM history)"""


HISTORY_VALIDATION_REPORT = f"""
WITH {HISTORY},
figures AS (
    SELECT (SELECT count(*) FROM load_history) AS n_rows,
           (SELECT count(*) FROM load_history
            WHERE unique_id IS NULL OR ds IS NULL OR y IS NULL) AS n_null,
           (SELECT count(*) FROM load_history
            WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND NOT isfinite(y)) AS n_not_finite,
           (SELECT count(*) FROM usable) - count(*) AS n_duplicates, count(*) AS n_kept,
           count(DISTINCT unique_id) AS n_series, min(ds) AS min_ds, max(ds) AS max_ds,
           min(y) AS min_y, max(y) AS max_y, count(*) FILTER (is_gap) AS n_gaps,
           count(DISTINCT unique_id) FILTER (step_hours > 24) AS n_gap_series
    FROM steps)
SELECT *, n_rows > 0 AND n_null + n_not_finite + n_gap_series = 0 AS passed FROM figures"""

COLUMN_NULL_COUNTS = " UNION ALL ".join(
    _missing_counts_sql(table)
    for table in ("load_history", "exog_hours", "weather_hourly")
)

DUPLICATE_KEY_REPORT = f"""
WITH {HISTORY}
SELECT unique_id, ds, count(*) AS n_rows, count(DISTINCT y) AS n_values, max(id) AS kept_id,
       arg_max(y, id) AS kept_y, arg_min(y, id) AS first_y
FROM usable GROUP BY 1, 2 HAVING n_rows > 1"""

SERIES_GAP_REPORT = f"""
WITH {HISTORY}
SELECT unique_id, count(*) AS n_times, count(*) FILTER (is_gap) AS n_gaps,
       max(step_hours) FILTER (is_gap) AS max_gap_hours,
       coalesce(max_gap_hours > 24, false) AS too_long
FROM steps GROUP BY 1"""

WORST_GAP_SERIES = f"""
WITH {HISTORY},
longest AS (
    SELECT * FROM steps WHERE step_hours > 24
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY step_hours DESC, ds) = 1)
SELECT (row_number() OVER (ORDER BY step_hours DESC, unique_id))::INT AS place, unique_id,
       previous AS gap_start, ds AS gap_end, step_hours AS gap_hours, count(*) OVER () AS n_failing
FROM longest QUALIFY place <= 5"""

REGULARIZE_SERIES = f"""
WITH {HISTORY},
grid AS (
    SELECT unique_id,
           unnest(generate_series(date_trunc('hour', min(ds)), max(ds), INTERVAL 1 HOUR)) AS ds
    FROM history GROUP BY 1)
SELECT g.unique_id, g.ds,
       CASE WHEN a.ds = g.ds THEN a.y ELSE a.y + (b.y - a.y) * (
           (epoch_us(g.ds) - epoch_us(a.ds)) / (epoch_us(b.ds) - epoch_us(a.ds))) END AS y,
       a.ds = g.ds AS observed
FROM grid g
ASOF JOIN history a ON g.unique_id = a.unique_id AND g.ds >= a.ds
ASOF JOIN history b ON g.unique_id = b.unique_id AND g.ds <= b.ds"""

SERIES_FEATURE_FILL = f"""
WITH {HISTORY}
SELECT unique_id, ds, y, {_nearest_fill_sql("temperature")}, {_nearest_fill_sql("humidity")} FROM history
WINDOW up AS (PARTITION BY unique_id ORDER BY ds),
       down AS (PARTITION BY unique_id ORDER BY ds DESC)"""

LOAD_DESCRIBE = f"WITH {HISTORY}" + " UNION ALL ".join(
    _describe_column_sql(column)
    for column in ("y", "is_holiday", "temperature", "humidity", "n_meters")
)
