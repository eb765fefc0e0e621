"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries are brute-force implementations written for clarity, and intentionally share no logic
with the Spark code. Most constants here are lists of common table expressions (CTEs).
"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite number, or null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    is_number = f"regexp_full_match(trim({expr}, ' '), '{pattern}')"
    return f"(CASE WHEN {is_number} AND isfinite({value}) THEN {value} END)"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces non-finite values of a numeric expression with null."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END)"


def is_holiday(timestamp: str) -> str:
    """Return SQL that evaluates to 1 if a timestamp expression falls on a bank holiday, else 0."""
    return f"EXISTS (SELECT 1 FROM bank_holidays WHERE holiday_date = {timestamp}::DATE)::INT"


def filled_weather_sql(start: str, end: str) -> str:
    """Build the ``weather`` CTE: imputed measures for each hour between two scalar expressions."""
    means = ", ".join(
        f"avg({finite_or_null_sql(name)}) AS {name}" for name in WEATHER_MEASURES
    )
    fills = ", ".join(
        f"""coalesce(last_value(m.{name} IGNORE NULLS) OVER (ORDER BY ds),
                     last_value(m.{name} IGNORE NULLS) OVER (ORDER BY ds DESC)) AS {name}"""
        for name in WEATHER_MEASURES
    )
    n_filled = " + ".join(f"(m.{name} IS NULL)::INT" for name in WEATHER_MEASURES)
    return f"""
weather AS (
    SELECT ds, {fills}, {n_filled} AS n_filled
    FROM (SELECT unnest(generate_series({start}, {end}, INTERVAL 1 HOUR)) AS ds)
    LEFT JOIN (SELECT obs_time AS ds, {means} FROM weather_hourly GROUP BY 1) m USING (ds))"""


WEATHER_MEASURES = (
    "temperature humidity visibility wind_bearing wind_speed pressure".split()
)

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
ON_HALF_HOUR = "tstp = time_bucket(INTERVAL 30 MINUTE, tstp)"
RMSE_AND_MAE = "sqrt(avg((y - y_pred) ** 2)) AS rmse, avg(abs(y - y_pred)) AS mae"

READINGS = f"""
valid AS (
    SELECT * FROM (
        SELECT meter_id, tstp, {parse_number_sql("energy_kwh")} AS kwh, file_name FROM meter_readings)
    WHERE meter_id IS NOT NULL AND tstp IS NOT NULL AND kwh IS NOT NULL),
readings AS (SELECT meter_id, tstp, max(kwh) AS kwh FROM valid GROUP BY 1, 2),
meter_hours AS (
    SELECT meter_id, date_trunc('hour', tstp) AS ds, sum(kwh) AS kwh, count(*) AS n_readings
    FROM readings GROUP BY 1, 2)"""

SPANS = f"""{READINGS},
present AS (SELECT DISTINCT meter_id, tstp::DATE AS reading_date FROM valid),
spans AS (
    SELECT reading_date AS start_date,
           lead(reading_date, 400) OVER (ORDER BY reading_date) AS end_date
    FROM (SELECT DISTINCT reading_date FROM present) QUALIFY end_date IS NOT NULL),
lasting AS (
    SELECT start_date, end_date, meter_id
    FROM spans JOIN present ON reading_date BETWEEN start_date AND end_date
    GROUP BY ALL HAVING count(*) = 401),
best AS (
    SELECT start_date, end_date FROM lasting
    GROUP BY 1, 2 ORDER BY count(*) DESC, start_date LIMIT 1),
best_grid AS (
    SELECT meter_id, start_date, end_date, tstp, kwh
    FROM (
        SELECT *, unnest(generate_series(
            start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 30 MINUTE)) AS tstp
        FROM lasting JOIN best USING (start_date, end_date))
    LEFT JOIN readings USING (meter_id, tstp))"""

# Requires a ``grid`` CTE: one row per meter and time slot, with null kwh for missing readings.
IMPUTED = """
known AS (
    SELECT meter_id, tstp, kwh AS observed,
           coalesce(kwh, lag(kwh, 336) OVER (PARTITION BY meter_id ORDER BY tstp)) AS known
    FROM grid),
anchored AS (
    SELECT *,
        last_value(known IGNORE NULLS) OVER up AS v0,
        max(epoch(tstp)) FILTER (known IS NOT NULL) OVER up AS t0,
        last_value(known IGNORE NULLS) OVER down AS v1,
        min(epoch(tstp)) FILTER (known IS NOT NULL) OVER down AS t1
    FROM known
    WINDOW up AS (PARTITION BY meter_id ORDER BY tstp),
           down AS (PARTITION BY meter_id ORDER BY tstp DESC)),
imputed AS (
    SELECT meter_id, tstp,
        coalesce(known, v0 + (v1 - v0) * ((epoch(tstp) - t0) / (t1 - t0)), v0, v1) AS kwh,
        CASE WHEN observed IS NOT NULL THEN 'observed' WHEN known IS NOT NULL THEN 'week_back'
             WHEN v0 IS NULL THEN 'backward' WHEN v1 IS NULL THEN 'forward'
             ELSE 'interpolated' END AS method
    FROM anchored)"""

CSV_LINES = f"""
files AS (
    SELECT file_name, received_at, texts,
           [trim(name, ' ') FOR name IN string_split(texts[1], ',')] AS header,
           list_has_all(header, ['meter_id', 'tstp', 'energy_kwh']) AS has_columns
    FROM (
        SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS texts
        FROM meter_files)),
cells AS (
    SELECT file_name, received_at, line_no,
           [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS parts,
           parts[list_position(header, 'meter_id')] AS meter_id,
           parts[list_position(header, 'tstp')] AS time_text,
           parts[list_position(header, 'energy_kwh')] AS energy,
           has_columns AND len(parts) = len(header) AS fits
    FROM (
        SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM files)
    WHERE line_no > 1 AND line <> ''),
lines AS (
    SELECT *, {parse_number_sql("energy")} AS kwh,
        CASE WHEN regexp_full_match(time_text, '{DATE_PATTERN} {TIME_PATTERN}:[0-5][0-9]')
             THEN TRY_CAST(time_text AS TIMESTAMP) END AS tstp,
        coalesce(fits AND meter_id <> '' AND tstp IS NOT NULL, false) AS has_key
    FROM cells),
valid_lines AS (SELECT * FROM lines WHERE has_key AND kwh IS NOT NULL),
resent AS (
    SELECT meter_id, tstp, kwh, received_at FROM valid_lines
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, tstp ORDER BY received_at DESC, kwh DESC) = 1)"""

HISTORY = """
usable AS (
    SELECT * FROM load_history WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND isfinite(y)),
history AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) = 1),
steps AS (
    SELECT *, lag(ds) OVER (PARTITION BY unique_id ORDER BY ds) AS previous,
           (epoch_us(ds) - epoch_us(previous)) / 3600e6 AS step_hours,
           ds - previous > INTERVAL 65 MINUTE AS is_gap
    FROM history)"""

LATEST_TIMESTAMP = "(SELECT max(ds) FROM usable)"

EXOG = """
exog AS (SELECT * FROM exog_hours QUALIFY row_number() OVER (PARTITION BY ds ORDER BY id) = 1)"""

UPLOADS = f"""
upload_lines AS (
    SELECT line_id, file_name, unique_id, ts, y AS y_text, trim(ts, ' ') AS t,
        {parse_number_sql("y")} AS load, {parse_number_sql("temperature")} AS degrees,
        CASE WHEN regexp_full_match(
            t, '{DATE_PATTERN}[ T]{TIME_PATTERN}:[0-5][0-9](Z|[+-]{TIME_PATTERN})?')
        THEN TRY_CAST(t[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(t[20:22] AS INT) * 60 + TRY_CAST(t[20] || t[24:25] AS INT), 0)) END AS ds
    FROM load_uploads),
valid_uploads AS (
    SELECT line_id, file_name, unique_id, ds, load AS y, degrees AS temperature FROM upload_lines
    WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND load IS NOT NULL),
uploads AS (
    SELECT * FROM valid_uploads
    QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY line_id DESC) = 1)"""

FORECAST_PAIRS = f"""{HISTORY},
pairs AS (
    SELECT unique_id, ds, forecast_origin_ts, horizon_index, y_pred, y, y - y_pred AS error
    FROM forecast_log JOIN history USING (unique_id, ds) WHERE isfinite(y_pred))"""

MERGED_FORECASTS = """
delivered AS (
    SELECT * FROM forecast_batches WHERE COLUMNS(*) IS NOT NULL AND isfinite(y_pred)
    QUALIFY row_number() OVER (
        PARTITION BY unique_id, ds, forecast_origin_ts ORDER BY delivery_id DESC) = 1),
merged AS (
    SELECT unique_id, ds, forecast_origin_ts,
           coalesce(d.horizon_index, s.horizon_index) AS horizon_index,
           coalesce(d.y_pred, s.y_pred) AS y_pred, delivery_id,
           CASE WHEN delivery_id IS NULL THEN 'kept' WHEN s.id IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM forecast_log s FULL JOIN delivered d USING (unique_id, ds, forecast_origin_ts))"""

BEST_VERSION = "(SELECT max(model_version) FROM saved_models WHERE stage = 'best')"

# Requires the CTEs ``starts`` (model_version, unique_id, origin, and ys: all loads up to and
# including the origin, in time order) and ``coming`` (unique_id, ds, is_holiday, temperature).
# Recursion stops at ``starts.horizon`` or when ``coming`` has no valid features for the next hour.
RECURSIVE_FORECAST = """
unrolled AS (
    SELECT model_version, unique_id, origin, horizon, 0 AS step, ys[-192:] AS ys,
           list_sum([ys[i] - ys[i - 24] FOR i IN range(25, len(ys) + 1)]) AS z_sum,
           len(ys) - 24 AS z_count
    FROM starts WHERE len(ys) >= 192
    UNION ALL
    SELECT model_version, unique_id, origin, horizon, step + 1,
           list_append(ys[2:], z + ys[-24]), z_sum + z, z_count + 1
    FROM (
        SELECT u.*, intercept
            + w_lag1 * (ys[-1] - ys[-25]) + w_lag24 * (ys[-24] - ys[-48])
            + w_lag168 * (ys[-168] - ys[-192]) + w_expanding * z_sum / z_count
            + w_rolling * (list_sum(ys[-71:-24]) - list_sum(ys[-95:-48])) / 48
            + w_hour * hour(c.ds) + w_dayofweek * (isodow(c.ds) - 1)
            + w_is_holiday * c.is_holiday + w_temperature * c.temperature AS z
        FROM unrolled u JOIN saved_models USING (model_version)
        JOIN coming c ON c.unique_id = u.unique_id AND c.ds = u.origin + to_hours(u.step + 1)
        WHERE step < horizon AND c.is_holiday IS NOT NULL AND isfinite(c.temperature))),
forecasts AS (
    SELECT model_version, unique_id, origin + to_hours(step) AS ds, origin AS forecast_origin_ts,
           step AS horizon_index, ys[-1] AS y_pred
    FROM unrolled WHERE step > 0)"""

# Requires a ``starts`` CTE. Forecasts use the expected exogenous features.
SCORING = f"""{EXOG},
coming AS (
    SELECT DISTINCT unique_id, ds, is_holiday, temperature
    FROM starts JOIN exog ON ds > origin AND ds <= origin + to_hours(horizon)),
{RECURSIVE_FORECAST}"""

# Requires a ``starts`` CTE. ``tested`` holds the forecasts that have actuals for all 24 steps.
TESTING = f"""
coming AS (SELECT unique_id, ds, is_holiday, temperature FROM history),
{RECURSIVE_FORECAST},
tested AS (
    SELECT * FROM forecasts JOIN history USING (unique_id, ds)
    QUALIFY count(*) OVER (PARTITION BY model_version, unique_id, forecast_origin_ts) = 24)"""
