"""DuckDB reference queries for ``features``."""

from gridtide.plans.inputs_sql import EXOG, HISTORY, LATEST_TIMESTAMP, READINGS

_DIFFERENCED = f"""{HISTORY},
differenced AS (
    SELECT *, y - lag(y, 24) OVER (PARTITION BY unique_id ORDER BY ds) AS z FROM history)"""

FEATURE_FRAME = f"""
WITH {_DIFFERENCED}
SELECT unique_id, ds, z,
       lag(z, 1) OVER s AS lag1, lag(z, 24) OVER s AS lag24, lag(z, 168) OVER s AS lag168,
       avg(z) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean,
       avg(z) OVER (s ROWS BETWEEN 71 PRECEDING AND 24 PRECEDING) AS rolling_mean,
       hour(ds)::INT AS hour_of_day, (isodow(ds) - 1)::INT AS day_of_week, is_holiday, temperature
FROM differenced WINDOW s AS (PARTITION BY unique_id ORDER BY ds)
QUALIFY row_number() OVER s > 192 AND is_holiday IS NOT NULL AND isfinite(temperature)"""

SEASONAL_DIFFERENCE = f"""
WITH {_DIFFERENCED}
SELECT unique_id, ds, y, z AS diff24,
       z - lag(z, 168) OVER (PARTITION BY unique_id ORDER BY ds) AS diff24_168
FROM differenced WHERE z IS NOT NULL"""

METER_LAG_FEATURES = f"""
WITH {READINGS}
SELECT *, lag(kwh, 1) OVER m AS lag1, lag(kwh, 48) OVER m AS lag48, lag(kwh, 336) OVER m AS lag336,
       avg(kwh) OVER (m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean,
       CASE WHEN row_number() OVER m > 143
            THEN avg(kwh) OVER (m ROWS BETWEEN 143 PRECEDING AND 48 PRECEDING) END AS rolling_mean
FROM readings WINDOW m AS (PARTITION BY meter_id ORDER BY tstp)"""

CLOCK_LAG_FEATURES = f"""
WITH {HISTORY}
SELECT unique_id, ds, y,
       (SELECT y FROM history WHERE unique_id = h.unique_id AND ds = h.ds - to_hours(1)) AS y_1h,
       (SELECT y FROM history WHERE unique_id = h.unique_id AND ds = h.ds - to_hours(24)) AS y_24h,
       (SELECT y FROM history WHERE unique_id = h.unique_id AND ds = h.ds - to_days(7)) AS y_168h,
       count(*) OVER earlier AS n_window, avg(y) OVER earlier AS window_mean
FROM history h
WINDOW earlier AS (PARTITION BY unique_id ORDER BY ds
                   RANGE BETWEEN INTERVAL 71 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING)"""

CALENDAR_FEATURES = f"""
WITH {HISTORY}
SELECT unique_id, ds, minute(ds)::INT AS minute_of_hour, hour(ds)::INT AS hour_of_day,
       (isodow(ds) - 1)::INT AS day_of_week, day(ds)::INT AS day_of_month,
       dayofyear(ds)::INT AS day_of_year, week(ds)::INT AS iso_week,
       month(ds)::INT AS month_of_year, quarter(ds)::INT AS quarter_of_year,
       year(ds)::INT AS calendar_year
FROM history"""

ROLLING_ORIGIN_FOLDS = f"""
WITH {HISTORY},
folds AS (
    SELECT unique_id, fold, last_ds - to_hours(24 * (5 - fold)) AS cutoff
    FROM (
        SELECT unique_id, max(ds) AS last_ds, unnest([1, 2, 3, 4]) AS fold FROM history GROUP BY 1))
SELECT unique_id, fold, cutoff,
       min(ds) FILTER (ds <= cutoff) AS train_start, max(ds) FILTER (ds <= cutoff) AS train_end,
       count(*) FILTER (ds <= cutoff) AS n_train,
       count(*) FILTER (ds > cutoff AND ds <= cutoff + INTERVAL 24 HOUR) AS n_valid
FROM folds JOIN history USING (unique_id) GROUP BY 1, 2, 3 HAVING n_train > 0"""

FUTURE_EXOG_GRID = f"""
WITH {HISTORY}, {EXOG}
SELECT unnest((SELECT list(DISTINCT unique_id) FROM usable)) AS unique_id,
       ds, is_holiday, temperature
FROM exog WHERE ds > {LATEST_TIMESTAMP} AND ds <= {LATEST_TIMESTAMP} + INTERVAL 24 HOUR"""

HOLDOUT_FEATURE_GATE = f"""
WITH {HISTORY},
test_rows AS (SELECT * FROM history WHERE ds > {LATEST_TIMESTAMP} - INTERVAL 24 HOUR),
needed AS (
    SELECT unique_id, train_end + to_hours(step) AS ds, step::INT AS horizon_index
    FROM (
        SELECT unique_id, max(ds) AS train_end, unnest(range(1, 25)) AS step
        FROM history ANTI JOIN test_rows USING (id) GROUP BY 1))
SELECT unique_id, ds, horizon_index, is_holiday, temperature,
       CASE WHEN id IS NULL THEN 'no_row'
            WHEN is_holiday IS NOT NULL AND isfinite(temperature) THEN 'ok'
            ELSE 'missing_feature' END AS status
FROM needed LEFT JOIN test_rows USING (unique_id, ds)"""
