"""DuckDB SQL equivalents of the exact queries in ``meter_coverage``."""

from gridtide.plans.inputs_sql import IMPUTED, ON_HALF_HOUR, READINGS, SPANS

_PER_METER_GRIDS = f"""{READINGS},
grid AS (
    SELECT meter_id, tstp, kwh
    FROM (
        SELECT meter_id, unnest(generate_series(
            min(tstp)::DATE::TIMESTAMP, max(tstp)::DATE + TIME '23:30', INTERVAL 30 MINUTE)) AS tstp
        FROM readings WHERE {ON_HALF_HOUR} GROUP BY 1)
    LEFT JOIN readings USING (meter_id, tstp))"""

DAILY_PRESENCE = f"""
WITH {READINGS}
SELECT meter_id, tstp::DATE AS reading_date, count(*) AS n_times FROM readings GROUP BY 1, 2"""

PRESENCE_WINDOW_COUNTS = f"""
WITH {SPANS}
SELECT start_date, end_date, count(meter_id) AS n_meters,
       start_date IN (SELECT start_date FROM best) AS is_best
FROM spans LEFT JOIN lasting USING (start_date, end_date) GROUP BY 1, 2"""

METER_MISSING_RATIO = f"""
WITH {SPANS}
SELECT meter_id, start_date, end_date, count(*) AS n_slots, n_slots - count(kwh) AS n_missing,
       n_missing / n_slots AS missing_ratio, missing_ratio <= 0.01 AS kept
FROM best_grid GROUP BY 1, 2, 3"""

MISSING_SLOT_RUNS = f"""
WITH {READINGS}
SELECT meter_id,
       lag(tstp) OVER (PARTITION BY meter_id ORDER BY tstp) + INTERVAL 30 MINUTE AS first_missing,
       tstp - INTERVAL 30 MINUTE AS last_missing,
       date_diff('minute', first_missing, tstp) // 30 AS n_slots
FROM readings WHERE {ON_HALF_HOUR} QUALIFY n_slots > 0"""

IMPUTE_METER_GRID = f"WITH {_PER_METER_GRIDS}, {IMPUTED} SELECT * FROM imputed"

IMPUTED_VS_RAW_DIFF = f"""
WITH {_PER_METER_GRIDS}
SELECT meter_id,
       count(DISTINCT tstp) FILTER (g.tstp = v.tstp) AS n_common,
       count(DISTINCT tstp) FILTER (g.kwh <> v.kwh) AS n_different,
       count(DISTINCT tstp) FILTER (v.tstp IS NULL) AS n_only_grid,
       count(DISTINCT tstp) FILTER (g.tstp IS NULL) AS n_only_raw
FROM grid g FULL JOIN valid v USING (meter_id, tstp) GROUP BY 1"""

IMPUTATION_ACCURACY = f"""
WITH {READINGS},
slots AS (SELECT * FROM readings WHERE {ON_HALF_HOUR}),
reaches AS (SELECT unnest([1, 2, 6, 12, 24]) AS reach),
guesses AS (
    SELECT reach, s.kwh, w.kwh AS week_back, (b.kwh + a.kwh) / 2 AS interpolated
    FROM (SELECT *, unnest((SELECT list(reach) FROM reaches)) AS reach FROM slots) s
    JOIN slots w ON w.meter_id = s.meter_id AND w.tstp = s.tstp - INTERVAL 7 DAY
    JOIN slots b ON b.meter_id = s.meter_id AND b.tstp = s.tstp - to_minutes(30 * reach)
    JOIN slots a ON a.meter_id = s.meter_id AND a.tstp = s.tstp + to_minutes(30 * reach))
SELECT 2 * reach - 1 AS hole_slots, count(kwh) AS n_points,
       sqrt(avg((kwh - week_back) ** 2)) AS rmse_week_back,
       sqrt(avg((kwh - interpolated) ** 2)) AS rmse_interpolated
FROM reaches LEFT JOIN guesses USING (reach) GROUP BY reach"""
