"""DuckDB reference queries for the tables that the streams in ``series`` converge to."""

from gridtide.plans.inputs_sql import BEST_VERSION, HISTORY, SCORING

STREAM_GAP_ALERTS = f"""
WITH {HISTORY}
SELECT unique_id, previous AS gap_start, ds AS gap_end, step_hours > 24 AS too_long
FROM steps WHERE is_gap"""

STREAM_NEXT_HOUR_FORECAST = f"""
WITH RECURSIVE {HISTORY},
starts AS (
    SELECT {BEST_VERSION} AS model_version, unique_id, max(ds) AS origin, 1 AS horizon,
           list(y ORDER BY ds) AS ys
    FROM history GROUP BY unique_id HAVING count(*) >= 192),
{SCORING}
SELECT unique_id, origin + INTERVAL 1 HOUR AS ds, y_pred
FROM starts LEFT JOIN forecasts USING (unique_id)"""
