"""DuckDB SQL equivalents of the ``refresh`` jobs."""

from gridtide.plans.inputs_sql import (
    CSV_LINES,
    HISTORY,
    MERGED_FORECASTS,
    READINGS,
    UPLOADS,
)

RESEND_MERGE_JOB = f"""
WITH {READINGS}, {CSV_LINES}
SELECT meter_id, date_trunc('hour', tstp) AS ds, sum(readings.kwh) AS kwh_before,
       sum(coalesce(resent.kwh, readings.kwh)) AS kwh_after, count(resent.kwh) AS n_resent
FROM readings FULL JOIN resent USING (meter_id, tstp) GROUP BY 1, 2 HAVING n_resent > 0"""

LOAD_TABLE_RELOAD = """
SELECT * EXCLUDE (id) FROM load_history
WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND y IS NOT NULL"""

UPLOAD_MERGE_JOB = f"""
WITH {HISTORY}, {UPLOADS}
SELECT unique_id, ds, coalesce(u.y, h.y) AS y,
       coalesce(u.temperature, h.temperature) AS temperature,
       CASE WHEN u.y IS NULL THEN 'kept' WHEN h.y IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM history h FULL JOIN uploads u USING (unique_id, ds)"""

FORECAST_UPSERT_JOB = (
    f"WITH {MERGED_FORECASTS} SELECT * EXCLUDE (delivery_id) FROM merged"
)
