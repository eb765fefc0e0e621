"""DuckDB SQL equivalents of the queries in ``uploads``."""

from gridtide.plans.inputs_sql import HISTORY, UPLOADS, finite_or_null_sql

UPLOAD_NORMALIZE = f"""
WITH {UPLOADS}
SELECT line_id, unique_id, ds, y, temperature, hour(ds)::INT AS hour_of_day FROM valid_uploads"""

UPLOAD_VALIDATION_REPORT = f"""
WITH {UPLOADS},
upload_steps AS (
    SELECT line_id, ds - lag(ds) OVER (PARTITION BY file_name, unique_id ORDER BY ds) AS step
    FROM valid_uploads)
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (unique_id IS NULL OR ts IS NULL OR y_text IS NULL) AS n_null,
       count(*) FILTER (ts IS NOT NULL AND ds IS NULL) AS n_bad_time,
       count(*) FILTER (y_text IS NOT NULL AND load IS NULL) AS n_bad_y,
       count(*) FILTER (step = INTERVAL 0 HOUR) AS n_duplicates,
       count(DISTINCT unique_id) FILTER (step > INTERVAL 24 HOUR) AS n_gap_series,
       CASE WHEN n_null > 0 THEN 'null_values' WHEN n_bad_time > 0 THEN 'bad_time'
            WHEN n_bad_y > 0 THEN 'bad_y' WHEN n_gap_series > 0 THEN 'large_gap'
            ELSE 'passed' END AS verdict
FROM upload_lines LEFT JOIN upload_steps USING (line_id) GROUP BY 1"""

UPLOAD_HISTORY_DIFF = f"""
WITH {HISTORY}, {UPLOADS}
SELECT unique_id,
       count(*) FILTER (
           u.y = h.y AND u.temperature IS NOT DISTINCT FROM {finite_or_null_sql("h.temperature")}) AS n_same,
       count(u.y + h.y) - n_same AS n_different,
       count(*) FILTER (h.y IS NULL) AS n_only_upload,
       count(*) FILTER (u.y IS NULL) AS n_only_history
FROM uploads u FULL JOIN history h USING (unique_id, ds) GROUP BY 1"""
