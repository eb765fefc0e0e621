"""DuckDB SQL equivalents of the ``ingestion`` jobs."""

from gridtide.plans.inputs_sql import HISTORY, LATEST_TIMESTAMP

HISTORY_INGESTION_JOB = f"""
WITH {HISTORY},
recent AS (
    SELECT *, ds - lag(ds) OVER (PARTITION BY unique_id ORDER BY ds) AS step
    FROM history WHERE ds >= {LATEST_TIMESTAMP} - INTERVAL 8760 HOUR)
SELECT * EXCLUDE (id, step) FROM recent
WHERE unique_id NOT IN (SELECT unique_id FROM recent WHERE step > INTERVAL 24 HOUR)"""

TRAIN_TEST_SPLIT_JOB = f"""
WITH {HISTORY}
SELECT unique_id, ds, is_holiday, temperature, y,
       CASE WHEN ds > {LATEST_TIMESTAMP} - INTERVAL 24 HOUR THEN 'test' ELSE 'train' END AS split
FROM history"""
