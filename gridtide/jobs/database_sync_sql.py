"""DuckDB SQL equivalent of ``database_sync``, computed directly from the input tables."""

from gridtide.plans.inputs_sql import EXOG, HISTORY, LATEST_TIMESTAMP, MERGED_FORECASTS

DATABASE_TABLE_IO = f"""
WITH {HISTORY}, {EXOG}, {MERGED_FORECASTS},
recent AS (
    SELECT unique_id, count(*) AS n, max(ds) AS last_ds, avg(y) AS mean_y FROM history
    WHERE ds >= {LATEST_TIMESTAMP} - INTERVAL 8760 HOUR GROUP BY 1),
stored AS (
    SELECT unique_id, count(*) AS n, max(forecast_origin_ts) AS last_origin
    FROM delivered GROUP BY 1)
SELECT unique_id, coalesce(recent.n, 0) AS n_recent_rows, last_ds, mean_y,
       coalesce(stored.n, 0) AS n_forecasts, last_origin,
       (SELECT count(*) FROM exog
        WHERE ds > {LATEST_TIMESTAMP} AND ds <= {LATEST_TIMESTAMP} + INTERVAL 24 HOUR
          AND is_holiday IS NOT NULL AND isfinite(temperature)) AS n_feature_hours
FROM recent FULL JOIN stored USING (unique_id)"""
