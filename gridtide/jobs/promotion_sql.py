"""DuckDB SQL equivalent of the ``promotion`` job."""

from gridtide.plans.inputs_sql import HISTORY, LATEST_TIMESTAMP, RMSE_AND_MAE, TESTING

MODEL_PROMOTION_JOB = f"""
WITH RECURSIVE {HISTORY},
contenders AS (
    SELECT stage, max(model_version) AS model_version FROM saved_models
    WHERE stage IN ('best', 'candidate') GROUP BY 1),
starts AS (
    SELECT unnest((SELECT list(model_version) FROM contenders)) AS model_version,
           {LATEST_TIMESTAMP} - INTERVAL 24 HOUR AS origin, 24 AS horizon, *
    FROM (
        SELECT unique_id, list(y ORDER BY ds) AS ys FROM history
        WHERE ds <= {LATEST_TIMESTAMP} - INTERVAL 24 HOUR GROUP BY 1)),
{TESTING}
SELECT *, row_number() OVER (ORDER BY rmse, stage) = 1 AS is_champion
FROM (
    SELECT stage, model_version, count(y) AS n_points, {RMSE_AND_MAE}
    FROM contenders LEFT JOIN tested USING (model_version) GROUP BY 1, 2)"""
