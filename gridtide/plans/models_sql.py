"""DuckDB SQL equivalents of the queries in ``models`` that do not fit a model."""

from gridtide.plans.inputs_sql import (
    BEST_VERSION,
    HISTORY,
    LATEST_TIMESTAMP,
    RMSE_AND_MAE,
    SCORING,
    TESTING,
)

SEASONAL_NAIVE_HOLDOUT = f"""
WITH {HISTORY},
yesterday AS (SELECT unique_id, ds + INTERVAL 24 HOUR AS ds, y AS y_pred FROM history)
SELECT unique_id, count(*) AS n_test, count(y_pred) AS n_points, {RMSE_AND_MAE}
FROM history LEFT JOIN yesterday USING (unique_id, ds)
WHERE ds > {LATEST_TIMESTAMP} - INTERVAL 24 HOUR GROUP BY 1"""

SAVED_MODEL_BACKTEST = f"""
WITH RECURSIVE {HISTORY},
folds AS (
    SELECT unique_id, fold, last_ds - to_hours(24 * (5 - fold)) AS origin
    FROM (
        SELECT unique_id, max(ds) AS last_ds, unnest([1, 2, 3, 4]) AS fold
        FROM history GROUP BY 1)),
starts AS (
    SELECT unnest((SELECT list(model_version) FROM saved_models)) AS model_version, *
    FROM (
        SELECT unique_id, origin, 24 AS horizon, list(y ORDER BY ds) AS ys
        FROM folds JOIN history USING (unique_id) WHERE ds <= origin GROUP BY 1, 2)),
{TESTING}
SELECT model_version, fold, count(*) AS n_points, {RMSE_AND_MAE}
FROM tested t JOIN folds f ON f.unique_id = t.unique_id AND f.origin = t.forecast_origin_ts
GROUP BY 1, 2"""

WEEK_AHEAD_FORECAST = f"""
WITH RECURSIVE {HISTORY},
starts AS (
    SELECT {BEST_VERSION} AS model_version, unique_id, max(ds) AS origin, 168 AS horizon,
           list(y ORDER BY ds) AS ys
    FROM history GROUP BY unique_id),
{SCORING}
SELECT * EXCLUDE (model_version) FROM forecasts"""
