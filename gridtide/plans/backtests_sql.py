"""DuckDB reference queries for ``backtests``."""

from gridtide.plans.inputs_sql import HISTORY, finite_or_null_sql

_PREDICTIONS = """
candidates AS (
    SELECT unnest(['gbt_0', 'gbt_1', 'lin_reg_0', 'lin_reg_1']) AS alias,
           unnest([1, 2, 3, 4]) AS place),
backtest AS (SELECT DISTINCT * FROM backtest_rows),
predictions AS (
    SELECT * FROM (
        SELECT unique_id, cutoff, ds, y, unnest([1, 2, 3, 4]) AS place,
               unnest([gbt_0, gbt_1, lin_reg_0, lin_reg_1]) AS y_pred
        FROM backtest)
    JOIN candidates USING (place)),
points AS (
    SELECT *, abs(y - y_pred) AS error FROM predictions WHERE isfinite(y) AND isfinite(y_pred)),
fold_scores AS (
    SELECT alias, unique_id, cutoff, count(*) AS n_points, avg(error) AS mae,
           sqrt(avg(error * error)) AS rmse, avg(error / abs(y)) FILTER (y <> 0) AS mape,
           avg(CASE WHEN error = 0 THEN 0 ELSE error / (abs(y) + abs(y_pred)) END) AS smape
    FROM points GROUP BY 1, 2, 3)"""

# Sum in a fixed order so that candidates with identical predictions tie exactly.
_SCORES = """count(error) AS n_points, sqrt(avg(error * error ORDER BY error)) AS rmse,
       avg(error) AS mae"""

BACKTEST_POOLED_METRICS = f"""
WITH {_PREDICTIONS}
SELECT alias, n_points, rmse, mae,
       n_points > 0 AND row_number() OVER (ORDER BY rmse NULLS LAST, place) = 1 AS is_best
FROM (
    SELECT alias, place, {_SCORES}
    FROM candidates LEFT JOIN points USING (alias, place) GROUP BY 1, 2)"""

BACKTEST_SERIES_METRICS = f"WITH {_PREDICTIONS} SELECT * FROM fold_scores"

BACKTEST_MACRO_METRICS = f"""
WITH {_PREDICTIONS}
SELECT alias, metric, avg(score) AS mean_value, count(score) AS n_groups
FROM (
    SELECT alias, unnest(['mae', 'rmse', 'mape', 'smape']) AS metric,
           unnest([mae, rmse, mape, smape]) AS score
    FROM candidates LEFT JOIN fold_scores USING (alias))
GROUP BY 1, 2"""

BEST_CANDIDATE_PER_SERIES = f"""
WITH {_PREDICTIONS}
SELECT * EXCLUDE (place)
FROM (SELECT unique_id, alias, place, {_SCORES} FROM points GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY rmse, place) = 1"""

FORECAST_HORIZON_CUT = f"""
WITH {_PREDICTIONS}
SELECT alias, unique_id, ds, cutoff AS forecast_origin_ts,
       (row_number() OVER (PARTITION BY alias, unique_id, cutoff ORDER BY ds))::INT
           AS horizon_index,
       {finite_or_null_sql("y_pred")} AS y_pred
FROM predictions QUALIFY horizon_index <= 12"""

LAST_CUTOFF_VIEW = f"""
WITH {HISTORY}, newest AS (SELECT max(cutoff) FROM backtest_rows)
SELECT DISTINCT 'forecast' AS kind, unique_id, ds, y, gbt_0, gbt_1, lin_reg_0, lin_reg_1
FROM backtest_rows WHERE cutoff = (FROM newest)
UNION ALL BY NAME
SELECT 'history' AS kind, unique_id, ds, y FROM history WHERE ds <= (FROM newest)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 168"""
