"""DuckDB SQL equivalents of the exact queries in ``stored_forecasts``."""

from gridtide.plans.inputs_sql import FORECAST_PAIRS, RMSE_AND_MAE

FORECAST_VS_ACTUAL = f"WITH {FORECAST_PAIRS} SELECT * FROM pairs"

ACCURACY_BY_HORIZON = f"""
WITH {FORECAST_PAIRS}
SELECT horizon_index, n_forecasts, count(y) AS n_points, {RMSE_AND_MAE}, avg(-error) AS bias
FROM (SELECT horizon_index, count(*) AS n_forecasts FROM forecast_log GROUP BY 1)
LEFT JOIN pairs USING (horizon_index) GROUP BY 1, 2"""

LATEST_FORECASTS = """
SELECT unique_id, ds, forecast_origin_ts, horizon_index, y_pred,
       count(*) OVER (PARTITION BY unique_id, ds) AS n_origins
FROM forecast_log
QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY forecast_origin_ts DESC) = 1"""

SERIES_FORECAST_LOOKUP = """
SELECT unique_id, ds, forecast_origin_ts, y_pred,
       (row_number() OVER (PARTITION BY forecast_origin_ts ORDER BY ds))::INT AS place
FROM forecast_log WHERE unique_id = 'feeder_1'
QUALIFY forecast_origin_ts = max(forecast_origin_ts) OVER ()"""

ORIGIN_METRICS_RECORDS = f"""
WITH {FORECAST_PAIRS}
SELECT forecast_origin_ts, count(DISTINCT unique_id) AS n_series, count(*) AS n_points,
       sqrt(avg(error * error)) AS rmse_test, avg(abs(error)) AS mae_test
FROM pairs GROUP BY 1"""

FORECAST_SKILL = f"""
WITH {FORECAST_PAIRS}
SELECT p.unique_id, count(*) AS n_points, sqrt(avg(error ** 2)) AS rmse,
       sqrt(avg((p.y - h.y) ** 2)) AS rmse_naive, 1 - rmse / nullif(rmse_naive, 0) AS skill
FROM pairs p JOIN history h ON h.unique_id = p.unique_id AND h.ds = p.ds - INTERVAL 24 HOUR
WHERE h.ds <= forecast_origin_ts GROUP BY 1"""
