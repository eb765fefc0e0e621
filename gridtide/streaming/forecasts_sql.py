"""DuckDB reference queries for the final results of the streams in ``forecasts``."""

from gridtide.plans.inputs_sql import FORECAST_PAIRS, MERGED_FORECASTS, RMSE_AND_MAE

STREAM_FORECAST_UPSERT = (
    f"WITH {MERGED_FORECASTS} SELECT * EXCLUDE (outcome) FROM merged"
)

STREAM_FORECAST_ERRORS = f"""
WITH {FORECAST_PAIRS}
SELECT unique_id, count(*) AS n_points, {RMSE_AND_MAE} FROM pairs GROUP BY 1"""
