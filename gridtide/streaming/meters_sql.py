"""DuckDB reference queries for the final results of the streams in ``meters``."""

from gridtide.plans.inputs_sql import (
    CSV_LINES,
    READINGS,
    finite_or_null_sql,
    is_holiday,
)

STREAM_HOURLY_METER_LOAD = f"WITH {READINGS} SELECT * FROM meter_hours"

STREAM_TOTAL_LOAD_WITH_WEATHER = f"""
WITH {READINGS}
SELECT *, {is_holiday("ds")} AS is_holiday,
       (SELECT avg({finite_or_null_sql("w.temperature")}) FROM weather_hourly w WHERE obs_time = ds)
           AS temperature
FROM (SELECT ds, sum(kwh) AS y, count(*) AS n_meters FROM meter_hours GROUP BY 1)"""

STREAM_METER_FILES = f"WITH {CSV_LINES} SELECT * FROM resent"
