"""DuckDB SQL equivalents of the exact queries in ``meter_load``."""

from gridtide.plans.inputs_sql import (
    READINGS,
    filled_weather_sql,
    finite_or_null_sql,
    is_holiday,
)

_GROUPS = f"""{READINGS},
members AS (
    SELECT meter_id, row_number() OVER (ORDER BY meter_id) - 1 AS place,
           'group_' || (place // 20 + 1) AS unique_id
    FROM (SELECT DISTINCT meter_id FROM valid))"""

_WEATHER_HOURS = (
    "SELECT obs_time AS ds FROM weather_hourly WHERE ds = date_trunc('hour', ds)"
)
_FILLED_WEATHER = filled_weather_sql(
    "(SELECT min(ds) FROM hours)", "(SELECT max(ds) FROM hours)"
)

HOURLY_METER_LOAD = f"WITH {READINGS} SELECT * FROM meter_hours"

METER_GROUPS = f"""
WITH {_GROUPS}
SELECT meter_id, unique_id, (place % 20 + 1)::INT AS member_no,
       (count(*) OVER (PARTITION BY unique_id))::INT AS group_size
FROM members"""

GROUP_HOURLY_LOAD = f"""
WITH {_GROUPS}
SELECT unique_id, ds, sum(kwh) AS y, count(*) AS n_meters
FROM meter_hours JOIN members USING (meter_id) GROUP BY 1, 2"""

HOLIDAY_DAILY_LOAD = f"""
WITH {READINGS}
SELECT *, {is_holiday("reading_date")} AS is_holiday
FROM (SELECT meter_id, tstp::DATE AS reading_date, sum(kwh) AS kwh FROM readings GROUP BY 1, 2)"""

WEATHER_HOURLY_FILL = (
    f"WITH hours AS ({_WEATHER_HOURS}), {_FILLED_WEATHER} SELECT * FROM weather"
)

METER_LOAD_WITH_WEATHER = f"""
WITH {READINGS}, hours AS ({_WEATHER_HOURS} UNION SELECT ds FROM meter_hours), {_FILLED_WEATHER}
SELECT meter_id, ds, kwh, temperature, humidity FROM meter_hours LEFT JOIN weather USING (ds)"""

FUTURE_WEATHER_GRID = f"""
WITH {READINGS},
origin AS (SELECT date_trunc('hour', max(tstp)) FROM valid),
coming AS (
    SELECT obs_time AS ds, avg({finite_or_null_sql("temperature")}) AS temperature FROM weather_hourly
    WHERE obs_time > (FROM origin) GROUP BY 1 ORDER BY 1 LIMIT 24),
grid AS (
    SELECT meter_id, (FROM origin) + to_hours(unnest(range(1, 25))) AS ds
    FROM (SELECT DISTINCT meter_id FROM valid))
SELECT meter_id, ds, temperature, {is_holiday("grid.ds")} AS is_holiday
FROM grid LEFT JOIN coming USING (ds)"""
