"""DuckDB SQL equivalents of the ``meter_etl`` jobs."""

from gridtide.plans.inputs_sql import IMPUTED, SPANS, filled_weather_sql, is_holiday

_FIRST_HOUR = "(SELECT start_date::TIMESTAMP FROM best)"
_LAST_HOUR = "(SELECT end_date::TIMESTAMP FROM best)"
_FEATURES = (
    f"{is_holiday('weather.ds')} AS is_holiday, weather.* EXCLUDE (ds, n_filled)"
)

METER_ETL_JOB = f"""
WITH {SPANS},
members AS (
    SELECT meter_id, 'group_' || ((row_number() OVER (ORDER BY meter_id) + 19) // 20) AS unique_id
    FROM best_grid GROUP BY 1 HAVING (count(*) - count(kwh)) / count(*) <= 0.01),
grid AS (SELECT * FROM best_grid SEMI JOIN members USING (meter_id)),
{IMPUTED},
group_hours AS (
    SELECT unique_id, date_trunc('hour', tstp) AS ds, sum(kwh) AS y
    FROM imputed JOIN members USING (meter_id) GROUP BY 1, 2),
{filled_weather_sql(_FIRST_HOUR, _LAST_HOUR)}
SELECT group_hours.*, {_FEATURES} FROM group_hours JOIN weather USING (ds)"""

EXOG_CALENDAR_JOB = f"""
WITH {SPANS}, {filled_weather_sql(_FIRST_HOUR, f"{_LAST_HOUR} + INTERVAL 7 DAY")}
SELECT ds, {_FEATURES} FROM weather"""
