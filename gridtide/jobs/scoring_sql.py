"""DuckDB SQL equivalent of the ``scoring`` job."""

from gridtide.plans.inputs_sql import BEST_VERSION, HISTORY, LATEST_TIMESTAMP, SCORING


def build_forecast_sql(hours_back: list[int]) -> str:
    """Build SQL that forecasts 24 hours from each origin, ``hours_back`` before the latest load."""
    return f"""
WITH RECURSIVE {HISTORY},
origins AS (SELECT {LATEST_TIMESTAMP} - to_hours(unnest({hours_back})) AS origin),
starts AS (
    SELECT {BEST_VERSION} AS model_version, unique_id, origin, 24 AS horizon,
           list(y ORDER BY ds) AS ys
    FROM origins JOIN history ON ds BETWEEN origin - INTERVAL 8760 HOUR AND origin
    GROUP BY unique_id, origin HAVING max(ds) = origin),
{SCORING}
SELECT * EXCLUDE (model_version) FROM forecasts"""


BATCH_SCORING_JOB = build_forecast_sql([0])
