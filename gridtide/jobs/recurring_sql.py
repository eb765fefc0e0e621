"""DuckDB SQL equivalent of the hourly scoring job in ``recurring``."""

from gridtide.jobs.scoring_sql import build_forecast_sql

SCHEDULED_SCORING_JOB = build_forecast_sql([2, 1, 0])
