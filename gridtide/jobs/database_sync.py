"""Jobs for deployments that store load, features and forecasts in a relational database.

The connection comes from the ``database`` settings, falling back to the session's
``spark.gridtide.jdbc.url``. If neither is set, an embedded database in the output folder is used,
which works on a single machine only.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.errors import DataQualityError
from gridtide.forecasting.registry import ModelRegistry
from gridtide.functions.numbers import finite_or_null
from gridtide.jobs.meter_etl import build_group_load
from gridtide.jobs.scoring import score
from gridtide.jobs.training import train
from gridtide.operators.calendar import numeric_columns
from gridtide.operators.compare import with_outcome
from gridtide.operators.forecasts import (
    FORECAST_KEY,
    get_latest_deliveries,
    get_rejected_deliveries,
)
from gridtide.operators.history import (
    SERIES_KEY,
    normalize_history,
    deduplicate_history,
    latest_time,
)
from gridtide.operators.horizon import get_exog_features
from gridtide.plans.inputs import read_expected, read_history
from gridtide.sources.database import Database
from gridtide.sources.runs import JobRun
from gridtide.sources.tables import read_table

JDBC_URL_KEY = "spark.gridtide.jdbc.url"


def database_table_io(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the database tables, then summarize the data available for scoring per series."""
    load = deduplicate_history(read_history(spark, tables_dir, settings))
    exog = read_expected(spark, tables_dir, settings)
    features = get_exog_features(exog, numeric_columns(exog.drop("id")))
    deliveries = read_table(spark, tables_dir, "forecast_batches")
    forecasts = get_latest_deliveries(deliveries).drop("delivery_id")
    with JobRun(spark, "database_sync", output_dir) as run:
        database = connect(run, settings)
        run.quarantine("deliveries", get_rejected_deliveries(deliveries))
        replace_inputs(run, database, load, features, settings)
        upsert_forecasts(run, database, forecasts, settings)
        return run.snapshot("series_status", series_status(database, settings)).rows


def database_etl_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build group load and its feature calendar from meter exports; write both to the database."""
    with JobRun(
        spark, "database_etl", output_dir, settings.runs.fail_on_refusal
    ) as run:
        load, calendar = build_group_load(run, tables_dir, settings.meters)
        if not run.is_refused:
            replace_inputs(run, connect(run, settings), load, calendar, settings)
    return load


def database_training_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on recent load from the database and return the forecasts for the test day."""
    with JobRun(
        spark, "database_training", output_dir, settings.runs.fail_on_refusal
    ) as run:
        ModelRegistry(run.home).in_use(tables_dir)
        return train(
            run, _extract_history(run, connect(run, settings), settings), settings
        )


def database_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast from the database's recent load and future features, and upsert the results.

    Returns the database's forecast table with the upsert outcome of each row.
    """
    with JobRun(spark, "database_scoring", output_dir) as run:
        step = ModelRegistry(run.home).require_in_use(tables_dir).forecaster.spec.step
        database = connect(run, settings)
        table = settings.database.forecast_table
        history = _extract_history(run, database, settings)
        origin = latest_time(history)
        if origin is None:
            raise DataQualityError(
                f"The table {settings.history.table} has no usable load"
            )
        end = origin + settings.scoring.horizon * step
        exog = database.read_after(settings.scoring.feature_table, origin, end)
        forecasts = score(run, history, exog, origin, settings)

        existing = forecasts.limit(0)
        if database.has_table(table):
            existing = run.snapshot(
                "earlier_forecasts", database.read_after(table, origin, end)
            ).rows
        upsert_forecasts(run, database, forecasts, settings)
    return with_outcome(database.read(table), existing, forecasts, FORECAST_KEY)


def connect(run: JobRun, settings: Settings) -> Database:
    """Resolve the run's database: configured Postgres, then the session JDBC URL, then embedded."""
    spark, db_config = run.spark, settings.database
    if db_config.name:
        database = Database.postgres(
            spark, db_config.host, db_config.name, db_config.user, db_config.port
        )
    elif url := spark.conf.get(JDBC_URL_KEY, None):
        database = Database(spark, url)
    else:
        database = Database.embedded(spark, run.home.path)
    return replace(database, connections=db_config.connections)


def replace_inputs(
    run: JobRun,
    database: Database,
    load: DataFrame,
    features: DataFrame,
    settings: Settings,
) -> None:
    """Overwrite the database's load and feature tables. Both inputs must have unique keys."""
    n_load = database.replace(
        settings.history.table, _nullify_non_finite(load), SERIES_KEY, ["y"]
    )
    n_features = database.replace(
        settings.scoring.feature_table, _nullify_non_finite(features), ["ds"]
    )
    run.report(load_rows=n_load, feature_rows=n_features)


def upsert_forecasts(
    run: JobRun, database: Database, df: DataFrame, settings: Settings
) -> None:
    """Atomically upsert forecasts into the database's forecast table."""
    table = settings.database.forecast_table
    value_columns = ["horizon_index", "y_pred"]
    run.report(forecast_rows=database.upsert(table, df, FORECAST_KEY, value_columns))


def series_status(database: Database, settings: Settings) -> DataFrame:
    """Summarize recent load, stored forecasts and future feature coverage for each series."""
    load_stats = (
        database.read_recent(settings.history.table, settings.history.hours)
        .groupBy("unique_id")
        .agg(
            F.count("*").alias("n_recent_rows"),
            F.max("ds").alias("last_ds"),
            F.avg("y").alias("mean_y"),
        )
    )
    forecast_stats = (
        database.read(settings.database.forecast_table)
        .groupBy("unique_id")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.max("forecast_origin_ts").alias("last_origin"),
        )
    )
    origin = database.latest_time(settings.history.table)
    n_feature_hours = _count_feature_hours(database, origin, settings) if origin else 0
    return (
        load_stats.join(forecast_stats, "unique_id", "full")
        .fillna(0, ["n_recent_rows", "n_forecasts"])
        .withColumn("n_feature_hours", F.lit(n_feature_hours).cast("long"))
    )


def _count_feature_hours(
    database: Database, origin: datetime, settings: Settings
) -> int:
    end = origin + settings.scoring.horizon * settings.features.step
    future_features = database.read_after(settings.scoring.feature_table, origin, end)
    return future_features.dropna(
        subset=list(settings.features.dynamic_features)
    ).count()


def _extract_history(run: JobRun, database: Database, settings: Settings) -> DataFrame:
    """Snapshot the recent load so all steps see the same rows without re-querying the database."""
    config = settings.history
    recent_load = database.read_recent(config.table, config.hours, config.time_column)
    return run.snapshot(
        "extract", normalize_history(recent_load, *config.role_columns)
    ).rows


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since not every database can store them."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: finite_or_null(name) for name in double_columns})
