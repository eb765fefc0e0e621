"""Household load aggregated by hour, day and group, with weather and holiday features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.functions.times import floor_hour, time_literal
from gridtide.operators.calendar import (
    hourly_weather,
    upcoming_weather,
    weather_coverage,
    with_holiday_flag,
    with_nearest_weather,
)
from gridtide.operators.horizon import with_future_steps
from gridtide.operators.keys import join_lookup
from gridtide.operators.rollup import assign_groups, daily_load, group_load, hourly_load
from gridtide.operators.sketches import approximate_quantiles
from gridtide.plans.inputs import read_readings, read_weather
from gridtide.sources.runs import JobRun
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import read_table


def hourly_meter_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum measured energy per meter and clock hour, omitting hours without readings."""
    return hourly_load(read_readings(spark, tables_dir))


def meter_groups(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the group, member number and group size for each meter that has readings."""
    groups_df, _ = assign_groups(
        read_readings(spark, tables_dir), settings.meters.group_size
    )
    return groups_df


def group_hourly_load(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum energy per group and clock hour over all meters and dates, without imputation."""
    return group_load(read_readings(spark, tables_dir), settings.meters.group_size)


def holiday_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum energy per meter and day, and add a holiday flag."""
    daily_df = daily_load(read_readings(spark, tables_dir))
    return with_holiday_flag(
        daily_df, read_table(spark, tables_dir, "bank_holidays"), "reading_date"
    )


def weather_hourly_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return gap-filled numeric weather for every hour in the station's observation range."""
    weather_df = read_weather(spark, tables_dir)
    start, end, _ = weather_coverage(weather_df)
    return hourly_weather(weather_df, start, end)


def meter_load_with_weather(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join hourly meter load with temperature and humidity, and report all-null weather columns."""
    weather_df = read_table(spark, tables_dir, "weather_hourly")
    weather_df = weather_df.select("obs_time", "temperature", "humidity")
    with JobRun(spark, "meter_load_with_weather", output_dir) as run:
        start, end, null_columns = weather_coverage(weather_df)
        run.report(null_columns=null_columns)
    hourly_df = hourly_load(read_readings(spark, tables_dir)).drop("n_readings")
    return with_nearest_weather(hourly_df, weather_df, start, end)


def future_weather_grid(
    spark: SparkSession, tables_dir: str, n_hours: int = 24
) -> DataFrame:
    """Build a temperature and holiday grid per meter for ``n_hours`` after the latest reading."""
    readings_df = read_readings(spark, tables_dir)
    meters = materialize(
        readings_df.groupBy("meter_id").agg(F.max("tstp").alias("last_time")),
        origin=floor_hour(F.max("last_time")),
    )
    origin = meters.figures["origin"]
    weather_df = upcoming_weather(
        read_table(spark, tables_dir, "weather_hourly"), origin, n_hours
    )
    grid_df = with_future_steps(meters.rows, time_literal(origin), n_hours)
    grid_df = join_lookup(grid_df, weather_df, ["ds"], "left", n_rows=n_hours)
    features_df = with_holiday_flag(
        grid_df, read_table(spark, tables_dir, "bank_holidays")
    )
    return features_df.select("meter_id", "ds", "temperature", "is_holiday")


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quartiles and the 99th percentile of readings by hour of day."""
    readings_df = read_readings(spark, tables_dir).withColumn(
        "hour_of_day", F.hour("tstp")
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return approximate_quantiles(
        readings_df, "hour_of_day", "kwh", quantiles, count_as="n_values"
    )
