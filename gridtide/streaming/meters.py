"""Streaming jobs that ingest and aggregate meter readings."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.blocks import merge_blocks, pack_blocks
from gridtide.operators.calendar import weather_means, with_holiday_flag
from gridtide.operators.keys import join_lookup
from gridtide.operators.meter_csv import (
    RESEND_DEDUP_ORDER,
    deduplicate_lines,
    parse_lines,
    get_rejected_lines,
)
from gridtide.operators.readings import (
    READING_KEY,
    get_rejected_readings,
    get_valid_readings,
)
from gridtide.operators.rollup import hourly_load_of_blocks, total_load_of_blocks
from gridtide.sources.locations import Location
from gridtide.sources.runs import resolve_stream_folder
from gridtide.sources.tables import read_table, stream_table
from gridtide.streaming.live_table import DayLog, LiveTable
from gridtide.threads import run_concurrently


class _HourlySums(LiveTable):
    """Hourly sums of readings. Affected blocks are recomputed to avoid counting duplicates."""

    def __init__(self, folder: Location, per: Sequence[str], schema: str):
        super().__init__(folder)
        self._block_key = [*per, "block"]
        self._readings = DayLog(folder / "readings", "block")
        self._sums = self.table("hourly", [*per, "ds"], schema=schema)

    @abstractmethod
    def _summarize(self, blocks_df: DataFrame) -> DataFrame:
        """Aggregate into hourly rows, given all packed readings for those hours."""

    def apply(self, batch_df: DataFrame, tag: int) -> None:
        staged, _ = run_concurrently(
            self.spark,
            lambda: self._readings.stage(pack_blocks(get_valid_readings(batch_df))),
            lambda: self.quarantine(get_rejected_readings(batch_df), tag),
        )
        affected_keys_df = staged.rows.select(self._block_key).distinct()
        existing_df = join_lookup(
            self._readings.on_days_of(staged),
            affected_keys_df,
            self._block_key,
            "left_semi",
        )
        self._sums.upsert(
            self._summarize(merge_blocks(staged.rows.unionByName(existing_df)))
        )
        self._readings.add(staged)

    def read(self) -> DataFrame:
        return self._sums.read()


class HourlyMeterLoad(_HourlySums):
    """Hourly energy consumption per meter."""

    def __init__(self, folder: Location):
        schema = "meter_id string, ds timestamp_ntz, kwh double, n_readings bigint"
        super().__init__(folder, ["meter_id"], schema)

    def _summarize(self, blocks_df: DataFrame) -> DataFrame:
        return hourly_load_of_blocks(blocks_df)


class TotalLoad(_HourlySums):
    """Hourly energy consumption across all meters, enriched with holiday flag and temperature."""

    def __init__(self, folder: Location, tables_dir: str):
        schema = "ds timestamp_ntz, y double, n_meters bigint, is_holiday int, temperature double"
        super().__init__(folder, [], schema)
        self._tables_dir = tables_dir

    def _summarize(self, blocks_df: DataFrame) -> DataFrame:
        # Reload both lookup tables for each batch, since they grow while the stream runs.
        holidays_df = read_table(self.spark, self._tables_dir, "bank_holidays")
        weather_df = read_table(self.spark, self._tables_dir, "weather_hourly")
        df = with_holiday_flag(total_load_of_blocks(blocks_df), holidays_df)
        return df.join(
            weather_means(weather_df.select("obs_time", "temperature")), "ds", "left"
        )


class LatestReadings(LiveTable):
    """Readings deduplicated by meter and timestamp, preferring the most recent CSV file."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        schema = (
            "meter_id string, tstp timestamp_ntz, kwh double, received_at timestamp_ntz"
        )
        self._readings = self.table(
            "readings", READING_KEY, prefer=RESEND_DEDUP_ORDER, schema=schema
        )

    def apply(self, batch_df: DataFrame, tag: int) -> None:
        lines_df = parse_lines(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._readings.upsert(deduplicate_lines(lines_df)),
            lambda: self.quarantine(get_rejected_lines(lines_df), tag),
        )

    def read(self) -> DataFrame:
        return self._readings.read()


def stream_hourly_meter_load(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly load per meter as readings and corrections arrive."""
    table = HourlyMeterLoad(
        resolve_stream_folder(spark, "hourly_meter_load", output_dir)
    )
    return table.run(stream_table(spark, tables_dir, "meter_readings"), every)


def stream_total_load_with_weather(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain total hourly load across all meters, enriched with holiday flag and temperature."""
    table = TotalLoad(
        resolve_stream_folder(spark, "total_load", output_dir), tables_dir
    )
    return table.run(stream_table(spark, tables_dir, "meter_readings"), every)


def stream_meter_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming meter CSV files, keeping the latest value per meter and timestamp."""
    table = LatestReadings(resolve_stream_folder(spark, "meter_files", output_dir))
    return table.run(stream_table(spark, tables_dir, "meter_files"), every)
