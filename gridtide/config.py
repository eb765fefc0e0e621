"""Batch job settings and their defaults."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import timedelta
from pathlib import Path
from typing import Any

from gridtide.errors import ConfigError
from gridtide.forecasting.candidates import (
    DEFAULT_CANDIDATES,
    Candidate,
    candidates_from_config,
)
from gridtide.forecasting.spec import DEFAULT_FEATURES, FeatureSpec
from gridtide.forecasting.transforms import parse_positive_int
from gridtide.operators.gaps import GapRule

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class MeterSettings:
    """Settings for aggregating raw meter exports into load per meter group.

    Attributes:
        n_files: Number of export files to load, in filename order, or ``"all"``.
        drop_faulty_meters: Whether to drop a meter entirely if it has any invalid reading.
        span_dates: Length of the common history in observed dates; about 1.1 years by default.
        whole_last_day: Whether the history includes its full last day or ends at 00:00 on that day.
        max_missing_ratio: Maximum fraction of missing time slots allowed for a meter to be kept.
        group_size: Number of meters summed into each series.
        days_ahead: Number of days that the feature calendar extends past the history.
    """

    n_files: int | str = "all"
    drop_faulty_meters: bool = False
    span_dates: int = 401
    whole_last_day: bool = False
    max_missing_ratio: float = 0.01
    group_size: int = 20
    days_ahead: int = 7


@dataclass(frozen=True)
class HistorySettings:
    """Settings for reading and validating the load history.

    Attributes:
        table: Name of the load history table.
        hours: Lookback window for training and scoring, measured from the latest row.
        max_gap_hours: Maximum gap between consecutive rows for a series to be used in training.
        strict: Whether invalid rows and series with gaps fail the job instead of being excluded.
        series_column: Name of the series ID column.
        time_column: Name of the timestamp column.
        target_column: Name of the target (load) column.
    """

    table: str = "load_history"
    hours: int = 8760
    max_gap_hours: int = 24
    strict: bool = False
    series_column: str = "unique_id"
    time_column: str = "ds"
    target_column: str = "y"

    @property
    def role_columns(self) -> tuple[str, str, str]:
        """The series ID, timestamp and target column names."""
        return self.series_column, self.time_column, self.target_column


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training and evaluating candidate models.

    Attributes:
        test_hours: Number of most recent hours held out as the test set.
        n_folds: Number of cross-validation folds.
        horizon: Number of forecast steps per fold.
        concurrent_fits: Maximum number of concurrent fits. Cache capacity also limits tree fits.
    """

    test_hours: int = 24
    n_folds: int = 4
    horizon: int = 24
    concurrent_fits: int = 8


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for generating forecasts.

    Attributes:
        horizon: Number of steps to forecast.
        from_own_end: Whether to forecast from each series' last row instead of the global latest.
        feature_table: Table of exogenous features for the forecast horizon.
    """

    horizon: int = 24
    from_own_end: bool = False
    feature_table: str = "exog_hours"


@dataclass(frozen=True)
class RunSettings:
    """Settings for failure handling and scheduled runs.

    Attributes:
        fail_on_refusal: Whether to raise an error when a result fails validation. Otherwise the job
            warns, skips the write and returns the result for inspection.
        catch_up: Whether a scheduled job backfills all missed runs instead of only the latest due.
        lease_minutes: Lease timeout: how long a crashed run blocks others. Active runs renew it.
    """

    fail_on_refusal: bool = False
    catch_up: bool = True
    lease_minutes: int = 15


@dataclass(frozen=True)
class DatabaseSettings:
    """PostgreSQL settings for the database jobs. The password is never stored in the settings.

    Attributes:
        name: Database name. If unset, no connection is made.
        host: Server hostname.
        port: Server port.
        user: Login username.
        connections: Maximum number of connections per read or write.
        forecast_table: Table that forecasts are upserted into.
    """

    name: str | None = None
    host: str = "localhost"
    port: int = 5432
    user: str = "postgres"
    connections: int = 8
    forecast_table: str = "forecasts"


@dataclass(frozen=True)
class Settings:
    """Top-level settings. A config file only needs to specify overrides of the defaults."""

    meters: MeterSettings = MeterSettings()
    history: HistorySettings = HistorySettings()
    features: FeatureSpec = DEFAULT_FEATURES
    models: tuple[Candidate, ...] = DEFAULT_CANDIDATES
    training: TrainingSettings = TrainingSettings()
    scoring: ScoringSettings = ScoringSettings()
    runs: RunSettings = RunSettings()
    database: DatabaseSettings = DatabaseSettings()

    def with_config(self, config: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides from a nested mapping. Unknown keys raise an error."""
        sections = [field.name for field in fields(self)]
        overrides = {}
        for name, values in config.items():
            if name not in sections:
                raise ConfigError(f"Unknown section {name!r}; known are {sections}")
            if not isinstance(values, Mapping):
                raise ConfigError(f"The section {name!r} must be a mapping")
            if name == "models":
                overrides[name] = candidates_from_config(values)
            elif name == "features":
                overrides[name] = FeatureSpec.from_config(
                    {**self.features.to_config(), **values}
                )
            else:
                overrides[name] = _override_section(getattr(self, name), values)
        return replace(self, **overrides)

    def with_file(self, path: str | Path) -> Settings:
        """Return a copy with overrides from a JSON or YAML file. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return self.with_config(json.loads(text))
        if yaml is None:
            raise ConfigError(
                f"Reading {path} needs PyYAML; install it or use a .json file"
            )
        return self.with_config(yaml.safe_load(text) or {})

    @property
    def gap_rule(self) -> GapRule:
        """The gap detection rule for the configured frequency."""
        return GapRule(
            self.features.step, longest=timedelta(hours=self.history.max_gap_hours)
        )


def _override_section(section: Any, values: Mapping[str, Any]) -> Any:
    types = {field.name: field.type for field in fields(section)}
    validated = {}
    for name, value in values.items():
        if name not in types:
            raise ConfigError(f"Unknown setting {name!r}; known are {list(types)}")
        if types[name] == "bool" and not isinstance(value, bool):
            raise ConfigError(f"{name} must be true or false, not {value!r}")
        validated[name] = (
            parse_positive_int(value, name) if types[name] == "int" else value
        )
    return replace(section, **validated)


DEFAULT_SETTINGS = Settings()
