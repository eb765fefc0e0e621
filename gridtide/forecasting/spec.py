"""Target and feature configuration for a forecaster."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import timedelta
from typing import Any

from gridtide.errors import ConfigError
from gridtide.forecasting.transforms import (
    ExpandingMean,
    LagTransform,
    RollingMean,
    parse_positive_int,
    transforms_from_config,
    transforms_to_config,
)
from gridtide.functions.times import DATE_FEATURES, DAY, HOUR

_FREQUENCY_UNITS = {"min": timedelta(minutes=1), "h": HOUR, "d": DAY}


@dataclass(frozen=True)
class FeatureSpec:
    """The target and features of a forecaster. An empty tuple disables that feature type.

    Attributes:
        differences: Differencing periods in rows, applied in order to ``y`` to get target ``z``.
        lags: Lags of ``z`` as row offsets. Offsets are positional and ignore gaps in time.
        lag_transforms: Statistics computed over lagged values of ``z``.
        date_features: Names of calendar features extracted from the row's timestamp.
        dynamic_features: Columns whose future values are known in advance.
        static_features: Columns whose last value per series is carried forward over the horizon.
        freq: The interval between rows, such as ``h``, ``30min`` or ``d``.
    """

    differences: tuple[int, ...] = (24,)
    lags: tuple[int, ...] = (1, 24, 168)
    lag_transforms: tuple[LagTransform, ...] = (ExpandingMean(1), RollingMean(24, 48))
    date_features: tuple[str, ...] = ("hour", "dayofweek")
    dynamic_features: tuple[str, ...] = ("is_holiday", "temperature")
    static_features: tuple[str, ...] = ()
    freq: str = "h"

    def __post_init__(self) -> None:
        normalized = {
            "differences": tuple(
                parse_positive_int(d, "A difference") for d in self.differences
            ),
            "lags": tuple(parse_positive_int(lag, "A lag") for lag in self.lags),
            # The config groups transforms by lag, so sort to keep the order stable on save/load.
            "lag_transforms": tuple(sorted(self.lag_transforms, key=lambda t: t.lag)),
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        if unknown := [
            name for name in self.date_features if name not in DATE_FEATURES
        ]:
            raise ConfigError(
                f"Unknown date features {unknown}; known are {list(DATE_FEATURES)}"
            )
        counts = Counter([*self.lags, *self.lag_transforms, *self.names])
        if duplicates := [feature for feature, n in counts.items() if n > 1]:
            raise ConfigError(
                f"The lags or features {duplicates} are configured more than once"
            )
        if not self.names:
            raise ConfigError("A forecaster needs at least one feature")
        _parse_frequency(self.freq)

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> FeatureSpec:
        """Build a spec from a config mapping, using defaults for missing or null settings."""
        if unknown := sorted(set(config) - {field.name for field in fields(cls)}):
            raise ConfigError(f"Unknown feature settings {unknown}")
        overrides = {name: value for name, value in config.items() if value is not None}
        for name, value in overrides.items():
            if name == "lag_transforms":
                overrides[name] = transforms_from_config(value)
            elif isinstance(value, list | tuple):
                overrides[name] = tuple(value)
            elif name != "freq":
                raise ConfigError(f"{name} must be a list, not {value!r}")
        return cls(**overrides)

    def to_config(self) -> dict[str, Any]:
        """Serialize the spec to a dict accepted by ``from_config``."""
        config = {field.name: getattr(self, field.name) for field in fields(self)}
        return config | {"lag_transforms": transforms_to_config(self.lag_transforms)}

    @property
    def step(self) -> timedelta:
        """The interval between consecutive rows."""
        return _parse_frequency(self.freq)

    @property
    def lookback(self) -> int:
        """The number of preceding rows required to compute all features."""
        offsets = [*self.lags, *(transform.reach for transform in self.lag_transforms)]
        return sum(self.differences) + max(offsets, default=0)

    @property
    def named_lags(self) -> dict[str, int]:
        """Lags keyed by feature name."""
        return {f"lag{lag}": lag for lag in self.lags}

    @property
    def named_transforms(self) -> dict[str, LagTransform]:
        """Lag transforms keyed by feature name."""
        name_counts = Counter(transform.short_name for transform in self.lag_transforms)
        return {
            t.full_name if name_counts[t.short_name] > 1 else t.short_name: t
            for t in self.lag_transforms
        }

    @property
    def input_columns(self) -> list[str]:
        """The feature columns required in the input history."""
        return [*self.dynamic_features, *self.static_features]

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        date_cols = [DATE_FEATURES[name].column for name in self.date_features]
        return [
            *self.named_lags,
            *self.named_transforms,
            *date_cols,
            *self.input_columns,
        ]


def _parse_frequency(freq: str) -> timedelta:
    match = re.fullmatch(r"([1-9][0-9]*)?(min|h|d)", str(freq).lower())
    if match is None:
        raise ConfigError(f"freq must look like 'h', '30min' or 'd', not {freq!r}")
    return int(match[1] or 1) * _FREQUENCY_UNITS[match[2]]


DEFAULT_FEATURES = FeatureSpec()
