"""Lag transforms: features computed as statistics over a series' history.

Each has two implementations that must agree: a window expression for building training rows, and
a vectorized NumPy version that computes the next value for many series during forecasting.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gridtide.errors import ConfigError
from gridtide.operators.series import OrderedSeries, Tally

DEFAULT_WINDOW_SIZE = 24

_TRANSFORM_TYPES: dict[str, type[LagTransform]] = {}


class Past(NamedTuple):
    """Target history before the current forecast step, with one row per series."""

    recent: np.ndarray
    total: np.ndarray
    count: np.ndarray


def parse_positive_int(value: Any, label: str) -> int:
    """Parse a positive integer from an int or a string of digits."""
    if not re.fullmatch("0*[1-9][0-9]*", str(value)):
        raise ConfigError(f"{label} must be a whole number from 1, not {value!r}")
    return int(value)


def lag_transform(cls: type[LagTransform]) -> type[LagTransform]:
    """Register the decorated class so configs and saved models can reference it by name."""
    _TRANSFORM_TYPES[cls.type_key()] = cls
    return cls


@dataclass(frozen=True)
class LagTransform(ABC):
    """A statistic of the target over a window ending ``lag`` rows before the current row."""

    lag: int

    def __post_init__(self) -> None:
        parse_positive_int(self.lag, "A lag")

    @classmethod
    def type_key(cls) -> str:
        """Return the case-insensitive type name used in configuration."""
        return cls.__name__.lower()

    @property
    def short_name(self) -> str:
        """The feature name used when this is the only transform of its type."""
        return re.sub("(?<!^)(?=[A-Z])", "_", type(self).__name__).lower()

    @property
    def full_name(self) -> str:
        """The feature name including all parameter values."""
        return "_".join(
            [self.short_name, *(str(value) for value in asdict(self).values())]
        )

    @property
    def reach(self) -> int:
        """The lookback, in rows, over which individual target values are required."""
        return self.lag

    @abstractmethod
    def add_to(
        self, series: OrderedSeries, target_col: str, output_col: str
    ) -> OrderedSeries:
        """Add the feature column to every historical row."""

    @abstractmethod
    def next_value(self, history: Past) -> np.ndarray:
        """Compute the feature for the step immediately after ``history``."""


@lag_transform
class ExpandingMean(LagTransform):
    """The cumulative mean of the target, lagged by ``lag`` rows."""

    def add_to(
        self, series: OrderedSeries, target_col: str, output_col: str
    ) -> OrderedSeries:
        if self.lag > 1:
            series = series.with_columns(
                _shifted=F.lag(target_col, self.lag - 1).over(series.window)
            )
            target_col = "_shifted"
        with_totals = series.preceding(
            _total=Tally.sum(target_col), _count=Tally.count(target_col)
        )
        return with_totals.with_columns(
            **{output_col: F.try_divide("_total", "_count")}
        )

    def next_value(self, history: Past) -> np.ndarray:
        excluded = history.recent[:, history.recent.shape[1] - self.lag + 1 :]
        return (history.total - excluded.sum(axis=1)) / (
            history.count - excluded.shape[1]
        )


@dataclass(frozen=True)
class RollingWindow(LagTransform):
    """A statistic over ``window_size`` rows ending at the lag; null until the window is full."""

    window_size: int = DEFAULT_WINDOW_SIZE

    def __post_init__(self) -> None:
        super().__post_init__()
        parse_positive_int(self.window_size, "A window size")

    @property
    def reach(self) -> int:
        return self.lag + self.window_size - 1

    @abstractmethod
    def of_rows(self, col: Column, window: WindowSpec) -> Column:
        """Build the statistic as a window expression over rows ``-reach`` to ``-lag``."""

    @abstractmethod
    def of_arrays(self, values: np.ndarray) -> np.ndarray:
        """Compute the statistic for each row of a matrix."""

    def add_to(
        self, series: OrderedSeries, target_col: str, output_col: str
    ) -> OrderedSeries:
        is_window_full = F.lag(target_col, self.reach).over(series.window).isNotNull()
        statistic = self.of_rows(F.col(target_col), series.window)
        return series.with_columns(**{output_col: F.when(is_window_full, statistic)})

    def next_value(self, history: Past) -> np.ndarray:
        return self.of_arrays(history.recent[:, -self.reach :][:, : self.window_size])


@lag_transform
class RollingMean(RollingWindow):
    """The mean of the target over a rolling window.

    Spark recomputes a sliding frame's sum for every row, so the window sum is built from partial
    sums of small blocks. No subtraction is used, so values outside the window cannot affect it.
    """

    def add_to(
        self, series: OrderedSeries, target_col: str, output_col: str
    ) -> OrderedSeries:
        block_window = series.window.rowsBetween(1 - math.isqrt(self.window_size), 0)
        with_block_sums = series.with_columns(
            _block_sum=F.sum(target_col).over(block_window)
        )
        return super().add_to(with_block_sums, target_col, output_col)

    def of_rows(self, col: Column, window: WindowSpec) -> Column:
        block_size = math.isqrt(self.window_size)
        remainder_start = self.lag + self.window_size // block_size * block_size
        block_sums = (
            F.lag("_block_sum", offset)
            for offset in range(self.lag, remainder_start, block_size)
        )
        remainder = (
            F.lag(col, offset) for offset in range(remainder_start, self.reach + 1)
        )
        return (
            sum(term.over(window) for term in (*block_sums, *remainder))
            / self.window_size
        )

    def of_arrays(self, values: np.ndarray) -> np.ndarray:
        return values.mean(axis=1)


def transforms_from_config(config: Any) -> tuple[LagTransform, ...]:
    """Build transforms from a mapping such as ``{24: [{"type": "RollingMean"}]}``."""
    if not isinstance(config, Mapping):
        raise ConfigError("lag_transforms must map each lag to a list of transforms")
    transforms = []
    for lag, items in config.items():
        lag = parse_positive_int(lag, "A lag")
        if not isinstance(items, list | tuple):
            raise ConfigError(f"The transforms of lag {lag} must be a list")
        transforms += [_transform_from_config(lag, item) for item in items]
    return tuple(transforms)


def transforms_to_config(transforms: Sequence[LagTransform]) -> dict[str, list[dict]]:
    """Serialize transforms to a mapping accepted by ``transforms_from_config``."""
    config: dict[str, list[dict]] = {}
    for transform in transforms:
        item = {"type": type(transform).__name__, **asdict(transform)}
        config.setdefault(str(item.pop("lag")), []).append(item)
    return config


def _transform_from_config(lag: int, item: Any) -> LagTransform:
    match item:
        case {"type": str(name), **parameters} if name.lower() in _TRANSFORM_TYPES:
            try:
                return _TRANSFORM_TYPES[name.lower()](lag, **parameters)
            except TypeError as error:
                raise ConfigError(
                    f"Wrong parameters in the lag transform {item!r}"
                ) from error
    raise ConfigError(
        f"Unknown lag transform {item!r}; types are {sorted(_TRANSFORM_TYPES)}"
    )
