"""A fitted model bundled with its feature specification."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from gridtide.forecasting.features import build_target_series
from gridtide.forecasting.predictors import (
    Predictor,
    predictor_from_dict,
    predictor_to_dict,
)
from gridtide.forecasting.recursion import forecast
from gridtide.forecasting.spec import FeatureSpec
from gridtide.forecasting.starts import (
    build_scoring_starts,
    build_per_series_scoring_starts,
)
from gridtide.operators.forecasts import FORECAST_COLUMNS
from gridtide.sources.locations import Location


@dataclass(frozen=True)
class Forecaster:
    """A named predictor and the feature spec needed to forecast from load history."""

    alias: str
    spec: FeatureSpec
    predictor: Predictor

    @classmethod
    def load(cls, file: Location) -> Forecaster:
        """Load a forecaster from a JSON file written by ``save``."""
        data = file.read_json()
        spec = FeatureSpec.from_config(data["features"])
        return cls(data["alias"], spec, predictor_from_dict(data["predictor"]))

    def save(self, file: Location) -> Location:
        """Atomically write the forecaster to a single JSON file containing no executable code."""
        predictor_dict = predictor_to_dict(self.predictor)
        file.create_json(
            {
                "alias": self.alias,
                "features": self.spec.to_config(),
                "predictor": predictor_dict,
            }
        )
        return file

    def starts_at(
        self, history: DataFrame, exog: DataFrame, origin: datetime | None, horizon: int
    ) -> DataFrame:
        """Build the initial states for forecasting all series from a common origin."""
        return build_scoring_starts(
            build_target_series(history, self.spec), self.spec, exog, origin, horizon
        )

    def starts_at_own_end(
        self, history: DataFrame, exog: DataFrame, horizon: int
    ) -> DataFrame:
        """Build the initial states for forecasting each series from its last observation."""
        series = build_target_series(history, self.spec)
        return build_per_series_scoring_starts(series, self.spec, exog, horizon)

    def forecast(self, initial_states: DataFrame) -> DataFrame:
        """Forecast from the initial states and return rows in the forecast table schema."""
        forecasts = forecast(initial_states, self.spec, {self.alias: self.predictor})
        return forecasts.withColumnRenamed("origin", "forecast_origin_ts").select(
            *FORECAST_COLUMNS
        )
