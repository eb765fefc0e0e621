"""Registry of regressor types, and candidate models built from configuration."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from gridtide.errors import ConfigError
from gridtide.forecasting.linear import LinearRegressor
from gridtide.forecasting.mllib import SparkRegressor
from gridtide.forecasting.predictors import Predictor
from gridtide.forecasting.training_set import Regressor, TrainingSet

RegressorFactory = Callable[..., Regressor]

_MODEL_TYPES: dict[str, RegressorFactory] = {}

# Aliases for compatibility with configs written for single-machine libraries. Their logging and
# threading parameters do not apply on a cluster and are ignored.
_TYPE_ALIASES = {"lightgbm": "gbt", "gbr": "gbt", "rf": "forest"}
_PARAMETER_ALIASES = {"random_state": "seed", "min_child_samples": "min_samples_leaf"}
_IGNORED_PARAMETERS = ("verbosity", "verbose", "n_jobs")


def model_type(factory: RegressorFactory) -> RegressorFactory:
    """Register the decorated factory by name as a model type. Its arguments are hyperparameters."""
    _MODEL_TYPES[factory.__name__] = factory
    return factory


@model_type
def linear(fit_intercept: bool = True) -> Regressor:
    """Create an ordinary least squares regressor."""
    return LinearRegressor(fit_intercept)


@model_type
def ridge(alpha: float = 1.0, fit_intercept: bool = True) -> Regressor:
    """Create a linear regressor with L2 regularization."""
    return LinearRegressor(fit_intercept, ridge=alpha)


@model_type
def lasso(alpha: float = 1.0, fit_intercept: bool = True) -> Regressor:
    """Create a linear regressor with L1 regularization, which zeroes out weak features."""
    return LinearRegressor(fit_intercept, lasso=alpha)


@model_type
def gbt(
    n_estimators: int = 100,
    learning_rate: float = 0.1,
    num_leaves: int = 32,
    max_depth: int | None = None,
    min_samples_leaf: int = 20,
    max_bins: int = 32,
    validation_fraction: float = 0.0,
    tol: float = 0.001,
    seed: int = 0,
) -> Regressor:
    """Create a gradient-boosted tree regressor.

    Trees grow level-wise, with the depth derived from ``num_leaves`` unless ``max_depth`` is set.
    Setting ``validation_fraction`` enables early stopping once the relative improvement in
    validation error falls below ``tol``.
    """
    estimator = GBTRegressor(
        maxIter=n_estimators,
        stepSize=learning_rate,
        maxDepth=num_leaves.bit_length() - 1 if max_depth is None else max_depth,
        minInstancesPerNode=min_samples_leaf,
        maxBins=max_bins,
        validationTol=tol,
        seed=seed,
    )
    return SparkRegressor(estimator, validation_fraction)


@model_type
def forest(
    n_estimators: int = 100,
    max_depth: int = 10,
    min_samples_leaf: int = 1,
    max_features: str | float = "onethird",
    max_bins: int = 32,
    seed: int = 0,
) -> Regressor:
    """Create a random forest regressor."""
    estimator = RandomForestRegressor(
        numTrees=n_estimators,
        maxDepth=max_depth,
        minInstancesPerNode=min_samples_leaf,
        featureSubsetStrategy=str(max_features),
        maxBins=max_bins,
        seed=seed,
    )
    return SparkRegressor(estimator)


@dataclass(frozen=True)
class Candidate:
    """A model type and its hyperparameters, identified in results by an alias."""

    alias: str
    model_type: str
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.model_type not in _MODEL_TYPES:
            known_types = sorted(_MODEL_TYPES)
            raise ConfigError(
                f"Unknown model type {self.model_type!r}; known are {known_types}"
            )
        try:
            inspect.signature(_MODEL_TYPES[self.model_type]).bind(**self.params)
        except TypeError as error:
            raise ConfigError(f"Wrong parameters for {self.alias}: {error}") from error

    def fit(self, training_set: TrainingSet) -> Predictor:
        """Create a regressor of this model type and fit it."""
        return _MODEL_TYPES[self.model_type](**self.params).fit(training_set)


def candidates_from_config(models: Any) -> tuple[Candidate, ...]:
    """Expand ``{name: {"type": ..., "params_list": [...]}}`` into ``name_0``, ``name_1``, ..."""
    if not isinstance(models, Mapping) or not models:
        raise ConfigError(
            "models must map at least one name to its type and params_list"
        )
    candidates = []
    for name, model_config in models.items():
        match model_config:
            case {"type": str(type_name), "params_list": [_, *_] as params_list}:
                type_name = _TYPE_ALIASES.get(type_name.lower(), type_name.lower())
                for index, params in enumerate(params_list):
                    candidates.append(
                        Candidate(
                            f"{name}_{index}", type_name, _normalize_parameters(params)
                        )
                    )
            case _:
                raise ConfigError(
                    f"The model {name!r} needs a type and a non-empty params_list"
                )
    return tuple(candidates)


def _normalize_parameters(params: Any) -> dict[str, Any]:
    if not isinstance(params, Mapping):
        raise ConfigError(
            f"Each item of a params_list must be a mapping, not {params!r}"
        )
    return {
        _PARAMETER_ALIASES.get(name, name): value
        for name, value in params.items()
        if name not in _IGNORED_PARAMETERS
    }


_BOOSTING_PARAMS = {"learning_rate": 0.05, "n_estimators": 200}

BOOSTED = Candidate("gbt_0", "gbt", {**_BOOSTING_PARAMS, "num_leaves": 128})
BOOSTED_DEEP = Candidate("gbt_1", "gbt", {**_BOOSTING_PARAMS, "num_leaves": 512})
LINEAR = Candidate("lin_reg_0", "linear", {"fit_intercept": True})
LINEAR_NO_INTERCEPT = Candidate("lin_reg_1", "linear", {"fit_intercept": False})
RIDGE = Candidate("ridge", "ridge")
LASSO = Candidate("lasso", "lasso")
FOREST = Candidate("forest", "forest", {"n_estimators": 200, "max_depth": 10})

DEFAULT_CANDIDATES = (BOOSTED, BOOSTED_DEEP, LINEAR, LINEAR_NO_INTERCEPT)
