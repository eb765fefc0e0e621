"""Tests that settings are validated at load time rather than partway through a job."""

from pathlib import Path

import pytest

from gridtide.config import DEFAULT_SETTINGS
from gridtide.errors import ConfigError
from gridtide.forecasting.candidates import Candidate
from gridtide.forecasting.transforms import ExpandingMean, RollingMean


def features(**config):
    return DEFAULT_SETTINGS.with_config({"features": config}).features


def test_example_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.yaml"
    assert DEFAULT_SETTINGS.with_file(example_path) == DEFAULT_SETTINGS


def test_lag_transforms_are_built_in_lag_order():
    config = {"24": [{"type": "rollingmean"}], 1: [{"type": "ExpandingMean"}]}
    assert features(lag_transforms=config).lag_transforms == (
        ExpandingMean(1),
        RollingMean(24, 24),
    )


def test_empty_list_disables_features_and_null_keeps_defaults():
    spec = features(differences=[], lags=None)
    assert (spec.differences, spec.lags, spec.lookback) == ((), (1, 24, 168), 168)


def test_single_node_model_settings_are_translated():
    params = [{"num_leaves": 128, "verbosity": -1}, {"random_state": 3}]
    config = {"models": {"trees": {"type": "LightGBM", "params_list": params}}}
    assert DEFAULT_SETTINGS.with_config(config).models == (
        Candidate("trees_0", "gbt", {"num_leaves": 128}),
        Candidate("trees_1", "gbt", {"seed": 3}),
    )


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ({"lag_transforms": ["RollingMean"]}, "must map each lag"),
        ({"lag_transforms": {"one": []}}, "A lag must be a whole number"),
        ({"lag_transforms": {1: {"type": "RollingMean"}}}, "must be a list"),
        ({"lag_transforms": {1: [{"type": "Median"}]}}, "Unknown lag transform"),
        (
            {"lag_transforms": {1: [{"type": "RollingMean", "size": 3}]}},
            "Wrong parameters",
        ),
        ({"lags": [0]}, "A lag must be a whole number"),
        ({"lags": [1, 1]}, "more than once"),
        ({"date_features": ["season"]}, "Unknown date features"),
        ({"freq": "often"}, "freq must look like"),
    ],
)
def test_rejects_invalid_feature_config(config, complaint):
    with pytest.raises(ConfigError, match=complaint):
        features(**config)


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ({"trainer": {}}, "Unknown section"),
        ({"database": {"password": ""}}, "Unknown setting"),
        ({"history": {"hours": -1}}, "hours must be a whole number"),
        ({"history": {"strict": "no"}}, "true or false"),
        ({"models": {}}, "at least one"),
        ({"models": {"m": {"type": "knn", "params_list": [{}]}}}, "Unknown model type"),
        (
            {"models": {"m": {"type": "linear", "params_list": []}}},
            "non-empty params_list",
        ),
        (
            {"models": {"m": {"type": "linear", "params_list": [1]}}},
            "must be a mapping",
        ),
        (
            {"models": {"m": {"type": "linear", "params_list": [{"depth": 1}]}}},
            "Wrong parameters",
        ),
    ],
)
def test_rejects_invalid_settings(config, complaint):
    with pytest.raises(ConfigError, match=complaint):
        DEFAULT_SETTINGS.with_config(config)
