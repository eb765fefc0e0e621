"""Lag features, regressors, recursive forecasts, cross-validation and the model registry."""
