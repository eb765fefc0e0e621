"""DataFrame operators on meter readings, load series, forecasts and run records."""
