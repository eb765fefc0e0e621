"""Custom exceptions raised by the library."""


class ConfigError(ValueError):
    """A setting is unknown or has an invalid value."""


class DataQualityError(RuntimeError):
    """The data failed a quality check for the requested step."""


class MissingColumnsError(DataQualityError):
    """A table is missing required columns."""


class NoModelError(RuntimeError):
    """Forecasts were requested, but there is no active model."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first, so no changes from this write became visible."""
