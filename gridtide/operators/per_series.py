"""Per-series transformations with user-defined pandas functions."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from gridtide.operators.history import to_deduplicated_series

SeriesFunction = Callable[[pd.DataFrame], pd.DataFrame]


def transform_series(
    history: DataFrame, func: SeriesFunction, schema: str, lookback: int
) -> DataFrame:
    """Apply a pandas function to the deduplicated rows of each series, in time order.

    Hot series are passed to the function in overlapping segments, so the caller must specify how
    many preceding rows it needs.

    Args:
        history: Stored load history.
        func: Function that returns one output row per input row, in the same order.
        schema: Output schema of ``func``.
        lookback: Maximum number of preceding rows that an output row depends on.
    """
    return to_deduplicated_series(history, lookback).apply_in_pandas(func, schema)
