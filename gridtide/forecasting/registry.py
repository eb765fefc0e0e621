"""Model registry: the current champion, previous versions and metrics for every training run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.errors import NoModelError
from gridtide.forecasting.forecaster import Forecaster
from gridtide.sources.locations import CommitLog, Location
from gridtide.sources.tables import SCHEMAS, create_small_df


@dataclass(frozen=True)
class Champion:
    """A promoted model with its registry version and its metrics at promotion time."""

    version: int
    forecaster: Forecaster
    metrics: Mapping[str, Any]
