"""Size thresholds for the physical plan. They affect results only through sampling in tree fits."""

import math

from pyspark.sql import SparkSession

BROADCAST_ROWS_SETTING = "spark.gridtide.broadcastRows"
HOT_KEY_ROWS_SETTING = "spark.gridtide.hotKeyRows"
TASK_ROWS_SETTING = "spark.gridtide.taskRows"

_DEFAULT_BROADCAST_ROWS = 500_000

# Spark sizes tasks by compressed bytes, but load data is about 20x larger in memory.
_DEFAULT_TASK_ROWS = 1_000_000

# A second task keeps the core busy while the first task's fit waits for its pass to finish.
_FIT_TASKS_PER_CORE = 2

# Up to this many rows, a single task is faster than redistributing them across several.
_MIN_HOT_KEY_ROWS = 100_000

# Up to this size, a key with at most one core's share of the work does not cause a straggler.
_MAX_IN_MEMORY_SORT_ROWS = 4_000_000


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for the broadcast side of a join."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, None) or _DEFAULT_BROADCAST_ROWS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the limit on the average number of rows a task holds in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)


def get_max_cached_rows(spark: SparkSession) -> int:
    """Return the limit on rows cached across concurrent fits: one full task per core."""
    return get_max_task_rows(spark) * spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to hold ``n_rows`` in memory: 1 or a multiple of the core count."""
    n_tasks = math.ceil(n_rows / get_max_task_rows(spark))
    n_cores = spark.sparkContext.defaultParallelism
    return 1 if n_tasks <= 1 else math.ceil(n_tasks / n_cores) * n_cores


def estimate_tasks_per_fit(spark: SparkSession, n_rows: int, n_fits: int) -> int:
    """Like ``estimate_task_count``, but divide the cores among fits that can run concurrently.

    On each pass, even a small task loads the latest trees and sends one histogram per node.
    """
    n_tasks = estimate_task_count(spark, n_rows)
    concurrency = min(n_fits, get_max_cached_rows(spark) // n_rows)
    if concurrency <= 1:
        return n_tasks
    n_slots = _FIT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(n_tasks, max(2, math.ceil(n_slots / concurrency)))


def get_hot_key_threshold(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the per-task row limit for one key, by default at least the mean partition size."""
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    if configured:
        return int(configured)
    rows_per_core = min(
        total_rows // spark.sparkContext.defaultParallelism, _MAX_IN_MEMORY_SORT_ROWS
    )
    return max(
        total_rows // get_shuffle_partitions(spark), rows_per_core, _MIN_HOT_KEY_ROWS
    )
