"""Tests that concurrent actions inherit isolated copies of the caller's Spark local properties."""

from functools import partial
from threading import Barrier

import pytest

from gridtide.threads import WeightedSemaphore, run_concurrently


def test_concurrent_actions_do_not_share_local_properties(spark):
    spark_context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_label(label):
        inherited_label = spark_context.getLocalProperty("label")
        barrier.wait()
        spark_context.setLocalProperty("label", label)
        barrier.wait()
        return inherited_label, spark_context.getLocalProperty("label")

    spark_context.setLocalProperty("label", "caller")
    try:
        observed_labels = run_concurrently(
            spark, partial(set_label, "a"), partial(set_label, "b")
        )
    finally:
        spark_context.setLocalProperty("label", None)
    assert observed_labels == [("caller", "a"), ("caller", "b")]


def test_semaphore_allows_full_concurrency_after_failed_action(spark):
    semaphore = WeightedSemaphore()
    barrier = Barrier(2, timeout=60)

    def acquire_and_wait():
        with semaphore.take(5, out_of=10):
            return barrier.wait()

    with pytest.raises(LookupError), semaphore.take(1, out_of=10):
        raise LookupError
    assert sorted(run_concurrently(spark, acquire_and_wait, acquire_and_wait)) == [0, 1]
