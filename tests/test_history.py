"""Tests for validating, profiling and sampling load history."""

from collections import Counter

import pytest
from gridtide.operators.describe import describe
from gridtide.operators.gaps import summarize_gaps
from gridtide.operators.history import (
    deduplicate_history,
    to_deduplicated_series,
    sample_history_by_series,
)
from gridtide.sources.tables import create_small_df
from gridtide.threads import run_concurrently
from tests.support import INF, NAN, at, collect_sorted_rows


def history(spark, rows):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, "id bigint, unique_id string, ds timestamp_ntz, y double"
    )


def hourly(unique_id, hours):
    return [(unique_id, at(hour), float(hour)) for hour in hours]


def test_deduplicate_keeps_latest_valid_row_per_hour(spark):
    rows = [("a", at(), 1.0), ("a", at(), 999.0), ("a", at(), None), ("a ", at(), 2.0)]
    assert collect_sorted_rows(deduplicate_history(history(spark, rows))) == [
        ("a", at(), 999.0),
        ("a ", at(), 2.0),
    ]


def test_gap_thresholds_are_exclusive(spark):
    end_times = {"a": at(0, 65), "b": at(0, 65, 1), "c": at(24), "d": at(24, 0, 1)}
    rows = [
        (unique_id, ds, 1.0)
        for unique_id, end in end_times.items()
        for ds in (at(), end)
    ]
    gaps_df = summarize_gaps(to_deduplicated_series(history(spark, rows), lookback=1))
    assert collect_sorted_rows(gaps_df, "unique_id", "n_gaps", "too_long") == [
        ("a", 0, False),
        ("b", 1, False),
        ("c", 1, False),
        ("d", 1, True),
    ]


def test_describe_ignores_non_finite_values(spark, any_plan):
    rows = [(float(n), None, NAN) for n in range(50)] + [(INF, 7, None)]
    df = create_small_df(spark, rows, "many double, one int, void double")
    assert collect_sorted_rows(describe(df, df.columns)) == [
        ("many", 50, 24.5, pytest.approx(212.5**0.5), 0.0, 12.25, 24.5, 36.75, 49.0),
        ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("void", 0, *[None] * 7),
    ]


def test_sampling_selects_whole_series_regardless_of_order_and_length(spark):
    rows = [row for n in range(8) for row in hourly(f"s{n}", range(n + 1))]
    sampled_rows = collect_sorted_rows(
        sample_history_by_series(history(spark, rows), 4, seed=0)
    )
    sampled_ids = {unique_id for unique_id, *_ in sampled_rows}
    assert len(sampled_ids) == 4
    assert sampled_rows == [row for row in rows if row[0] in sampled_ids]

    other_rows = [(None, at(), 1.0), *(row for row in reversed(rows) if row[1] == at())]
    other_sample = sample_history_by_series(
        history(spark, other_rows), 4, seed=0
    ).collect()
    assert {row.unique_id for row in other_sample} == sampled_ids


def test_series_sampling_is_roughly_uniform_across_seeds(spark):
    history_df = history(
        spark, [row for unique_id in "abcd" for row in hourly(unique_id, [0])]
    ).coalesce(1)
    samples = run_concurrently(
        spark,
        *(sample_history_by_series(history_df, 2, seed).collect for seed in range(32)),
    )
    counts = Counter(row.unique_id for sample in samples for row in sample)
    assert all(8 <= counts[unique_id] <= 24 for unique_id in "abcd")
