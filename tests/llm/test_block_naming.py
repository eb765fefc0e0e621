"""Test exact deduplication against a reference that groups the texts directly."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from gridtide.llm import block_naming
from gridtide.llm.block_naming import find_exact_duplicates
from gridtide.llm.queries import exact_dedup
from gridtide.llm.queries_sql import EXACT_DEDUP
from gridtide.tuning import BROADCAST_ROWS_SETTING
from tests.llm.support import documents, run_sql_on_documents
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (
            n,
            min(group)[1],
            len(group),
            n == min(group)[1],
            sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, n in group
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = "é" * 5000
    texts = [
        None,
        "",
        " \n",
        "a b",
        "ab",
        "a\tb",
        "A b",
        "a b",
        long_text,
        f"{long_text} ",
        f"{long_text}x",
    ]
    rows = list(enumerate(texts))
    result = collect_sorted_rows(
        find_exact_duplicates(
            documents(spark, [*rows, rows[3], (None, "ab"), (4, "a")])
        )
    )
    assert result == brute_force(rows)
    assert [row[1] for row in result] == [2, 2, 2, 3, 3, 3, 6, 7, 9, 9, 10]


def test_dedup_is_exact_when_sort_keys_collide_and_runs_span_partitions(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab ", k=rng.randrange(12))) for _ in range(600)]
    rows = list(enumerate(texts + ["abbabba"] * 300))
    monkeypatch.setattr(block_naming, "_sort_key", lambda block: F.xxhash64(block) % 2)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        BROADCAST_ROWS_SETTING: 30,
    }
    with session_settings(spark, settings):
        assert collect_sorted_rows(
            find_exact_duplicates(documents(spark, rows), block_bytes=3)
        ) == brute_force(rows)


def test_empty_corpus(spark):
    result = find_exact_duplicates(documents(spark, []))
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert result.isEmpty()


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        exact_dedup(spark, tables_dir), run_sql_on_documents(EXACT_DEDUP, tables_dir)
    )
