"""Test the stages from raw documents to packed sequences on synthetic and edge-case rows."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridtide.llm.corpus import store_by_id
from gridtide.llm.joins import exclude_doc_ids
from gridtide.sources.locations import Location
from gridtide.sources.snapshots import materialize
from gridtide.tuning import BROADCAST_ROWS_SETTING, get_shuffle_partitions
from tests.llm.support import collect_by_id, documents, generate_words
from tests.support import collect_sorted_rows, session_settings, write_tables

NO_BROADCASTS = {BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}


def test_each_stage_changes_only_targeted_documents(spark, data_dir):
    words = generate_words(200, 0, "bdfgkqxz")
    # The insults and the password are synthetic test data.
    rows = [
        (1, "you stupid worthless idiot, you pathetic clown"),
        (2, " ".join(words)),
        (3, "  ".join(words)),
        (4, " ".join([*words, "more"])),
        (5, "log in with password=made.up.42 today"),
        (6, None),
        (7, ""),
        *[(8, " ".join(generate_words(1100, 1, "bdfgkqxz")))] * 2,
        (None, "no id"),
    ]
    docs, stage_outputs = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(data_dir / "sf0.01"))).rows
        assert result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, collect_by_id(result)
    assert {name: sorted(ids) for name, ids in stage_outputs.items()} == {
        "toxicity": [2, 3, 4, 5, 6, 7, 8],
        "exact_dedup": [3, 4, 5, 6, 8],
        "jaccard_join": [3, 5, 6, 8],
        "secret_scan": [3, 5, 6, 8],
    }
    assert stage_outputs["secret_scan"].pop(5)["text"] == "log in with [REDACTED] today"
    assert all(
        row == stage_outputs["toxicity"][n]
        for n, row in stage_outputs["secret_scan"].items()
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {chunk["doc_id"] for chunk in chunks} == {3, 5, 6, 8}


def test_empty_corpus_passes_through_all_stages(spark, data_dir, tmp_path):
    labels = spark.read.parquet(str(data_dir / "sf0.001" / "labels.parquet"))
    tables_dir = write_tables(
        spark, tmp_path / "in", documents=documents(spark, []), labels=labels
    )
    assert corpus_pipeline.run(spark, tables_dir, tmp_path / "out").isEmpty()
    for name, _ in corpus_pipeline.STAGES:
        assert len(pq.read_table(tmp_path / "out" / name)["doc_id"]) == 0


def test_pipeline_without_broadcasts_matches_running_stages_directly(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables_dir)).rows
    with session_settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, tables_dir)
        ) == collect_sorted_rows(docs)


def test_join_does_not_shuffle_or_sort_bucketed_documents(spark, tmp_path, capsys):
    # The password is synthetic test data.
    rows = [(1, "plain"), (2, "password=made.up.42"), (3, None)]
    folder = Location(spark, str(tmp_path / "stored docs"))
    tables_before = spark.catalog.listTables()
    docs = store_by_id(documents(spark, rows), folder)
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(FileExistsError):
        store_by_id(docs, folder)

    with session_settings(spark, NO_BROADCASTS):
        filtered = exclude_doc_ids(docs, docs.filter("doc_id = 2"))
        redacted = corpus_pipeline.redact_secrets(spark, docs, "")
        for result, changed_rows in ((filtered, []), (redacted, [(2, "[REDACTED]")])):
            result.repartition(get_shuffle_partitions(spark), "doc_id").explain()
            plan = capsys.readouterr().out
            assert (plan.count("Exchange"), plan.count("Sort")) == (1, 0)
            assert "Bucketed: true" in plan
            assert collect_sorted_rows(result, "doc_id", "text") == [
                rows[0],
                *changed_rows,
                rows[2],
            ]
