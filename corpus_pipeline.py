"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.

Every stage treats null text as empty and never truncates long text. Rows with a null ``doc_id``
are dropped, and the rest are deduplicated by ``doc_id``, keeping the text that sorts last. Nulls in
other columns and extra columns of any name pass through unchanged. Empty input gives empty output.

Usage: spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm.batches import small_batches
from gridtide.llm.block_naming import find_exact_duplicates
from gridtide.llm.corpus import deduplicate_by_id, read_corpus, store_by_id
from gridtide.llm.credentials import find_credentials, redact
from gridtide.llm.jaccard import jaccard_components
from gridtide.llm.joins import exclude_doc_ids
from gridtide.llm.prefix_filter import SimilarityParams
from gridtide.llm.queries import TOXIC_FROM, build_packing_plan, build_toxicity_model
from gridtide.llm.toxicity import score_toxicity
from gridtide.sources.locations import Location, new_scratch_folder, transient_steps
from gridtide.sources.snapshots import write_snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents, using a model trained on the labelled data in ``sf_dir``."""
    docs = deduplicate_by_id(docs)
    with small_batches(spark):
        scores = score_toxicity(docs, build_toxicity_model(spark, sf_dir))
        return exclude_doc_ids(docs, scores.filter(F.col("score") >= TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, then the lowest ``doc_id``."""
    docs = deduplicate_by_id(docs)
    with small_batches(spark):
        return exclude_doc_ids(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    docs = deduplicate_by_id(docs)
    with small_batches(spark):
        components = jaccard_components(
            docs, SimilarityParams(shingle_words=5, percent=80)
        )
    return exclude_doc_ids(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and their linked parts with a placeholder, keeping the documents."""
    docs = deduplicate_by_id(docs)
    return redact(docs, find_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences of at most 4096 tokens."""
    with small_batches(spark):
        return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Documents are bucketed by ID so that later stages can apply their results without shuffling
    the text again. A stage's intermediate data is cleaned up once its output is written.
    """
    output_root = (
        Location(spark, str(output_dir))
        if output_dir
        else new_scratch_folder(spark, "corpus")
    )
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    for name, stage in cleaning_stages:
        with transient_steps():
            docs = store_by_id(stage(spark, docs, sf_dir), output_root / name)
    with transient_steps():
        return write_snapshot(
            final_stage(spark, docs, sf_dir), output_root / final_stage_name
        ).rows


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), *sys.argv[1:])
