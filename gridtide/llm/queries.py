"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm.block_naming import find_exact_duplicates
from gridtide.llm.corpus import is_held_out, deduplicate_by_id, read_corpus
from gridtide.llm.credentials import find_credentials, summarize_findings
from gridtide.llm.jaccard import jaccard_components
from gridtide.llm.language import identify_languages, train_language_model
from gridtide.llm.main_text import extract_main_text, train_labeller
from gridtide.llm.neighbours import find_nearest_neighbours
from gridtide.llm.packing import (
    SequenceLimits,
    tokenize_and_split_examples,
    build_instruction_examples,
    pack_pieces,
)
from gridtide.llm.pieces import PieceModel, encode_pieces
from gridtide.llm.prefix_filter import SimilarityParams
from gridtide.llm.sharding import build_shard_directory, write_shards
from gridtide.llm.tokens import resolve_vocabulary_path
from gridtide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gridtide.sources.locations import new_scratch_folder

__all__ = [
    "credential_scan",
    "document_packing",
    "document_shards",
    "embedding_neighbours",
    "exact_dedup",
    "instruction_packing",
    "language_labels",
    "near_duplicate_groups",
    "page_main_text",
    "piece_encoding",
    "toxicity_scores",
]

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
TOXIC_FROM = 0.5


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_corpus(spark, tables_dir, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Write documents to shards of at most ``max_bytes`` of text and return shard assignments."""
    docs = read_corpus(spark, tables_dir, "documents")
    shard_dir = output_dir or new_scratch_folder(spark, "shards").path
    return write_shards(docs, build_shard_directory(docs, max_bytes), shard_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "shard_id",
        F.substr(F.bin("shard_id"), F.lit(2)).alias("hash_prefix"),
        "local_depth",
        "shard_rows",
        "shard_bytes",
    )


def credential_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate secrets in each document, along with nearby identifiers and endpoints."""
    docs = read_corpus(spark, tables_dir, "documents")
    return summarize_findings(docs, find_credentials(docs))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each document piece in 4096-token sequences, with its checksum."""
    vocab_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split_examples(
        deduplicate_by_id(docs.select("doc_id", "text")), vocab_path, END_OF_DOCUMENT
    )
    return pack_pieces(_with_checksums(pieces)).select(
        *"doc_id start length ids_crc32 doc_tokens sequence_id offset loss_tokens".split()
    )


def document_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, splitting only those longer than a sequence."""
    return build_packing_plan(
        read_corpus(spark, tables_dir, "documents"), tokenizer_dir
    )


def instruction_packing(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = SequenceLimits(tokens=4096, segments=16, loss_tokens=3072),
) -> DataFrame:
    """Pack prompt-answer pairs into sequences under token, segment and loss token limits."""
    examples = build_instruction_examples(
        read_corpus(spark, tables_dir, "conversations")
    )
    keys = ("conv_id", "turn")
    vocab_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split_examples(
        examples, vocab_path, END_OF_DOCUMENT, limits, keys, prompt="prompt"
    )
    return pack_pieces(_with_checksums(pieces), limits, keys)


def piece_encoding(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether the text round-trips."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = encode_pieces(read_corpus(spark, tables_dir, "documents"), model)
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def build_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus(spark, tables_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus(spark, tables_dir, "documents")
    spans = F.transform("passages", lambda p: F.concat_ws(":", p["start"], p["end"]))
    return score_toxicity(docs, build_toxicity_model(spark, tables_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("passages"),
    )


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    docs = read_corpus(spark, tables_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, tables_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, tables_dir: str, query_every: int = 50
) -> DataFrame:
    """Find five nearest neighbours for each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_corpus(spark, tables_dir, "documents")
    return jaccard_components(docs, SimilarityParams(shingle_words=4, percent=85))


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
