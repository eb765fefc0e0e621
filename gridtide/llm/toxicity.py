"""Toxicity scoring based on maximal-scoring passages.

Each word is scored by its log-odds of occurring in toxic versus clean text, under a Dirichlet
prior. A linear scan finds all maximal-scoring passages, so a short toxic passage is not diluted in
a long text. An extreme value distribution, fitted to clean texts, gives each passage an E-value:
the number of passages with that score expected by chance in a text of that length. The passages'
surprisal is summed and mapped to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import map_texts, iter_text_slices, encode_utf8
from gridtide.llm.corpus import bounded_sample
from gridtide.llm.segments import ExtremeValues, find_maximal_segments
from gridtide.llm.words import (
    SPACE,
    count_sorted,
    normalize_letters,
    hash_spans,
    runs,
    shingle_sets,
)
from gridtide.sources.snapshots import materialize

# An out-of-vocabulary word falls back to its longest known prefix of one of these lengths.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Terms are hashes: odd for whole words and even for stems. This sentinel holds the all-word totals.
_ALL_WORDS = 0

# Minimum log-odds of a term, and its minimum log-likelihood ratio against class independence.
_MIN_LOG_ODDS = 1.0
_MIN_SUPPORT = 8.0

_PASSAGES_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the terms that indicate toxicity, with one pooled value for all other words."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    log_odds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ordinary: float = -1.0

    def passages(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Yield each text's word count and maximal passages, with offsets in code points."""
        words = _WordIndex(texts)
        scores = np.full(words.n_distinct, self.ordinary)
        for word_ids, terms in words.terms() if len(self.terms) else ():
            term_idx = np.minimum(
                np.searchsorted(self.terms, terms), len(self.terms) - 1
            )
            is_known = self.terms[term_idx] == terms
            scores[word_ids[is_known]] = self.log_odds[term_idx[is_known]]
        scores = scores[words.numbers]
        for lo, hi, offset in zip(words.firsts[:-1], words.firsts[1:], words.origins):
            starts, ends = words.starts[lo:hi], words.ends[lo:hi]
            segments = find_maximal_segments(scores[lo:hi])
            yield hi - lo, [
                (starts[a] - offset, ends[b - 1] - offset, s) for a, b, s in segments
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters fitted by ``train_toxicity``. The default model scores every text 0."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    chance: ExtremeValues = ExtremeValues()
    slope: float = 0.0
    intercept: float = -math.inf


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    max_terms: int = 100_000,
    prior: float = 2.0,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are ignored, and a document with both
    labels is treated as toxic. The Dirichlet prior adds ``prior`` pseudocounts to every term, split
    in proportion to class size. The model keeps the ``max_terms`` terms with the highest support.
    If no term qualifies, it scores every text 0.
    """
    examples_df = _sample_deduplicated_examples(docs, labels, max_labelled)
    term_stats = _select_toxic_terms(examples_df, max_terms, prior)
    if not len(term_stats):
        return ToxicityModel()

    # Calibrate on leave-one-out scores, which exclude each example from the term counts.
    toxic_df, clean_df = (
        map_texts(
            df,
            _build_lexicon(term_stats, column).passages,
            _PASSAGES_SCHEMA,
            keep=["toxic"],
        )
        for df, column in (
            (examples_df.filter("toxic"), "less_one_toxic"),
            (examples_df.filter("NOT toxic"), "less_one_clean"),
        )
    )
    passages_df = materialize(toxic_df.union(clean_df)).rows
    max_score = F.coalesce(F.array_max("passages.log_odds"), F.lit(0.0))
    clean_samples = _columns(
        passages_df.filter("NOT toxic").select(max_score, "n_words"), max_labelled
    )
    null_dist = ExtremeValues.fit(*clean_samples, floor=_MIN_LOG_ODDS)
    evidence, is_toxic = _columns(
        passages_df.select(_evidence_score(null_dist), "toxic"), max_labelled
    )
    return ToxicityModel(
        _build_lexicon(term_stats, "log_odds"),
        null_dist,
        *_fit_sigmoid(evidence, is_toxic),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_expected: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and ``passages`` for every row.

    ``passages`` lists all passages expected by chance at most ``max_expected`` times in a clean
    text of the same length, with ``start`` and ``end`` in code points, ``log_odds`` and the E-value
    ``expected``.

    The score depends only on the text, so identical texts score the same. A text with no toxic
    term, including a null or empty one, gets the model's minimum score, which is below 0.5. Long
    texts are not truncated. Every row is scored regardless of its id, other columns are ignored,
    and empty input returns no rows.
    """
    passages_df = map_texts(docs, model.lexicon.passages, _PASSAGES_SCHEMA)
    logit = model.slope * _evidence_score(model.chance) + model.intercept
    scored_passages = F.transform(
        "passages",
        lambda p: p.withField("expected", F.exp(-_surprisal(p, model.chance))),
    )
    return passages_df.select(
        "doc_id",
        (1 / (1 + F.exp(-logit))).alias("score"),
        F.filter(scored_passages, lambda p: p["expected"] <= max_expected).alias(
            "passages"
        ),
    )


class _WordIndex:
    """Dictionary-encoded words (runs of letters) in a batch of texts; equal words share an id."""

    def __init__(self, texts: list[bytes]):
        code_points, bounds = normalize_letters(texts)
        self.starts, lengths = runs(code_points != SPACE)
        self.ends = self.starts + lengths
        self.firsts = np.searchsorted(self.starts, bounds)
        self.origins = bounds[:-1] + 1
        self._letters = code_points.astype(np.uint16)
        encoded = pa.array(
            hash_spans(self._letters, self.starts, lengths)
        ).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self._hashes = encoded.dictionary.to_numpy()
        self.n_distinct = len(self._hashes)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and their term hashes, from the shortest stem to the whole word."""
        occurrence_idx = np.zeros(self.n_distinct, np.int64)
        occurrence_idx[self.numbers] = np.arange(len(self.numbers))
        starts = self.starts[occurrence_idx]
        ends = self.ends[occurrence_idx]
        for size in _STEM_LENGTHS:
            word_ids = np.flatnonzero(ends - starts > size)
            stems = hash_spans(
                self._letters, starts[word_ids], np.full(len(word_ids), size)
            )
            yield word_ids, stems.view(np.int64) & ~1
        yield np.arange(self.n_distinct), self._hashes.view(np.int64) | 1


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample at most ``size`` labelled texts and remove near-duplicates within each label.

    Otherwise every word in a heavily duplicated toxic text would look toxic. A text is kept if no
    text with a lower ``doc_id`` shares a hash in its sketch, the four smallest shingle hashes.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts_df = docs.select("doc_id", "text")
    sampled_df = texts_df.join(
        F.broadcast(bounded_sample(doc_labels, "doc_id", size)), "doc_id"
    )

    def compute_sketches(texts: list[bytes]) -> list[tuple[np.ndarray]]:
        return [(shingles[:4],) for shingles in shingle_sets(texts, 5)]

    sketches_df = map_texts(
        sampled_df, compute_sketches, "hashes array<long>", keep=["doc_id", "toxic"]
    )
    doc_info = F.struct("doc_id", F.size("hashes").alias("n_hashes"))
    deduplicated_df = (
        sketches_df.select(
            "toxic", doc_info.alias("holder"), F.explode("hashes").alias("hash")
        )
        .groupBy("toxic", "hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("toxic", "holder")
        .count()
        .filter(F.col("count") == F.col("holder.n_hashes"))
    )
    selected_df = materialize(deduplicated_df.select("holder.doc_id", "toxic")).rows
    return texts_df.join(F.broadcast(selected_df), "doc_id")


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies for each slice of texts."""
    for (labels,), texts in iter_text_slices(batches):
        words, is_toxic = _WordIndex(texts), labels.to_numpy(zero_copy_only=False)
        word_text_ids = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
        for word_ids, terms in words.terms():
            encoded = pa.array(terms).dictionary_encode()
            word_to_term = np.full(words.n_distinct, -1)
            word_to_term[word_ids] = encoded.indices.to_numpy()
            pair_keys = word_to_term[words.numbers] * len(texts) + word_text_ids
            term_ids, text_ids = np.divmod(
                count_sorted(np.sort(pair_keys[pair_keys >= 0]))[0], len(texts)
            )
            n_toxic, n_clean = (
                np.bincount(
                    term_ids[is_toxic[text_ids] == label],
                    minlength=len(encoded.dictionary),
                )
                for label in (True, False)
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": n_toxic, "clean": n_clean}
            )
        totals = {"term": _ALL_WORDS, "toxic": n_toxic.sum(), "clean": n_clean.sum()}
        yield pa.RecordBatch.from_pylist([totals])


def _select_toxic_terms(
    examples_df: DataFrame, max_terms: int, prior: float
) -> pa.Table:
    """Return the terms strongly associated with toxicity, with log-odds and excess frequency."""
    counts_df = materialize(
        examples_df.select("toxic", encode_utf8("text").alias("text"))
        .mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1")
    ).rows
    totals = counts_df.filter(F.col("term") == _ALL_WORDS).first()
    if totals is None or not totals["clean"]:
        return pa.table({})
    p_toxic = totals["toxic"] / (totals["toxic"] + totals["clean"])

    def log_likelihood_ratio(n_toxic: Column, n_clean: Column) -> Column:
        classes = ((n_toxic, p_toxic), (n_clean, 1 - p_toxic))
        contributions = (
            n * F.log(F.try_divide(n, (n_toxic + n_clean) * p)) for n, p in classes
        )
        return sum(
            F.coalesce(contribution, F.lit(0.0)) for contribution in contributions
        )

    def log_odds(n_toxic: Column, n_clean: Column) -> Column:
        value = F.log(n_toxic / p_toxic + prior) - F.log(
            n_clean / (1 - p_toxic) + prior
        )
        return F.when(
            (value >= _MIN_LOG_ODDS)
            & (log_likelihood_ratio(n_toxic, n_clean) >= _MIN_SUPPORT),
            value,
        )

    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    term_stats_df = counts_df.select(
        "term",
        log_likelihood_ratio(n_toxic, n_clean).alias("support"),
        log_odds(n_toxic, n_clean).alias("log_odds"),
        log_odds(n_toxic - 1, n_clean).alias("less_one_toxic"),
        log_odds(n_toxic, F.greatest(n_clean - 1, F.lit(0))).alias("less_one_clean"),
        (n_toxic / totals["toxic"] - n_clean / totals["clean"]).alias("excess"),
    )
    significant_df = term_stats_df.filter(F.col("less_one_clean").isNotNull())
    return (
        significant_df.orderBy(F.desc("support"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


def _build_lexicon(term_stats: pa.Table, column: str) -> Lexicon:
    """Build a lexicon from the terms with a non-null ``column``.

    All other words get a negative score that offsets the toxic words' excess probability mass.
    """
    is_word = term_stats["term"].to_numpy() & 1 == 1
    excess_mass = np.clip(term_stats["excess"].to_numpy()[is_word].sum(), 0.01, 0.5)
    valid_terms = term_stats.select(["term", column]).drop_null()
    return Lexicon(
        valid_terms["term"].to_numpy(),
        valid_terms[column].to_numpy(),
        math.log1p(-excess_mass),
    )


def _surprisal(passage: Column, null_dist: ExtremeValues) -> Column:
    """Return the negative log of the passage's E-value, given the text's word count."""
    return null_dist.decay * passage["log_odds"] - F.log(
        null_dist.rate * F.col("n_words")
    )


def _evidence_score(null_dist: ExtremeValues) -> Column:
    """Return log1p of the summed softplus surprisals; low-surprisal passages add almost nothing."""

    def add_surprisal(acc: Column, passage: Column) -> Column:
        surprisal = _surprisal(passage, null_dist)
        return (
            acc + F.greatest(surprisal, F.lit(0.0)) + F.log1p(F.exp(-F.abs(surprisal)))
        )

    return F.log1p(F.aggregate("passages", F.lit(0.0), add_surprisal))


def _columns(df: DataFrame, size: int) -> list[np.ndarray]:
    """Collect at most ``size`` rows of a two-column DataFrame as arrays, in deterministic order."""
    sampled_df = df.toDF("a", "b").orderBy(F.xxhash64("a", "b")).limit(size)
    return [column.to_numpy() for column in sampled_df.toArrow().columns]


def _fit_sigmoid(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Zero evidence is always classified as clean."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    target = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(60):
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (target - probs))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), min(float(weights[1]), -1.0)
