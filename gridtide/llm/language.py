"""Language identification by sparse multinomial logistic regression on character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose L1 penalty leaves most of them exactly zero. Shards are trained in parallel
and their states are averaged after each epoch. Temperature scaling, fitted on held-out texts, then
converts the margins into calibrated probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError
from gridtide.llm.batches import map_texts, iter_text_slices, encode_utf8
from gridtide.llm.corpus import lottery
from gridtide.llm.ngrams import N_BUCKETS, count_ngrams, tf_idf
from gridtide.sources.snapshots import materialize

UNDETERMINED = "und"

# Each language adds a megabyte to the model, so guard against free text being passed as labels.
_MAX_LANGUAGES = 256

_TEXTS_PER_LEARNER = 500


@dataclass(frozen=True)
class FtrlParams:
    """The learning rate (``alpha``, ``beta``) and the elastic-net penalties of FTRL-Proximal."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (``z`` and ``n`` per bucket and class) in place with one example."""
        z, n = state[:, buckets]
        weights = self.weights(z, n)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        state[0, buckets] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, buckets] = new_n


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by ``train_language_model``. ``weights`` is indexed by bucket and language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray | None]]:
        """Yield each text's uncalibrated per-language scores, or ``None`` if it has no letters."""
        for buckets, values in tf_idf(texts, self.idf):
            can_score = len(buckets) and self.languages
            yield (values @ self.weights.take(buckets, axis=0) if can_score else None,)

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the most likely language of each text and its probability."""
        for (margins,) in self.margins(texts):
            if margins is None:
                yield UNDETERMINED, 0.0
            else:
                log_probs = _log_softmax(margins.astype(float) / self.temperature)
                yield self.languages[margins.argmax()], np.exp(log_probs.max())


def train_language_model(
    docs: DataFrame, per_language: int = 1000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a classifier on the ``doc_id``, ``text`` and ``lang`` of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. The classifier uses the full text of
    at most ``per_language`` rows per language: 80% to fit the weights and 20% to calibrate the
    temperature. If there are no labelled rows, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise DataQualityError(f"lang has more than {_MAX_LANGUAGES} different values")
    state = np.zeros((2, N_BUCKETS, len(lang_counts)), np.float32)
    if not lang_counts:
        return LanguageModel((), np.ones(N_BUCKETS, np.float32), state[0])

    idf = _inverse_document_frequency(labelled, sum(lang_counts.values()))
    sample = materialize(_sample_per_language(labelled, lang_counts, per_language))
    is_holdout = F.col("rank") % 5 == 0
    n_shards = max(sample.n_rows // _TEXTS_PER_LEARNER, 1)
    for _ in range(ftrl.epochs):
        state = _train_epoch(
            sample.rows.filter(~is_holdout), n_shards, idf, state, ftrl
        )
    model = LanguageModel(tuple(lang_counts), idf, ftrl.weights(*state))
    return replace(
        model, temperature=_fit_temperature(sample.rows.filter(is_holdout), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    Texts with no letters, including null and empty ones, get ``und`` with score 0, as do all texts
    if the model has no languages. Ties go to the language that sorts first. Long texts are not
    truncated. Every row gets a result, even with a null or duplicate id, and other columns are
    ignored. Empty input returns no rows.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double")


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    return margins - np.logaddexp.reduce(margins, axis=-1, keepdims=True)


def _inverse_document_frequency(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(N_BUCKETS, np.int64)
        for _, texts in iter_text_slices(batches):
            doc_counts += np.bincount(count_ngrams(texts).buckets, minlength=N_BUCKETS)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_docs, "bucket long, n long"
    )
    buckets, counts = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    doc_freq = np.zeros(N_BUCKETS)
    doc_freq[buckets.to_numpy()] = counts.to_numpy()
    return (np.log((1 + n_docs) / (1 + doc_freq)) + 1).astype(np.float32)


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to ``per_language`` texts per language, with a random ``rank`` and a ``label``."""
    label = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast("int")
    # Downsample first to keep window partitions small, however many texts a language has.
    fractions = F.lit(
        [(1.2 * per_language + 50) / count for count in lang_counts.values()]
    )
    sample_window = Window.partitionBy("lang").orderBy(lottery("doc_id"), "text")
    return (
        docs.filter(lottery("doc_id") < F.get(fractions, label))
        .select(
            F.row_number().over(sample_window).alias("rank"),
            label.alias("label"),
            "text",
        )
        .filter(F.col("rank") <= per_language)
    )


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    idf: np.ndarray,
    state: np.ndarray,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Train each shard for one epoch and return the state with the averaged deltas applied."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        ordered = shard.sort_by([("rank", "ascending"), ("label", "ascending")])
        for (labels,), texts in iter_text_slices(
            ordered.select(["label", "text"]).to_batches()
        ):
            for label, features in zip(
                labels.to_pylist(), tf_idf(texts, idf), strict=True
            ):
                ftrl.learn(local_state, *features, label)
        delta = (local_state - state).ravel().astype(float)
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    shard_id = F.floor(F.col("rank") / 5) % n_shards
    shards = examples.select(
        "rank", "label", encode_utf8("text").alias("text")
    ).groupBy(shard_id)
    deltas = shards.applyInArrow(train_shard, "cell long, change double")
    flat_indices, delta_sums = deltas.groupBy("cell").sum("change").toArrow().columns
    new_state = state.copy()
    new_state.ravel()[flat_indices.to_numpy()] += delta_sums.to_numpy() / n_shards
    return new_state


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Labels are smoothed with one pseudo-error, so that an error-free sample does not give certainty.
    """
    scored = map_texts(examples, model.margins, "margins array<float>", keep=["label"])
    labels, margins = scored.dropna().toArrow().columns
    if not len(labels):
        return 1.0
    margins, n_languages = np.array(margins.to_pylist()), len(model.languages)
    smoothing = 1 / (len(labels) + 1)
    target = (
        np.eye(n_languages)[labels.to_numpy()] * (1 - smoothing)
        + smoothing / n_languages
    )
    candidates = np.geomspace(0.02, 50, 161)
    return float(
        max(candidates, key=lambda t: (target * _log_softmax(margins / t)).sum())
    )
