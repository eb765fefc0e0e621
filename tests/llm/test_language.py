"""Test n-gram counts against a reference, FTRL against its objective, and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pytest

from gridtide.llm import ngrams
from gridtide.llm.language import FtrlParams, identify_languages, train_language_model
from gridtide.llm.queries import language_labels
from gridtide.sources.tables import create_small_df
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcdeio", "bb": "stuvwio", "el": "αβγδε"}


def generate_text(lang, n_words, seed):
    return " ".join(generate_words(n_words, seed, ALPHABETS[lang]))


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.mark.parametrize("stretch", [1 << 20, 5])
def test_ngram_counts(monkeypatch, stretch):
    monkeypatch.setattr(ngrams, "_STRETCH", stretch)
    texts = ["", "12 ?", "A", "Abba, ABBA!  é中 abba", "\n", "x y"]
    rows = ngrams.count_ngrams([text.encode() for text in texts])
    for text, (_, counts) in zip(texts, rows, strict=True):
        words = re.findall(r"[^\W\d]+", text.lower())
        padded = f" {' '.join(words)} " if words else ""
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_ftrl_weights_minimise_regularised_loss():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    grid = np.linspace(-2, 2, 40_001)
    for z in (-2.0, -0.3, 0.1, 1.0):
        loss = z * grid + ftrl.l1 * abs(grid) + ((1 + 2) / 0.5 + ftrl.l2) * grid**2 / 2
        assert ftrl.weights(z, 4.0) == pytest.approx(grid[loss.argmin()], abs=1e-4)


def test_trains_and_predicts_on_edge_case_rows(spark):
    rows = [
        (n, generate_text(lang, 20, n), lang)
        for n, lang in enumerate(["aa", "bb", "aa", "el"] * 40)
    ]
    rows += [
        (200, None, "aa"),
        (None, "?", "bb"),
        (201, generate_text("el", 9, 0), None),
        rows[0],
    ]
    model = train_language_model(make_labelled_df(spark, rows), per_language=50)
    assert model.languages == ("aa", "bb", "el")
    assert (
        0
        < np.count_nonzero(model.weights)
        < 3 * np.count_nonzero(model.idf < model.idf.max())
    )

    texts = [
        None,
        "",
        "12 + 3!",
        generate_text("aa", 5, 1).upper(),
        generate_text("el", 250_000, 2),
    ]
    test_rows = [*enumerate(texts), (3, texts[3]), (None, generate_text("bb", 5, 3))]
    predictions = identify_languages(documents(spark, test_rows), model).collect()
    assert [row["lang_pred"] for row in predictions] == ["und"] * 3 + [
        "aa",
        "el",
        "aa",
        "bb",
    ]
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0]
    assert all(0.5 < row["score"] <= 1 for row in predictions[3:])


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    docs = spark.read.parquet(str(tables_dir / "documents.parquet"))
    holdout = (
        language_labels(spark, tables_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    accuracy = (holdout["lang_pred"] == holdout["lang"]).mean()
    assert accuracy >= 0.98
    assert holdout["score"].mean() == pytest.approx(accuracy, abs=0.03)
