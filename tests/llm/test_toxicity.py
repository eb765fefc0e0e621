"""Tests for the segment scan against a recursive reference, and for held-out model accuracy."""

import numpy as np
import pytest

from gridtide.llm.queries import toxicity_scores
from gridtide.llm.segments import ExtremeValues, find_maximal_segments
from gridtide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gridtide.sources.tables import create_small_df
from tests.llm.support import documents, generate_words
from tests.support import collect_sorted_rows

# These insults are synthetic test data.
INSULTS = ["zorgling", "zorglish", "zorgled", "blärf"]


def reference_max_score_spans(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_max_score_spans(scores, start, a),
        (a, b, sum(scores[a:b])),
        *reference_max_score_spans(scores, b, end),
    ]


def generate_text(n_words, seed):
    return " ".join(np.random.default_rng(seed).choice(generate_words(300, 0), n_words))


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    clean = [generate_text(80, n) for n in range(300)]
    toxic = [
        f"{generate_text(40, n)} {INSULTS[n % 4]} {generate_text(9, n + 60)} blärf"
        for n in range(300, 340)
    ]
    near_duplicates = [f"{toxic[0]} harmless {generate_text(1, n)}" for n in range(100)]
    texts = [*clean, *toxic, *near_duplicates, None]
    labels = [(n, int(n >= 300)) for n in range(len(texts))] + [
        (None, 1),
        (5, None),
        (300, 1),
    ]
    return train_toxicity(
        documents(spark, list(enumerate(texts))), make_labelled_df(spark, labels)
    )


def test_scan_finds_all_maximal_segments():
    rng = np.random.default_rng(0)
    for _ in range(400):
        scores = rng.integers(-4, 4, rng.integers(25)).astype(float)
        assert find_maximal_segments(scores) == reference_max_score_spans(
            scores.tolist(), 0, len(scores)
        ), scores


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 5000, 20_000)
    max_scores = rng.gumbel(np.log(0.002 * lengths) / 0.7, 1 / 0.7)
    distribution = ExtremeValues.fit(
        np.where(max_scores < 1, 0, max_scores), lengths, floor=1
    )
    assert (distribution.rate, distribution.decay) == pytest.approx(
        (0.002, 0.7), rel=0.08
    )


def test_detects_toxic_passages_at_any_position(spark, model):
    toxic_passage = "ZORGLING, blärf and zorglingest"
    filler = generate_text(60_000, 1)
    texts = [
        None,
        "",
        "harmless " * 9,
        filler,
        f"😀 {toxic_passage}! {filler} {toxic_passage}",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, toxic_passage)]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert [row["score"] >= 0.5 for row in scored] == [False] * 4 + [True] * 3
    assert 0 <= scored[0]["score"] == scored[1]["score"] == scored[2]["score"]
    assert scored[4] == scored[5]
    assert [texts[4][p["start"] : p["end"]] for p in scored[4]["passages"]] == [
        toxic_passage
    ] * 2


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(0, "some words"), (1, "other words")])
    model = train_toxicity(docs_df, make_labelled_df(spark, labels))
    assert collect_sorted_rows(score_toxicity(docs_df, model)) == [
        (0, 0.0, []),
        (1, 0.0, []),
    ]


def test_empty_input(spark):
    assert score_toxicity(documents(spark, []), ToxicityModel()).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    tables_dir = data_dir / "sf0.1"
    labels_df = spark.read.parquet(str(tables_dir / "labels.parquet"))
    held_out = (
        toxicity_scores(spark, tables_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out[held_out["toxic"] == 1]["predicted"].mean() >= 0.9
    assert held_out[held_out["toxic"] == 0]["predicted"].mean() <= 0.01
