"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pyarrow as pa
import pytest

from gridtide.errors import ConfigError
from gridtide.llm.jaccard import jaccard_components, jaccard_links
from gridtide.llm.prefix_filter import SimilarityParams, spanning_links
from gridtide.llm.queries import near_duplicate_groups
from gridtide.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from gridtide.tuning import BROADCAST_ROWS_SETTING
from tests.llm.support import documents, generate_words, run_sql_on_documents
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def reference_components(sets, percent):
    root = {node: node for node in sets}
    for (a, set_a), (b, set_b) in itertools.combinations(sets.items(), 2):
        if (
            set_a
            and root[a] != root[b]
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            new_root, old_root = sorted((root[a], root[b]))
            root = {
                node: new_root if value == old_root else value
                for node, value in root.items()
            }
    return root


def build_shingle_sets(rows, similarity):
    sets, size = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + size]) for start in starts}
    return sets


def brute_force(rows, similarity):
    sets = build_shingle_sets(rows, similarity)
    root = reference_components(sets, similarity.percent)
    return sorted((doc_id, len(sets[doc_id]), root[doc_id]) for doc_id in sets)


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng.randrange(2), rng.random()
        )
    return words


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(23, 0)
    long_doc = generate_words(60_000, 1)
    texts = [
        *(None, "", " \t"),
        *("Two Words", "two\nwords", "two words more", "É", "é"),
        *map(
            " ".join,
            (words, words[:20], words[4:], long_doc, long_doc[500:], long_doc[:40_000]),
        ),
    ]
    rows = list(enumerate(texts))
    similarity = SimilarityParams(4, 85)
    docs = documents(spark, [*rows, rows[3], (None, "two words")])
    result = collect_sorted_rows(jaccard_components(docs, similarity))
    assert result == brute_force(rows, similarity)
    assert result[8:11] == [(8, 20, 8), (9, 17, 8), (10, 16, 10)]
    assert [row[2] for row in result[:8] + result[11:]] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        11,
        11,
        13,
    ]


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        (SimilarityParams(), {}),
        (SimilarityParams(2, 85, n_orders=2), {BROADCAST_ROWS_SETTING: 150}),
    ],
)
def test_dense_clusters_chains_and_shared_passages_in_small_blocks(
    spark, similarity, settings
):
    rng = random.Random(2)
    base = generate_words(90, 3)
    passage = generate_words(40, 4)
    texts = [apply_random_edits(base, rng, rng.randrange(9)) for _ in range(200)] + [
        base
    ] * 30
    texts += [apply_random_edits(words, rng, 1) for words in texts[:40]]
    texts += [passage + generate_words(n % 14, n) for n in range(10, 80)]
    texts += [passage[a:b] for a in range(0, 24, 3) for b in range(a + 12, 40, 2)]
    texts += [generate_words(140, 5)[start : start + 100] for start in range(0, 40, 7)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    rows = list(zip(ids, map(" ".join, texts), strict=True))
    with session_settings(spark, settings):
        result = jaccard_components(
            documents(spark, rows), similarity, block_shingles=9000
        )
        assert collect_sorted_rows(result) == brute_force(rows, similarity)


def test_each_link_between_distinct_sets_appears_once(spark):
    rng = random.Random(3)
    similarity = SimilarityParams(3, 80)
    bases = [generate_words(80, 6)] * 60 + [generate_words(50, 7)] * 4
    rows = [
        (n, " ".join(apply_random_edits(base, rng, rng.randrange(6))))
        for n, base in enumerate(bases)
    ]
    membership, links = jaccard_links(
        documents(spark, rows), similarity, block_shingles=5000
    )

    sets = build_shingle_sets(rows, similarity)
    node_by_doc_id = {n: min(m for m in sets if sets[m] == sets[n]) for n in sets}
    pairs = itertools.combinations(sorted(set(node_by_doc_id.values())), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert dict(collect_sorted_rows(membership, "doc_id", "node")) == node_by_doc_id
    assert collect_sorted_rows(links) == [
        link for link in scored_pairs if link[2] >= 0.8
    ]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_spanning_links_preserve_connected_components(percent):
    rng = random.Random(percent)
    for _ in range(30):
        sets = {n: set(rng.sample(range(14), rng.randint(1, 13))) for n in range(25)}
        tile = pa.table(
            {
                "node": list(sets),
                "shingles": [sorted(shingles) for shingles in sets.values()],
            }
        )
        links = spanning_links(tile, SimilarityParams(percent=percent)).to_pydict()
        actual = {n: n for n in sets} | dict(
            zip(links["node"], links["root"], strict=True)
        )
        assert actual == reference_components(sets, percent)


def test_empty_corpus(spark):
    result = jaccard_components(documents(spark, []))
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert result.isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ConfigError):
        SimilarityParams(percent=0)


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    expected = run_sql_on_documents(NEAR_DUPLICATE_GROUPS, tables_dir)
    assert_same_rows(near_duplicate_groups(spark, tables_dir), expected)
