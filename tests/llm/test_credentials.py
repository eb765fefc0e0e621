"""Test credential linking against a reference using Python regexes and all-pairs comparison."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from gridtide.llm.credentials import (
    CREDENTIAL_RULES,
    find_credentials,
    redact,
    summarize_findings,
)
from gridtide.llm.queries import credential_scan
from tests.llm.support import collect_by_id, documents
from tests.support import collect_sorted_rows

# These are fake test credentials and grant no access.
AWS_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
HEX_TOKEN = "0123456789abcdef" * 2
OPAQUE_TOKEN = "MadeUp4Test/" * 3
URL = "https://db.example.com"


def strong_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def all_spans(text, max_distance):
    candidates = [
        (match.start(), rank, match.end(), rule)
        for rank, rule in enumerate(CREDENTIAL_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.check, match[0])
    ]

    def is_credential_pair(left, right):
        (_, _, end, a), (start, _, _, b) = sorted((left, right))
        is_near = 0 <= start - end <= max_distance and not re.search(
            r"\n[ \t\r]*\n", text[end:start]
        )
        return is_near and a.is_secret != b.is_secret

    spans = [
        x
        for x in candidates
        if x[3].is_strong or any(is_credential_pair(x, y) for y in candidates if y != x)
    ]
    return ",".join(
        f"{rule.name}:{start}:{end}" for start, _, end, rule in sorted(spans)
    )


def test_weak_matches_are_reported_only_near_a_complementary_match(spark):
    cases = {
        f"{OPAQUE_TOKEN} alone": "",
        f"user=someone {URL}": "",
        f"😀 {AWS_ACCESS_KEY} {OPAQUE_TOKEN}": "access:2:22,opaque:23:59",
        f"{AWS_ACCESS_KEY}\n \n{OPAQUE_TOKEN}": "access:0:20",
        f"{OPAQUE_TOKEN}{' ' * 200}{URL}": "opaque:0:36,endpoint:236:258",
        f"{OPAQUE_TOKEN}{' ' * 201}{URL}": "",
        f"{URL}/?id={OPAQUE_TOKEN}": "",
        "10.0.0.1 login: bob PassWord='made.up'": "endpoint:0:8,account:9:19,assign:20:37",
        AWS_ACCESS_KEY: "access:0:20",
        f"😀{AWS_ACCESS_KEY}": "access:1:21",
        f"x\n{HEX_TOKEN[:24]}": "hex:2:26",
        "token=token: abcdef secret=12345": "",
        f'token = "{HEX_TOKEN}"': "assign:0:41,hex:9:41",
        f"{'é ' * 400_000}{HEX_TOKEN}": "hex:800000:800032",
        "": "",
        None: "",
    }
    rows = list(enumerate(cases))
    docs = documents(spark, [*rows, rows[2], (None, HEX_TOKEN)])
    report = summarize_findings(docs, find_credentials(docs))
    assert collect_sorted_rows(report, "doc_id", "spans") == list(
        enumerate(cases.values())
    )


def test_random_texts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        AWS_ACCESS_KEY,
        HEX_TOKEN,
        HEX_TOKEN[:23],
        OPAQUE_TOKEN,
        URL,
        "AKIA",
        "api_key",
        "TOKEN",
        "ſecret",
        "user",
        "abc",
    ]
    fragments += [*"=:\"'é😀", "\n", "\n\n", "1.2.3.4", *" " * 8]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    docs = documents(spark, list(enumerate(texts)))
    report = collect_by_id(summarize_findings(docs, find_credentials(docs, reach=30)))
    for doc_id, text in enumerate(texts):
        row = report[doc_id]
        expected_strong = strong_spans(text)
        assert row["spans"] == all_spans(text, 30), text
        assert row["base_sha256"] == sha256(expected_strong.encode()).hexdigest()
        assert row[1:4] == tuple(
            map(expected_strong.count, ("assign", "access", "hex"))
        )


def test_redaction_replaces_only_matched_spans(spark):
    cases = {
        f'é token = "{HEX_TOKEN}" 😀': 'é [REDACTED]" 😀',
        f"{AWS_ACCESS_KEY} {OPAQUE_TOKEN}": "[REDACTED] [REDACTED]",
        f"{HEX_TOKEN} " * 5000: "[REDACTED] " * 5000,
        f"see {URL}": f"see {URL}",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases))).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted = redact(docs, find_credentials(docs))
    assert redacted.dtypes == docs.dtypes
    lengths = [15, 21, 55_000, -1, -1]
    expected = list(zip(range(5), cases.values(), lengths, ["mine"] * 5, strict=True))
    assert (
        collect_sorted_rows(redacted, "doc_id", "text", "n_chars", "tail") == expected
    )


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert summarize_findings(docs, find_credentials(docs)).isEmpty()


def test_sample_corpus_matches_reference(spark, data_dir):
    report = collect_by_id(credential_scan(spark, data_dir / "sf0.01"))
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).collect()
    assert len(report) == len(docs)
    assert any(row["n_assign"] for row in report.values())
    for doc in docs:
        digest = sha256(strong_spans(doc["text"]).encode()).hexdigest()
        assert report[doc["doc_id"]]["base_sha256"] == digest
