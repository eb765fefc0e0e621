"""Detection and redaction of multi-part credentials using only DataFrame operations.

A random-looking string, username or address is harmless alone and far too common to report, but
together they can form a working login. Strong matches are therefore always reported, and weak
matches only when a secret is close to an identifier or endpoint in the same paragraph.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.corpus import deduplicate_by_id
from gridtide.llm.joins import broadcast_if_small
from gridtide.sources.snapshots import materialize


@dataclass(frozen=True)
class CredentialRule:
    """A rule that detects leftmost, non-overlapping ``pattern`` matches containing ``check``."""

    name: str
    pattern: str
    check: str = ""
    is_secret: bool = False
    is_strong: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# One rule per credential part. Rule order breaks ties between matches with the same start offset.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        check=r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
        is_secret=True,
        is_strong=True,
    ),
    CredentialRule("access", r"AKIA[A-Z0-9]{16,}", is_strong=True),
    CredentialRule("hex", r"[0-9a-f]{24,}", is_secret=True, is_strong=True),
    CredentialRule(
        "opaque",
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        check=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        is_secret=True,
    ),
    CredentialRule(
        "account",
        rf"(?i)(?:user(?:_?name)?|login|client_?id|account_?(?:id|name)){_ASSIGNMENT_OPERATOR}[\w@.-]{{3,}}",
    ),
    CredentialRule(
        "endpoint",
        rf"""(?i)(?<![a-z0-9])[a-z][a-z0-9+]{{1,15}}://[^\s"'<>]+"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.:/-]{{3,}}"
        rf"|(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?::[0-9]{{1,5}})?(?![0-9])",
    ),
)
STRONG_KINDS = tuple(rule.name for rule in CREDENTIAL_RULES if rule.is_strong)

# Every secret and strong match has an assigned value or is part of a long token. The token pattern
# is anchored to the preceding character, so the regex does not retry from every letter of a word.
_ASSIGNED_VALUE = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
_LONG_TOKEN = r"[^A-Za-z0-9+/_-][A-Za-z0-9+/_-]{20}"

_PARAGRAPH_BREAK = CredentialRule("break", r"\n[\x20\t\r]*\n")

_SPAN_COLUMNS = ("kind", "start", "end", "start_byte", "end_byte")


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per credential span detected in each document.

    The columns are ``doc_id``, ``kind``, ``start`` and ``end`` in code points (end exclusive), the
    same offsets in UTF-8 bytes, and ``linked_to``, the kinds of the linked matches. Two matches are
    linked if exactly one is a secret, they do not overlap, and they are at most ``reach`` code
    points apart with no blank line between them. Spans of different kinds may overlap or share a
    start offset.

    Null or empty text has no spans, and long text is scanned in full. Rows with a null id are
    dropped and the rest are deduplicated by id. Extra columns are ignored, and empty input produces
    no rows.
    """
    matches = materialize(
        _find_matches(deduplicate_by_id(docs.select("doc_id", "text")))
    ).rows
    strong_spans = matches.filter(F.col("kind").isin(*STRONG_KINDS)).select(
        "doc_id", *_SPAN_COLUMNS
    )
    return (
        _join_partner_matches(matches, reach)
        .unionByName(strong_spans, allowMissingColumns=True)
        .groupBy("doc_id", *_SPAN_COLUMNS)
        .agg(F.sort_array(F.collect_set("partner")).alias("linked_to"))
    )


def summarize_findings(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one summary row per document id, even with no findings, omitting secret values.

    Each row has a span count per strong kind, ``spans`` as comma-separated ``kind:start:end``
    labels in text order, and ``base_sha256``, the digest of that list for strong spans only.
    """
    rule_rank = F.array_position(
        F.lit([rule.name for rule in CREDENTIAL_RULES]), F.col("kind")
    )
    entry = F.struct(
        "start", rule_rank, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_labels(entries: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(entries))["label"], ",")

    doc_ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull())
    strong_entry = F.when(F.col("kind").isin(*STRONG_KINDS), entry)
    return (
        spans.unionByName(doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in STRONG_KINDS
            ),
            F.sha2(concat_labels(strong_entry), 256).alias("base_sha256"),
            concat_labels(F.when(F.col("kind").isNotNull(), entry)).alias("spans"),
        )
    )


def redact(
    docs: DataFrame, spans: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Merge overlapping spans and replace each with the placeholder, leaving the rest unchanged.

    ``docs`` must have one row per id, with the texts in which the spans were found. If it has an
    ``n_chars`` column, that is recomputed for the redacted texts.
    """
    window = Window.partitionBy("doc_id").orderBy("start_byte", "end_byte")
    previous_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("first", F.coalesce(previous_end, F.lit(0)))
    gap = F.struct("first", (F.col("start_byte") - F.col("first")).alias("length"))
    redactions = materialize(
        gaps.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.when(gap["length"] >= 0, gap))).alias("gaps"),
            F.max("end_byte").alias("tail"),
        ),
        n_gaps=F.coalesce(F.sum(F.size("gaps")), F.lit(0)),
    )

    def redact_bytes(raw: Column) -> Column:
        gap_segments = F.transform(
            "gaps", lambda g: F.substr(raw, g["first"] + 1, g["length"])
        )
        segments = F.array_append(gap_segments, F.substr(raw, F.col("tail") + 1))
        return F.array_join(segments.cast("array<string>"), placeholder)

    # Passing the bytes through a lambda makes Spark encode the text once instead of once per gap.
    redacted = F.transform(
        F.array(F.make_valid_utf8("row.text").cast("binary")), redact_bytes
    )[0]
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("new_text"), "row.n_chars"))
    # Select the top-level id rather than the struct field, so Spark preserves the partitioning.
    fields = [
        name if name == "doc_id" else F.col("row")[name].alias(name)
        for name in docs.columns
    ]
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(
            broadcast_if_small(redactions.rows, redactions.figures["n_gaps"]),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "row",
            F.when(F.col("tail").isNotNull(), redacted).alias("new_text"),
        )
        .select("doc_id", row.alias("row"))
        .select(fields)
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return all matches that pass their rule's check, with offsets and paragraph index.

    Spark's regex extraction returns no offsets, so each match is paired with the preceding gap and
    the offsets are computed as a cumulative sum of their lengths.
    """
    rules = (*CREDENTIAL_RULES, _PARAGRAPH_BREAK)
    text = F.col("text")

    def extract_matches(rule: CredentialRule) -> Column:
        pattern = _expand_character_ranges(rule.pattern)
        gaps = F.split(text, pattern).alias("gap")
        matches = F.regexp_extract_all(text, F.lit(pattern), 0).alias("match")
        gap_match_pairs = F.when(text.rlike(pattern), F.arrays_zip(gaps, matches))
        return F.struct(F.lit(rule.name).alias("kind"), gap_match_pairs.alias("steps"))

    passes_check = F.lit(True)
    for rule in rules:
        if rule.check:
            passes_check &= (F.col("kind") != rule.name) | F.col("step.match").rlike(
                rule.check
            )
    match_lengths = (
        docs.filter(_may_contain_credentials(text))
        .select("doc_id", F.make_valid_utf8(text).alias("text"))
        .select("doc_id", F.inline(F.array(*map(extract_matches, rules))))
        .select("doc_id", "kind", F.posexplode("steps").alias("index", "step"))
        .filter(F.col("step.match").isNotNull())
        .select(
            "doc_id",
            "kind",
            "index",
            passes_check.alias("passes"),
            F.length("step.gap").alias("gap"),
            F.length("step.match").alias("length"),
            F.octet_length("step.gap").alias("gap_bytes"),
            F.octet_length("step.match").alias("n_bytes"),
        )
        .repartition("doc_id")
    )
    cumulative_window = Window.partitionBy("doc_id", "kind").orderBy("index")
    is_break = F.col("kind") == _PARAGRAPH_BREAK.name
    return (
        match_lengths.withColumns(
            {
                "end": F.sum(F.col("gap") + F.col("length")).over(cumulative_window),
                "end_byte": F.sum(F.col("gap_bytes") + F.col("n_bytes")).over(
                    cumulative_window
                ),
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("n_bytes"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("doc_id").orderBy("end")),
        )
        .filter(F.col("passes") & ~is_break)
        .select("doc_id", "scope", *_SPAN_COLUMNS)
    )


def _may_contain_credentials(text: Column) -> Column:
    """Return a cheap prefilter with no false negatives and few false positives."""
    has_long_token = F.concat(F.lit(" "), text).rlike(
        _expand_character_ranges(_LONG_TOKEN)
    )
    return has_long_token | text.rlike(_expand_character_ranges(_ASSIGNED_VALUE))


def _expand_character_ranges(pattern: str) -> str:
    """Expand ranges such as ``a-f``, assuming they only occur inside character classes.

    Java's regex engine uses one lookup table for listed characters, but tests ranges sequentially.
    """

    def expand_range(match: re.Match) -> str:
        return "".join(map(chr, range(ord(match[1]), ord(match[2]) + 1)))

    return re.sub(r"(\w)-(\w)", expand_range, pattern)


def _join_partner_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return one row for each match and ``partner`` linked to it.

    The interval join runs as an equi-join on bins slightly wider than ``reach``. Only a few matches
    fit in a bin, so the number of pairs per match is bounded even in text full of matches.
    """
    is_secret = F.col("kind").isin(
        [rule.name for rule in CREDENTIAL_RULES if rule.is_secret]
    )
    span = F.struct(*_SPAN_COLUMNS, is_secret.alias("is_secret"))
    end_bin, start_bin = (
        F.floor(F.col(bound) / (reach + 1)) for bound in ("end", "start")
    )
    candidate_bins = F.explode(F.array(end_bin, end_bin + 1))
    left = matches.select(
        "doc_id", "scope", candidate_bins.alias("stretch"), span.alias("a")
    )
    right = matches.select(
        "doc_id", "scope", start_bin.alias("stretch"), span.alias("b")
    )
    return (
        left.join(right, ["doc_id", "scope", "stretch"])
        .filter((F.col("b.start") - F.col("a.end")).between(0, reach))
        .filter(F.col("a.is_secret") != F.col("b.is_secret"))
        .select(
            "doc_id",
            F.stack(F.lit(2), "a", "b.kind", "b", "a.kind").alias("own", "partner"),
        )
        .select("doc_id", *(f"own.{name}" for name in _SPAN_COLUMNS), "partner")
    )
