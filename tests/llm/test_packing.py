"""Round-trip tests for sequence packing: each token is packed once, within all three limits."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridtide.errors import DataQualityError
from gridtide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split_examples,
    build_instruction_examples,
    pack_pieces,
    place_by_dot_product,
)
from gridtide.llm.queries import WORD_VOCABULARY, document_packing, instruction_packing
from gridtide.llm.tokens import TextEncoder, pack_ids, resolve_vocabulary_path
from gridtide.sources.tables import create_small_df
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by key in offset order, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous["length"] for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def sequences_within(pieces, limits):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    for segments in sequences.values():
        assert len(segments) <= limits.segments
        assert sum(piece["length"] for piece in segments) <= limits.tokens
        assert sum(piece["loss_tokens"] for piece in segments) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer_json = Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = TextEncoder(tokenizer_json)
    fragments = [
        *"aeJéÀßÿ×?!Σİ'.,1 \t\n\v\f\r\x1c\x85 ́ 😀中",
        "'s",
        "Word",
        "<|endoftext|>",
    ]
    fragments += ["\u030c", "\u0307", "\u0338", "I", "=", "<|ENDOFTEXT|>", "'S"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(200)
        ]
        expected = [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode([text.encode() for text in texts]) == expected
    assert encode([b""]) == [b""]


def test_complementary_demands_share_a_bin():
    demand = np.array([[5, 1, 5], [5, 1, 5], [5, 1, 1], [5, 1, 1]]).T
    bins, offsets = place_by_dot_product(demand, np.array([10, 4, 6]))
    assert bins.tolist() == [0, 1, 0, 1]
    assert offsets.tolist() == [0, 0, 5, 5]
    with pytest.raises(DataQualityError):
        place_by_dot_product(demand, np.array([10, 4, 4]))


def test_edge_cases_round_trip_through_splitting_packing_and_assembly(spark, ids_of):
    def make_text(n_words):
        return " ".join(generate_words(n_words, n_words))

    rows = [(n, make_text(n % 13), make_text(n % 7)) for n in range(150)]
    rows += [(None, None, None), (-1, "", ""), (-2, make_text(90), make_text(3000))]
    examples_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, asked string, text string")
    )
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    pieces_df = tokenize_and_split_examples(
        examples_df, resolve_vocabulary_path(WORD_VOCABULARY), 2, limits, prompt="asked"
    )
    packed_df = pack_pieces(pieces_df, limits, pool_size=200)
    packed_rows = packed_df.collect()

    by_example = group_contiguous_pieces(packed_rows, "doc_id", "start")
    for doc_id, prompt, text in rows:
        doc_pieces, response_ids = by_example[doc_id], [*ids_of(text), 2]
        assert b"".join(piece["ids"] for piece in doc_pieces) == pack_ids(
            ids_of(prompt) + response_ids
        )
        assert sum(piece["loss_tokens"] for piece in doc_pieces) == len(response_ids)
        assert len(doc_pieces) == 1 or doc_id == -2

    sequences = sequences_within(packed_rows, limits)
    for row in assemble_sequences(packed_df, limits, pad_id=9).collect():
        ids = b"".join(piece["ids"] for piece in sequences.pop(row["sequence_id"]))
        n_tokens = sum(row["lengths"])
        assert row["ids"] == ids + pack_ids(
            [9] * (100 - n_tokens) * (n_tokens.bit_count() > 1)
        )
    assert not sequences


def test_small_pools_are_distributed_across_partitions_in_one_shuffle(spark, capsys):
    pieces_df = spark.range(400).selectExpr(
        "id doc_id", "0L start", "9L length", "9L loss_tokens"
    )
    packed_df = pack_pieces(pieces_df, pool_size=20)
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert len(set(packed_df.selectExpr("spark_partition_id()").collect())) > 4


def test_instruction_examples_pair_each_response_with_previous_turn(spark):
    # These chat turns are synthetic test data.
    turns = [
        *[(1, 0, "user", "hi"), (1, 1, "assistant", "hello")] * 2,
        (2, 5, "assistant", None),
        (None, 1, "assistant", "lost"),
        (3, None, None, None),
    ]
    turns_df = create_small_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    assert collect_sorted_rows(
        build_instruction_examples(with_conflicting_columns(turns_df))
    ) == [(1, 1, "hello", "hi"), (2, 5, None, None)]


def test_empty_input(spark):
    pieces_df = tokenize_and_split_examples(
        documents(spark, []), resolve_vocabulary_path(WORD_VOCABULARY), 2
    )
    assert assemble_sequences(pack_pieces(pieces_df)).isEmpty()


def test_sample_corpus_packs_with_little_padding(spark, data_dir, ids_of):
    pieces = document_packing(spark, data_dir / "sf0.01").collect()
    sequences = sequences_within(pieces, SequenceLimits())
    assert sum(piece["length"] for piece in pieces) > 0.99 * 4096 * len(sequences)
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in spark.read.parquet(
        str(data_dir / "sf0.01" / "documents.parquet")
    ).collect():
        ids, doc_pieces = [*ids_of(doc["text"]), 2], by_document[doc["doc_id"]]
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == len(ids)
            == doc_pieces[0]["doc_tokens"]
        )
        for _, start, length, checksum, *_ in doc_pieces:
            assert checksum == zlib.crc32(pack_ids(ids[start : start + length]))


def test_sample_conversations_pack_within_all_limits(spark, data_dir):
    limits = SequenceLimits(tokens=2048, segments=6, loss_tokens=1500)
    pieces = instruction_packing(spark, data_dir / "sf0.01", limits=limits).collect()
    min_sequences = sum(piece["loss_tokens"] for piece in pieces) / limits.loss_tokens
    assert len(sequences_within(pieces, limits)) <= 1.1 * min_sequences + 1
