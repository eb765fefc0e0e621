"""SentencePiece encoding (using a single-pass Viterbi search) and decoding.

An Aho-Corasick automaton over the vocabulary scans the text once. At each position, its output
links list the pieces that end there, each of which may improve the best score for that position.
This avoids building a lattice or looking up a piece twice.

Unigram models score each piece by its log-probability. BPE models have no probabilities, so
transitions are constrained instead: one piece may follow another only if applying BPE merges to
their characters reproduces those two pieces. Exactly one path satisfies this constraint, and it
matches the result of merging the whole text. For both model types, the ids therefore match the
reference SentencePiece encoder. User-defined symbols are not given precedence.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridtide.llm.batches import map_texts
from gridtide.llm.tokens import pack_ids
from gridtide.llm.word_table import WordTokenCache, once_per_worker

_SPACE = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_STEPS = 400_000


class _Piece(NamedTuple):
    text: str
    length: int
    score: float
    ids: bytes


_NO_PIECE = _Piece("", 1, 0.0, b"")


class PieceModel:
    """A tokenizer using the vocabulary, scores and normalization rules of a SentencePiece model."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._table = WordTokenCache(most_bytes=48 << 20)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Executors do not need access to the path."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self._serialized,)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of the highest-scoring segmentation of each UTF-8 text.

        Ties go to the longer final piece. Texts are split into words at boundaries that no piece
        can span, and each distinct word is segmented once.
        """
        normalized = [self._stock.normalize(text) for text in texts]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = np.cumsum([0, *map(len, normalized[:-1])])
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[text_starts] = True
        packed = self._table.encode(
            data, np.flatnonzero(is_start[:-1]), text_starts, self._segment
        )
        return [
            self._one_id_per_unknown_run(np.frombuffer(ids, "<i4")) for ids in packed
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping control ids and ids outside the vocabulary."""
        surfaces = self._surfaces[ids[(ids >= 0) & (ids < len(self._surfaces))]]
        text = b"".join(surfaces.tolist()).decode(errors="replace")
        return text.removeprefix(" ") if self._adds_space else text

    def _segment(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        best_scores = [0.0]
        best_pieces = [_NO_PIECE]
        penalty = self._unknown_score
        is_allowed = self._allowed_steps
        n_scanned = 0
        best_score = 0.0
        for end, piece in self._automaton.iter(word):
            while n_scanned <= end:
                best_scores.append(best_score := best_score + penalty)
                best_pieces.append(_NO_PIECE)
                n_scanned += 1
            start = n_scanned - piece.length
            score = best_scores[start] + piece.score
            if score > best_score and (
                is_allowed is None or is_allowed(best_pieces[start].text, piece.text)
            ):
                best_scores[n_scanned] = best_score = score
                best_pieces[n_scanned] = piece

        best_pieces += [_NO_PIECE] * (len(word) - n_scanned)
        position, reversed_ids = len(word), []
        while position:
            reversed_ids.append(
                best_pieces[position].ids or self._spell(word[position - 1])
            )
            position -= best_pieces[position].length
        return b"".join(reversed(reversed_ids))

    def _spell(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character with byte fallback, or else as the unknown id."""
        ids = [
            self._stock.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()
        ]
        return pack_ids([self._stock.unk_id()] if self._stock.unk_id() in ids else ids)

    def _one_id_per_unknown_run(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._stock.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))

    @cached_property
    def _stock(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _scores(self) -> dict[str, float]:
        """The log-probability or merge priority of each piece that can match text."""
        processor = self._stock
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        return {processor.id_to_piece(i): processor.get_score(i) for i in ids}

    @cached_property
    def _allowed_steps(self) -> Callable[[str, str], bool] | None:
        """The transition predicate for BPE models (detected by all-integer scores), else None."""
        if all(score.is_integer() for score in self._scores.values()):
            return lru_cache(_MAX_CACHED_STEPS)(
                partial(_is_valid_bpe_pair, self._scores)
            )
        return None

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, score in self._scores.items():
            ids = pack_ids([self._stock.piece_to_id(text)])
            is_unigram = self._allowed_steps is None
            automaton.add_word(
                text, _Piece(text, len(text), score if is_unigram else 0.0, ids)
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _unknown_score(self) -> float:
        return min(piece.score for piece in self._automaton.values()) - _UNKNOWN_PENALTY

    @cached_property
    def _is_cut(self) -> np.ndarray:
        """A lookup table of safe split points: byte pairs that no character or piece can span."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _adds_space(self) -> bool:
        return self._stock.normalize("a").startswith(_SPACE)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        processor = self._stock

        def decode_piece(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return piece.replace(_SPACE, " ").encode()

        return np.array(
            [decode_piece(piece_id) for piece_id in range(len(processor))], object
        )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids restores the text exactly. Null or empty text has no
    ids. Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte
    pieces. Every row is encoded, including those with null or duplicate ids. Other columns are
    ignored. Empty input returns no rows.
    """
    get_model = once_per_worker(docs.sparkSession, lambda: model)

    def encode(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bool]]:
        for text, ids in zip(texts, get_model().encode(texts), strict=True):
            yield ids, get_model().decode(ids).encode() == text

    return map_texts(
        docs, encode, "ids array<int>, round_trip boolean", slice_bytes=4 << 20
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` of each row into a ``text`` column, replacing it if present.

    Null lists decode to an empty string, null ids are skipped, and invalid UTF-8 becomes U+FFFD. As
    in any SentencePiece decoder, U+2581 in the original text is decoded as a space.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            model.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else ""
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return encoded.withColumn("text", decode("ids"))


def _is_valid_bpe_pair(priorities: dict[str, float], *pieces: str) -> bool:
    """Check whether applying BPE merges, in priority order, reproduces exactly these two pieces."""
    parts = list("".join(pieces))
    while ranks := [priorities.get(a + b, -math.inf) for a, b in pairwise(parts)]:
        if (best_rank := max(ranks)) == -math.inf:
            break
        index = ranks.index(best_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == [piece for piece in pieces if piece]
