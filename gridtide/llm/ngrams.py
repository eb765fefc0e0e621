"""Hashed character n-gram features for a batch of texts, stored as a sparse matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridtide.llm.words import SPACE, count_sorted, normalize_letters

LONGEST_NGRAM = 3
_BUCKET_BITS = 18
N_BUCKETS = 1 << _BUCKET_BITS

# Multiplier for 32-bit Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# Longer inputs are processed in chunks of this many characters to bound memory usage.
_STRETCH = 1 << 20


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix where row ``i`` holds the entries in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            yield self.buckets[start:end], self.values[start:end]

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)


def count_ngrams(texts: list[bytes]) -> SparseRows:
    """Count n-grams per hash bucket for each text in a batch.

    Letters are lowercased and runs of non-letters collapse to a single space. A text with no
    letters produces an empty row.
    """
    code_points, starts = normalize_letters(texts)
    is_letter = code_points != SPACE
    mask = is_letter | np.roll(is_letter, 1)
    mask[starts[:-1]] = np.logical_or.reduceat(is_letter, starts[:-1])
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    code_points = code_points[mask]
    rows = np.repeat(row_keys[:-1], np.diff(starts))[mask]

    keys, counts = _count_chunk_ngrams(code_points, rows, 0)
    for chunk_start in range(_STRETCH, len(code_points), _STRETCH):
        chunk_keys, chunk_counts = _count_chunk_ngrams(code_points, rows, chunk_start)
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
    buckets = (keys & np.uint32(N_BUCKETS - 1)).astype(np.intp)
    return SparseRows(
        np.searchsorted(keys, row_keys), buckets, counts.astype(np.float32)
    )


def tf_idf(texts: list[bytes], idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors using sublinear (logarithmic) term frequency."""
    counts = count_ngrams(texts)
    weights = (1 + np.log(counts.values)) * idf[counts.buckets]
    rows = SparseRows(counts.bounds, counts.buckets, weights)
    for _, values in rows:
        values /= np.sqrt(np.square(values).sum())
    return rows


def _count_chunk_ngrams(
    code_points: np.ndarray, rows: np.ndarray, first: int
) -> tuple[np.ndarray, ...]:
    """Return distinct (row, bucket) keys and counts for the n-grams that start in one chunk."""
    chunk = slice(first, first + _STRETCH + LONGEST_NGRAM - 1)
    code_points = code_points[chunk]
    rows = rows[chunk]
    hashes = np.zeros(min(len(code_points), _STRETCH), np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        ngram_ends = slice(offset, offset + _STRETCH)
        n = len(code_points[ngram_ends])
        hashes = (
            (hashes[:n] ^ hashes[:n] >> 15) + code_points[ngram_ends]
        ) * _MULTIPLIER
        keys.append(
            (hashes >> 32 - _BUCKET_BITS | rows[:n])[rows[:n] == rows[ngram_ends]]
        )
    return count_sorted(np.sort(np.concatenate(keys)))
