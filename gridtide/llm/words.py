"""Vectorized word splitting and hashing for batches of texts, using NumPy."""

from collections.abc import Sequence

import numpy as np

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of an array, reading it in 8-byte chunks."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    starts = starts * data.itemsize
    lengths = lengths * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(data.nbytes, "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    first_chunks = np.cumsum(n_chunks) - n_chunks
    span_ids = np.repeat(np.arange(len(starts)), n_chunks)
    offsets = (np.arange(len(span_ids)) - first_chunks[span_ids]) << 3
    remaining = lengths[span_ids] - offsets
    chunks = (
        chunk_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining.astype(np.uint64) * _GOLDEN_RATIO_64), first_chunks
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    starts, lengths = runs((data != SPACE) & ((data < 0x09) | (data > 0x0D)))
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hash_spans(data, starts, lengths), n_words


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words forms a single shingle; a text with no words has none.
    """
    word_hashes, n_words = hash_words(texts)
    word_ends = np.cumsum(n_words)
    padded = np.insert(word_hashes, np.repeat(word_ends, size - 1), 0)
    n_windows = len(padded) - size + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes = mix64(hashes + padded[offset : offset + n_windows])
    starts = word_ends - n_words + np.arange(len(texts)) * (size - 1)
    ends = starts + np.maximum(n_words - size + 1, n_words > 0)
    signed = hashes.view(np.int64)
    return [
        count_sorted(np.sort(signed[a:b]))[0] for a, b in zip(starts, ends, strict=True)
    ]


def normalize_letters(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, lowercasing letters and replacing the rest with spaces.

    Each text is padded with a space on both sides. The second array holds the start offset of each
    padded text, followed by the total length.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(int(code_points.max()) + 1, np.uint32)
    lookup[code_points] = SPACE
    for code_point in np.flatnonzero(lookup).tolist():
        if chr(code_point).isalpha():
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points], np.cumsum([0, *map(len, padded)])
