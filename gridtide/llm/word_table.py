"""Per-worker caching of token ids, so that each distinct word is encoded only once."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_Made = TypeVar("_Made")


class WordTokenCache:
    """Cache of packed token ids per word, limited to roughly ``most_bytes``.

    When it is full, the newest entries are evicted, since frequent words tend to be cached early.
    """

    def __init__(self, most_bytes: int):
        self._most_bytes = most_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(
        self,
        data: np.ndarray,
        word_starts: np.ndarray,
        text_starts: np.ndarray,
        encode_word: Callable[[bytes], bytes],
    ) -> list[bytes]:
        """Return the packed token ids of each text, given the concatenated bytes of all words."""
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._most_bytes
        ):
            n_retained = len(self._words) * 2 // 3
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        buffers = [
            None,
            pa.py_buffer(np.append(word_starts, len(data))),
            pa.py_buffer(data),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts), buffers)

        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_ids = pa.array([encode_word(word) for word in new_words], pa.large_binary())
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )

        offsets = np.append(np.searchsorted(word_starts, text_starts), len(words))
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, self._ids.take(encoded.indices[n_cached:])
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()


def once_per_worker(
    spark: SparkSession, factory: Callable[[], _Made]
) -> Callable[[], _Made]:
    """Return a getter for use in tasks that calls ``factory`` only once per Python worker.

    The result is cached in a broadcast value, which a worker retains as long as its tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> _Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
