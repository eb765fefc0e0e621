"""Encode text with a pretrained tokenizer into little-endian uint32 token ids."""

import os
import re
import string
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from gridtide.errors import ConfigError
from gridtide.llm.word_table import WordTokenCache

ID_BYTES = 4

# Matches a UTF-8 encoded word of lowercase Latin-1 letters.
_PLAIN_WORD = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++")

# Byte-level vocabularies map whitespace and non-printable bytes to code points starting at 256.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = [
    256 + _INVISIBLE.index(n) if n in _INVISIBLE else n for n in range(256)
]

_PROBE_TEXT = " It's  a\tTest,\n\nof 12\v(spaced)\fWORDS?! .\rÉtéß voilà. ".encode()


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 texts as packed token ids, using a ``tokenizers`` JSON definition.

    A tokenizer that ignores case and whitespace gives a word the same ids regardless of context.
    If a probe text confirms this, only distinct words are encoded, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [token.content.encode().lower() for token in added_tokens]
        self._table, self._merge = (
            WordTokenCache(most_bytes=20 << 20),
            self._tokenizer.model.tokenize,
        )
        self._words_suffice = self._by_words([_PROBE_TEXT]) == [
            self._whole(_PROBE_TEXT)
        ]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self._words_suffice:
            return [self._whole(text) for text in texts]
        return [
            (
                self._whole(text)
                if any(map(text.lower().__contains__, self._specials))
                else ids
            )
            for text, ids in zip(texts, self._by_words(texts), strict=True)
        ]

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        return self._table.encode(*_split_words(texts), self._word)

    def _word(self, word: bytes) -> bytes:
        """Encode one word. Plain words are already normalized, so only the merge rules apply."""
        if not _PLAIN_WORD.fullmatch(word):
            return self._whole(word)
        tokens = self._merge(word.decode("latin-1").translate(_BYTE_ALPHABET))
        return pack_ids([token.id for token in tokens])


def _character_mask(text: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(chr(n) in characters for n in range(256))), bool
    )


def _split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes without whitespace, and the word and text start offsets in them.

    Punctuation after a letter starts a new word.
    """
    text = b" ".join([b"", *texts, b""])
    char_classes = (string.whitespace, string.ascii_letters, string.punctuation)
    is_space, is_letter, is_punct = (
        _character_mask(text, chars) for chars in char_classes
    )
    is_non_space = ~is_space[1:]
    is_word_start = is_non_space & is_space[:-1] | is_letter[:-1] & is_punct[1:]

    # Preserve case before combining accents (lead byte >= 0xCC), which may compose with only one
    # case of a letter.
    raw = np.frombuffer(text, np.uint8)
    lowered = np.frombuffer(bytearray(text.lower()), np.uint8)
    accented = np.flatnonzero(raw >= 0xCC) - 1
    lowered[accented] = raw[accented]

    word_bytes = lowered[1:][is_non_space]
    word_starts = np.flatnonzero(is_word_start[is_non_space])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    first_word_indices = np.searchsorted(np.flatnonzero(is_word_start), text_starts)
    return (
        word_bytes,
        word_starts,
        np.append(word_starts, len(word_bytes))[first_word_indices],
    )
