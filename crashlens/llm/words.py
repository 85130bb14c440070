"""Vectorised word splitting. A word is a lowercase run of Unicode letters, marks and digits."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crashlens.llm.arrays import classify_bytes, string_bytes, strings_from_buffers

# In normalised text, every non-ASCII character is a word character.
FOLDED_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
_IS_WORD_BYTE = bytes(bool(FOLDED_WORD.match(chr(byte))) for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"

_ODD_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return signed 64-bit hashes that are deterministic across tasks."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded)).view(
        np.int64
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII separators with spaces, keeping code point offsets."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "))


def split_words(texts: pa.Array) -> Words:
    """Normalise each text and extract its ``FOLDED_WORD`` matches without a per-word loop."""
    data, offsets = string_bytes(normalise_texts(texts))
    in_word = classify_bytes(data, _IS_WORD_BYTE).view(bool)
    after_separator = np.concatenate([[True], ~in_word])
    after_separator[offsets] = True
    is_word_start = in_word & after_separator[:-1]
    word_bytes = data[in_word]
    byte_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    encoded = strings_from_buffers(word_bytes, byte_offsets).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a polynomial hash of each n-gram of ``word_hashes``, indexed by start position."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, n):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[shift : shift + count]
    return hashes
