"""Run public tokenizers in Spark tasks: ``tokenizers`` for .json, ``sentencepiece`` for .model."""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Callable, Iterable, Sequence
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from crashlens.llm.arrays import (
    classify_bytes,
    lengths_to_offsets,
    string_bytes,
    strings_from_buffers,
)

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_PIECES_PER_CALL = 256
_CACHE_BYTES = 12 * 2**20

# Bit flags for guaranteed byte-level token boundaries: whitespace after a non-whitespace
# character, or a non-letter after a letter.
_AT_SPACE, _AFTER_LETTER = 1, 2


class Tokens(NamedTuple):
    """Flattened token ids for a batch. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def joined(sequences: Iterable[Sequence[int]]) -> Tokens:
        arrays = [np.array(ids, np.int32) for ids in sequences]
        lengths = np.fromiter(map(len, arrays), np.int64)
        return Tokens(
            np.concatenate([np.empty(0, np.int32), *arrays]),
            lengths_to_offsets(lengths),
        )


Encoder = Callable[[pa.Array], Tokens]


def _encode_full_texts(model: tokenizers.Tokenizer, texts: pa.Array) -> Tokens:
    encode = model.encode_batch_fast
    return Tokens.joined(
        encode([text.as_py()], add_special_tokens=False)[0].ids for text in texts
    )


class _PieceEncoder:
    """Caching encoder that matches full-text encoding but tokenises each distinct word only once.

    A byte-level BPE never merges across the boundaries of its split pattern. Texts are split where
    such a boundary is guaranteed, and the token ids of the pieces are concatenated. An LRU cache
    keeps up to ``cache_bytes`` of pieces between calls.
    """

    @staticmethod
    def suits(model: tokenizers.Tokenizer) -> bool:
        pre_tokenizer = model.pre_tokenizer
        subword_model = model.model
        added_tokens = model.get_added_tokens_decoder().values()
        return (
            model.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and isinstance(subword_model, tokenizers.models.BPE)
            and not subword_model.dropout
            and not (
                subword_model.continuing_subword_prefix
                or subword_model.end_of_word_suffix
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(token.content.isascii() for token in added_tokens)
        )

    def __init__(self, model: tokenizers.Tokenizer, cache_bytes: int):
        self._model = model
        self._remembered_bytes = cache_bytes
        self._known = pa.array([], pa.utf8())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        vocabulary = model.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_chars = "".join(
            token.content for token in model.get_added_tokens_decoder().values()
        )
        before = dict.fromkeys(string.digits + string.punctuation, _AT_SPACE)
        before |= dict.fromkeys(string.ascii_letters, _AT_SPACE | _AFTER_LETTER)
        after = dict.fromkeys(string.digits + string.punctuation, _AFTER_LETTER)
        after |= dict.fromkeys(" \t\r\n", _AT_SPACE) | dict.fromkeys(added_chars, 0)
        self._before, self._after = (
            bytes(flags.get(chr(byte), 0) for byte in range(256))
            for flags in (before, after)
        )
        # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
        self._two_before = bytes(
            _AT_SPACE * (0xC3 <= byte <= 0xDF) for byte in range(256)
        )

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries at byte offsets 0 through ``len(data)``."""
        flags = np.zeros(len(data) + 1, np.uint8)
        flags[1:-1] = classify_bytes(data[:-1], self._before)
        flags[2:-1] |= classify_bytes(data[:-2], self._two_before)
        flags[:-1] &= classify_bytes(data, self._after)
        return flags > 0

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces together where a token boundary separates them, then split by length."""
        data, offsets = string_bytes(pieces)
        split_mask = ~self._boundaries(data)[offsets]
        split_mask[::_PIECES_PER_CALL] = True
        ids = _encode_full_texts(
            self._model, strings_from_buffers(data, offsets[split_mask])
        ).ids
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _recall_or_encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding misses and updating the LRU cache."""
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        (misses,) = np.nonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        encoded = [self._encode_distinct(pieces.take(misses))] if len(misses) else []
        ids = pa.concat_arrays([self._known_ids, *encoded]).take(cache_indices)

        cached = pa.concat_arrays([pieces, self._known.filter(piece_indices < 0)])
        cached_ids = pa.concat_arrays([ids, self._known_ids.filter(piece_indices < 0)])
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(cached)), self._remembered_bytes
        )
        self._known, self._known_ids = cached[:n_retained], cached_ids[:n_retained]
        return ids

    def __call__(self, texts: pa.Array) -> Tokens:
        data, offsets = string_bytes(texts)
        splits = self._boundaries(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits).astype(np.int32)
        pieces = strings_from_buffers(data, splits).dictionary_encode()
        encoded = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(splits, offsets.astype(np.int32))
        ]
        return Tokens(encoded.values.to_numpy(), token_offsets.astype(np.int64))


class Tokenizer(NamedTuple):
    """A vocabulary file's contents, serialised with the tasks so executors need no local copy."""

    library: str
    content: bytes

    @staticmethod
    def load(name: str, directory: str | None = None) -> Tokenizer:
        """Load a local vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if directory is None else directory,
            name,
        )
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}")
        return Tokenizer(_LIBRARIES[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the vocabulary and the tokenizer library's version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encoder(self, cache_bytes: int = _CACHE_BYTES) -> Encoder:
        """Build an encoder that does not add special tokens, truncate or pad. Call once per task.

        Special-token strings in the input get the library's default handling.
        ``cache_bytes`` limits the size of the word cache and never affects the output.
        """
        if self.library == "sentencepiece":
            encode = sentencepiece.SentencePieceProcessor(
                model_proto=self.content
            ).encode
            return lambda texts: Tokens.joined(encode(text.as_py()) for text in texts)
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        if _PieceEncoder.suits(model):
            return _PieceEncoder(model, cache_bytes)
        return lambda texts: _encode_full_texts(model, texts)
