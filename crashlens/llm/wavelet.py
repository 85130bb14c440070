"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit-planes.

The first plane holds the most significant bit of every code. The codes are then stably partitioned
on that bit, zeros first, and the next plane holds their next bit. Rank maps a position from one
plane to the next and select maps it back, so a lookup takes one step per plane.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from crashlens.llm.arrays import lengths_to_offsets

# Whole planes are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16


def _low_bit_masks(n_bits: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1)


class BitPlane:
    """``size`` bits packed into little-endian 64-bit words, padded with at least one zero bit."""

    def __init__(self, content: bytes, size: int):
        self.words = np.frombuffer(content, "<u8")
        self.size = size

    @staticmethod
    def of(bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return BitPlane(packed.ljust(len(bits) // 64 * 8 + 8, b"\0"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        masked_words = self.words[positions >> 6] & _low_bit_masks(positions & 63)
        return self._ones_before[positions >> 6] + np.bitwise_count(masked_words)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        prefix_counts = self._ones_before
        prefix_counts = (
            prefix_counts if bit else 64 * np.arange(len(prefix_counts)) - prefix_counts
        )
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        matches = self.words[word_idx] if bit else ~self.words[word_idx]
        ranks = ranks - prefix_counts[word_idx]
        bit_idx = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_idx += step * (
                np.bitwise_count(matches & _low_bit_masks(bit_idx + step)) <= ranks
            )
        return 64 * word_idx + bit_idx

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions into the next plane's zero or one partition, according to ``bits``."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the full ``descend`` permutation as (source chunk, indices in it, target slice)."""
        bits = np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        )
        write_offsets = [0, self.zeros]
        for start in range(0, self.size, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            for bit in (0, 1):
                indices = np.flatnonzero(bits[chunk] == bit)
                yield chunk, indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(indices)
                )
                write_offsets[bit] += len(indices)


class WaveletMatrix:
    """A sequence of token ids, dictionary-encoded as indices into ``alphabet``.

    The alphabet holds the distinct ids by descending frequency. This minimises the number of
    planes and leaves the first ones nearly all zeros, so they compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitPlane]):
        self.alphabet = alphabet
        self.planes = planes
        self.size = planes[0].size

    @staticmethod
    def of(ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from a non-empty array of non-negative token ids."""
        alphabet, counts = np.unique(ids, return_counts=True)
        alphabet = alphabet[np.argsort(-counts, kind="stable")]
        id_to_code = np.zeros(alphabet.max() + 1, np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        buffer = np.empty_like(codes)
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            planes.append(
                BitPlane.of(np.bitwise_and(codes, 1 << level, out=buffer) > 0)
            )
            for chunk, indices, target in planes[-1].moves():
                buffer[target] = codes[chunk].take(indices)
            codes, buffer = buffer, codes
        return WaveletMatrix(alphabet, planes)

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation, from last to first."""
        codes, buffer = np.zeros((2, self.size), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for chunk, indices, target in plane.moves():
                buffer[chunk][indices] = codes[target]
            codes, buffer = buffer, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def _run_of(self, token_id: int) -> tuple[range, list[bool]]:
        """Return a token's contiguous range after the last plane, and the bits of its code."""
        (codes,) = np.nonzero(self.alphabet == token_id)
        bounds = np.array([0, self.size if len(codes) else 0])
        bits = [
            bool(codes.sum() >> level & 1)
            for level in reversed(range(len(self.planes)))
        ]
        for plane, bit in zip(self.planes, bits):
            bounds = plane.descend(bounds, bit)
        return range(*bounds), bits

    def count(self, token_id: int) -> int:
        return len(self._run_of(token_id)[0])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        token_range, bits = self._run_of(token_id)
        positions = np.arange(token_range.start, token_range.stop)
        for plane, bit in zip(reversed(self.planes), reversed(bits)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions
