"""A Gray-order hierarchical index for Hamming search (based on Tang et al., EDBT 2015).

Fingerprints are sorted by Gray code rank. Neighbours in that order share most of their leading
bits, even where a high bit flips between them. Consecutive entries are grouped under a parent node
that stores their common bits, level by level, so each bit of a fingerprint is stored in exactly one
node on its path. A search accumulates the Hamming distance as it descends, and prunes a subtree as
soon as the maximum distance is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BRANCHING_FACTOR = 4
_VISITS_PER_BATCH = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class IndexLevel(NamedTuple):
    """A tree level. Each node covers ``span`` fingerprints matching ``patterns`` on ``masks``."""

    span: int
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """An index of one or more unsigned ``fingerprints`` in Gray order; ``levels`` is root first."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[IndexLevel] = []
        and_bits = or_bits = self.fingerprints
        span = 1
        while len(and_bits) > 1:
            patterns = and_bits
            common_bits = ~(and_bits ^ or_bits)
            group_starts = np.arange(0, len(patterns), _BRANCHING_FACTOR)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_bits = np.repeat(and_bits ^ or_bits, _BRANCHING_FACTOR)[
                : len(patterns)
            ]
            self.levels.insert(
                0, IndexLevel(span, common_bits & parent_diff_bits, patterns)
            )
            span *= _BRANCHING_FACTOR
        self.levels.insert(0, IndexLevel(span, ~(and_bits ^ or_bits), and_bits))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each pair within ``max_distance`` once, in bounded-size batches."""
        count = len(self.fingerprints)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack:
            depth, query, node, distance = stack.pop()
            span, masks, patterns = self.levels[depth]
            diff_bits = (self.fingerprints[query] ^ patterns[node]) & masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            (candidates,) = np.nonzero(
                (distance <= max_distance) & ((node + 1) * span > query + 1)
            )
            if span == 1:
                yield query[candidates], node[candidates]
                continue
            for start in range(0, len(candidates), _VISITS_PER_BATCH):
                batch = candidates[start : start + _VISITS_PER_BATCH]
                children = (
                    node[batch, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
                ).ravel()
                in_bounds = children < len(self.levels[depth + 1].masks)
                batch = np.repeat(batch, _BRANCHING_FACTOR)[in_bounds]
                stack.append(
                    (depth + 1, query[batch], children[in_bounds], distance[batch])
                )
