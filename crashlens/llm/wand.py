"""An inverted index searched with block-max WAND (Ding and Suel, SIGIR 2011).

Each query keeps a cursor in the posting list of each of its terms. The per-list maximum impacts
determine the pivot, the first item that could still reach the threshold. The maxima of the blocks
around the pivot then determine whether to score it or skip those blocks. Cursor updates are
vectorised across queries, so each step takes only a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from crashlens.llm.arrays import run_starts

_BLOCK_POSTINGS = 8


class BlockMaxIndex:
    """Inverted index built from distinct (term hash, item id, integer impact) postings."""

    def __init__(self, terms: np.ndarray, item_ids: np.ndarray, impacts: np.ndarray):
        hashes, list_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(hashes)
        # Each posting list ends with a sentinel past the last item, marking an exhausted cursor.
        self._end = int(item_ids.max(initial=0)) + 1
        list_ids = np.concatenate([list_ids, np.arange(len(hashes))])
        item_ids = np.concatenate([item_ids, np.full(len(hashes), self._end)])
        order = np.lexsort([item_ids, list_ids])
        self._lists = list_ids[order]
        self._items = item_ids[order]
        self._impacts = np.concatenate([impacts, np.zeros(len(hashes), np.int64)])[
            order
        ]
        self._keys = self._lists << 32 | self._items

        self._list_starts = run_starts(self._lists)
        self._list_maxima = np.maximum.reduceat(self._impacts, self._list_starts)
        is_block_start = (
            np.arange(len(order)) - self._list_starts[self._lists]
        ) % _BLOCK_POSTINGS == 0
        self._blocks = np.cumsum(is_block_start) - 1
        self._block_maxima = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_ends = (
            np.maximum.reduceat(self._items, np.flatnonzero(is_block_start)) + 1
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        return self._vocabulary.get_indexer(terms)

    def _advance(self, cursors: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
        """Advance each cursor that is behind its target to the first posting at or after it."""
        cursors, is_behind = cursors.copy(), self._items[cursors] < target_ids
        keys = self._lists[cursors[is_behind]] << 32 | np.minimum(
            target_ids[is_behind], self._end
        )
        cursors[is_behind] = np.searchsorted(self._keys, keys)
        return cursors

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query id, item id, score) wherever summed impacts reach a positive ``threshold``.

        ``query_ids`` and ``list_ids`` are parallel arrays of distinct (query, posting list) pairs.
        """

        def reduce_by_query(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(
                ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
            )

        cursors = self._list_starts[list_ids]
        while len(cursors):
            order = np.argsort(query_ids << 32 | self._items[cursors])
            query_ids = query_ids[order]
            cursors = cursors[order]
            starts, max_impacts = (
                run_starts(query_ids),
                self._list_maxima[self._lists[cursors]],
            )
            upper_bounds = np.cumsum(max_impacts)
            upper_bounds -= reduce_by_query(np.minimum, upper_bounds - max_impacts)
            candidates = np.where(
                upper_bounds >= threshold, self._items[cursors], self._end
            )
            pivot = reduce_by_query(np.minimum, candidates)

            is_active = np.maximum(pivot, self._items[cursors]) < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            pivot = pivot[is_active]
            starts, up_to_pivot = run_starts(query_ids), self._items[cursors] <= pivot
            cursors = self._advance(cursors, pivot)
            blocks = self._blocks[cursors]
            item_ids = self._items[cursors]
            should_score = (
                reduce_by_query(np.add, self._block_maxima[blocks] * up_to_pivot)
                >= threshold
            )

            (scored,) = np.nonzero(should_score & (item_ids == pivot))
            scored_starts = run_starts(query_ids[scored])
            scores = np.add.reduceat(self._impacts[cursors[scored]], scored_starts)
            hits = scored[scored_starts[scores >= threshold]]
            yield from zip(query_ids[hits], pivot[hits], scores[scores >= threshold])

            skip_to = reduce_by_query(
                np.minimum, np.where(up_to_pivot, self._block_ends[blocks], item_ids)
            )
            cursors = self._advance(cursors, np.where(should_score, pivot + 1, skip_to))
