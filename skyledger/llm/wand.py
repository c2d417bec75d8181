"""BM25 inverted index that uses block-max WAND (Ding and Suel, SIGIR 2011) to find all hits above a threshold.

The search is vectorized: each step advances the cursors of thousands of queries with array operations.
"""

import numpy as np

from skyledger.llm.arrays import find_run_starts

K1 = 1.2
B = 0.75
POSTINGS_PER_BLOCK = 16

# Scores are fixed-point integers so that bounds and sums are exact. This is an entry's score against itself.
FULL_SCORE = 2**20

_FILTER_BITS = 22


def bm25_weights(
    term_freq: np.ndarray,
    doc_length: np.ndarray,
    doc_freq: np.ndarray,
    num_docs: int,
    avg_doc_length: float,
) -> np.ndarray:
    idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * doc_length / avg_doc_length))
    )


class InvertedIndex:
    """Concatenated posting lists, each sorted by entry ID and terminated by a sentinel greater than all entry IDs.

    Built from one term hash, entry ID and BM25 weight per posting. Weights are normalized by the entry's total
    weight, so one threshold works for both short and long entries. If given, ``threshold_factors`` scales the
    threshold per entry.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entry_ids: np.ndarray,
        weights: np.ndarray,
        threshold_factors: np.ndarray | None = None,
    ):
        self._terms, list_ids = np.unique(terms, return_inverse=True)
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[self._terms >> (64 - _FILTER_BITS)] = True
        self._end = int(entry_ids.max(initial=0)) + 1
        total_weights = np.bincount(entry_ids, weights)
        self._bars = (
            np.ones(len(total_weights))
            if threshold_factors is None
            else threshold_factors
        )
        impacts = np.ceil(
            FULL_SCORE * weights / (total_weights * self._bars)[entry_ids]
        ).astype(np.int64)

        sentinels = self._address(np.arange(len(self._terms)), self._end)
        addresses = np.concatenate([self._address(list_ids, entry_ids), sentinels])
        order = np.argsort(addresses)
        self._addresses = addresses[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(sentinels)])[order]
        self._lists, self._entries = np.divmod(self._addresses, self._end + 1)
        self._list_starts = find_run_starts(self._lists)
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)

        block_starts = find_run_starts(
            self._lists,
            (np.arange(len(order)) - self._list_starts[self._lists])
            // POSTINGS_PER_BLOCK,
        )
        block_sizes = np.diff(block_starts, append=len(order))
        self._block_of = np.repeat(np.arange(len(block_starts)), block_sizes)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = self._entries[block_starts + block_sizes - 1]

    def find_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``terms`` found in the index and their posting list IDs."""
        positions = np.flatnonzero(self._may_hold[terms >> (64 - _FILTER_BITS)])
        list_ids = np.minimum(
            np.searchsorted(self._terms, terms[positions]), len(self._terms) - 1
        )
        found = self._terms[list_ids] == terms[positions]
        return positions[found], list_ids[found]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Search each query's posting lists and return every (query, entry, score) meeting the scaled ``threshold``."""
        min_score = max(1, round(threshold * FULL_SCORE))
        pair_keys = np.sort(query_ids * len(self._terms) + list_ids)
        query_ids, list_ids = np.divmod(
            pair_keys[find_run_starts(pair_keys)], max(len(self._terms), 1)
        )
        cursors, hits = self._list_starts[list_ids], []
        while len(cursors):
            query_ids, cursors, pivots = self._pivots(query_ids, cursors, min_score)
            query_ids, cursors = self._advance(
                query_ids, cursors, pivots, min_score, hits
            )
        return hits

    def _pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's pivot, the first entry whose upper bound reaches ``min_score``. Drop queries with none."""
        order = np.argsort(query_ids * self._end + self._entries[cursors])
        query_ids = query_ids[order]
        cursors = cursors[order]
        starts = find_run_starts(query_ids)
        sizes = np.diff(starts, append=len(query_ids))
        upper_bounds = self._list_max[self._lists[cursors]]
        cumulative_bounds = np.cumsum(upper_bounds)
        reaches_min_score = (
            cumulative_bounds
            - np.repeat(cumulative_bounds[starts] - upper_bounds[starts], sizes)
            >= min_score
        )
        pivots = np.repeat(
            np.minimum.reduceat(
                np.where(reaches_min_score, self._entries[cursors], self._end), starts
            ),
            sizes,
        )
        is_active = pivots < self._end
        return query_ids[is_active], cursors[is_active], pivots[is_active]

    def _advance(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
        hits: list,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score each pivot whose block-max bound reaches ``min_score``; otherwise skip to the next block or cursor."""
        is_leading = self._entries[cursors] <= pivots
        lead_queries = query_ids[is_leading]
        lead_pivots = pivots[is_leading]
        lead_cursors = self._seek(cursors[is_leading], lead_pivots)
        starts = find_run_starts(lead_queries)
        block_ids = self._block_of[lead_cursors]
        sizes = np.diff(starts, append=len(lead_cursors))
        is_candidate = np.add.reduceat(self._block_max[block_ids], starts) >= min_score

        on_pivot = np.repeat(is_candidate, sizes) & (
            self._entries[lead_cursors] == lead_pivots
        )
        scores = np.add.reduceat(
            np.where(on_pivot, self._impacts[lead_cursors], 0), starts
        )
        hit_indices = starts[scores >= min_score]
        normalized_scores = np.minimum(
            scores[scores >= min_score]
            * self._bars[lead_pivots[hit_indices]]
            / FULL_SCORE,
            1,
        )
        hits.extend(
            zip(
                lead_queries[hit_indices].tolist(),
                lead_pivots[hit_indices].tolist(),
                normalized_scores.tolist(),
                strict=True,
            )
        )

        next_cursor = np.minimum.reduceat(
            np.where(is_leading, self._end, self._entries[cursors]),
            find_run_starts(query_ids),
        )
        next_block = np.minimum.reduceat(self._block_last[block_ids], starts) + 1
        targets = np.where(
            is_candidate, lead_pivots[starts] + 1, np.minimum(next_cursor, next_block)
        )
        cursors[is_leading] = self._seek(lead_cursors, np.repeat(targets, sizes))
        is_active = self._entries[cursors] < self._end
        return query_ids[is_active], cursors[is_active]

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting in its list at or after the target entry ID."""
        cursors = cursors + (self._entries[cursors] < targets)
        lagging = np.flatnonzero(self._entries[cursors] < targets)
        cursors[lagging] = np.searchsorted(
            self._addresses,
            self._address(self._lists[cursors[lagging]], targets[lagging]),
        )
        return cursors

    def _address(self, list_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        return list_ids * (self._end + 1) + entry_ids
