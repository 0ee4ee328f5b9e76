"""A BM25 inverted index with batched block-max WAND search.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Here each entry
has its own score threshold, and a search returns every entry that meets it. Postings therefore
store an *impact*, the BM25 weight divided by that threshold, so the normalised threshold is 1.
"""

import numpy as np

from tallymill.llm.arrays import (
    sizes_to_offsets,
    explode_indices,
    lookup_hashes,
    run_start_mask,
)

K1 = 1.2
B = 0.75
POSTINGS_PER_BLOCK = 16

# Slightly below 1 to tolerate floating-point error that depends on summation order.
_THRESHOLD_FACTOR = 1 - 1e-6


def bm25_weights(entries: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the BM25 weight of each (entry, term) occurrence, given all occurrences to index."""
    _, term_ids = np.unique(terms, return_inverse=True)
    pairs, pair_ids, term_freqs = np.unique(
        term_ids << 32 | entries, return_inverse=True, return_counts=True
    )
    doc_freqs = np.bincount(pairs >> 32)
    lengths = np.bincount(entries)
    num_entries = np.count_nonzero(lengths)
    idf = np.log1p((num_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths * num_entries / max(len(terms), 1))
    return (
        idf[term_ids]
        * (K1 + 1)
        * term_freqs[pair_ids]
        / (term_freqs[pair_ids] + length_norm[entries])
    )


class BlockMaxIndex:
    """An inverted index whose posting lists are sorted by entry and end with a sentinel."""

    def __init__(self, entries: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self._beyond = int(entries.max(initial=-1)) + 1
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        sentinels = np.arange(len(self._terms)) << 32 | self._beyond
        self._keys, unique_indices = np.unique(
            np.append(term_ids << 32 | entries, sentinels), return_index=True
        )
        self._impacts = np.append(impacts, np.zeros(len(sentinels)))[unique_indices]
        self._entries = self._keys & 0xFFFFFFFF
        sizes = np.bincount(self._keys >> 32)
        self._firsts = sizes_to_offsets(sizes)[:-1]
        list_ids, positions = explode_indices(sizes)
        is_block_start = (positions % POSTINGS_PER_BLOCK == 0) | (
            self._entries == self._beyond
        )
        block_ids = np.cumsum(is_block_start) - 1
        block_starts = np.flatnonzero(is_block_start)
        self._list_max = np.maximum.reduceat(self._impacts, self._firsts)[list_ids]
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)[block_ids]
        self._block_last = np.maximum.reduceat(self._entries, block_starts)[block_ids]

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and posting list IDs of the terms found in the index."""
        return lookup_hashes(terms, self._terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, entry and score of each match whose impacts sum to at least 1.

        A query is the set of posting lists paired with its ID. It has one cursor per list, and
        all queries advance in lockstep.
        """
        pairs = np.unique(query_ids << 32 | list_ids)
        query_ids = pairs >> 32
        cursors = self._firsts[pairs & 0xFFFFFFFF]
        results = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        while len(cursors):
            order = np.argsort(query_ids << 32 | self._entries[cursors], kind="stable")
            query_ids = query_ids[order]
            cursors = cursors[order]
            is_query_start = run_start_mask(query_ids)
            starts = np.flatnonzero(is_query_start)
            group_ids = np.cumsum(is_query_start) - 1
            current_entries = self._entries[cursors]
            upper_bounds = self._list_max[cursors]

            # Entries before the pivot cannot meet the threshold, even at each list's max impact.
            prefix_sums = np.cumsum(upper_bounds)
            meets_threshold = (
                prefix_sums - (prefix_sums - upper_bounds)[starts][group_ids]
                >= _THRESHOLD_FACTOR
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, current_entries, self._beyond), starts
            )
            can_contribute = current_entries <= pivots[group_ids]
            cursors = self._seek(cursors, pivots[group_ids])

            # Score the pivot only if its block-max upper bound meets the threshold.
            is_candidate = (
                np.add.reduceat(self._block_max[cursors] * can_contribute, starts)
                >= _THRESHOLD_FACTOR
            )
            to_score = np.flatnonzero(
                is_candidate[group_ids] & (self._entries[cursors] == pivots[group_ids])
            )
            scores = np.bincount(
                group_ids[to_score], self._impacts[cursors[to_score]], len(starts)
            )
            is_hit = scores >= _THRESHOLD_FACTOR
            results.append((query_ids[starts][is_hit], pivots[is_hit], scores[is_hit]))

            # Otherwise skip ahead: the bound holds until a block ends or another list contributes.
            boundaries = np.where(
                can_contribute, self._block_last[cursors] + 1, current_entries
            )
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(boundaries, starts)
            )
            cursors = self._seek(cursors, np.minimum(targets, self._beyond)[group_ids])
            is_active = self._entries[cursors] < self._beyond
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor that is behind its target to the first entry at or after it."""
        lagging = np.flatnonzero(self._entries[cursors] < targets)
        target_keys = self._keys[cursors[lagging]] >> 32 << 32 | targets[lagging]
        cursors[lagging] = np.searchsorted(self._keys, target_keys)
        return cursors
