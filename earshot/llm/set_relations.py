"""Jaccard similarity join over one tile of sets, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
VLDB 2017. Similarity thresholds are integer percentages, so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from earshot.llm.texts import (
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
)


def prefix_length(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Return the prefix length guaranteed to overlap any set ``threshold`` percent similar."""
    return sizes + (-threshold * sizes) // 100 + 1


class SkippingIndex:
    """Inverted index with postings grouped into blocks by set size and sorted by token position.

    ``tokens`` concatenates the tokens of each set in ascending order, and ``counts`` gives the
    number per set. The true ``sizes`` may be larger: tokens unique to one set are omitted and
    treated as sorting first.
    """

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> None:
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._counts = counts
        self._sizes = sizes
        self._offsets = sizes_to_offsets(counts)
        self._marked = np.zeros(len(vocabulary), bool)

        set_ids = group_indices(counts)
        positions = concat_ranges(sizes - counts, counts)
        block_keys = (self._tokens << 32) | sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._entry_sets = set_ids[order]
        self._block_offsets = run_offsets(block_keys[order])
        self._blocks = block_keys[order[self._block_offsets[:-1]]]
        self._entries = (group_indices(np.diff(self._block_offsets)) << 32) | positions[
            order
        ]
        self._list_offsets = sizes_to_offsets(np.bincount(self._tokens))

    def answers(
        self, probes: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with all sets at least ``threshold`` percent similar, including itself.

        Only pivots query the index, with the threshold relaxed by a margin. Jaccard distance is a
        metric, so a pivot's results include those of every set within that margin of it. Overlaps
        for those sets are derived incrementally from the pivot's, using the few tokens that differ.
        """
        margin = min(100 - threshold, threshold // 2)
        pending = np.zeros(len(self._sizes), bool)
        pending[probes] = True
        for pivot in probes.tolist():
            if not pending[pivot]:
                continue
            set_ids = np.union1d(self.candidates(pivot, threshold - margin), pivot)
            overlaps = self._overlaps(pivot, set_ids)
            is_match = self._similar(pivot, set_ids, overlaps, threshold - margin)
            set_ids = set_ids[is_match]
            overlaps = overlaps[is_match]

            neighbors = set_ids[
                self._similar(pivot, set_ids, overlaps, 100 - margin) & pending[set_ids]
            ]
            pending[neighbors] = False
            for neighbor in neighbors.tolist():
                n_added = self._holding(self._difference(neighbor, pivot))[set_ids]
                n_removed = self._holding(self._difference(pivot, neighbor))[set_ids]
                new_overlaps = overlaps + n_added - n_removed
                yield neighbor, set_ids[
                    self._similar(neighbor, set_ids, new_overlaps, threshold)
                ]

    def candidates(self, probe: int, threshold: int) -> np.ndarray:
        """Return the sets that pass the length, prefix and position filters for ``probe``."""
        size = self._sizes[probe]
        n_omitted = self._sizes[probe] - self._counts[probe]
        prefix = (
            self._of(probe)[: max(0, prefix_length(size, threshold) - n_omitted)] << 32
        )
        # The probe's remaining tokens bound the overlap, and therefore the candidate's size.
        remaining = size - n_omitted - np.arange(len(prefix))
        max_sizes = remaining * (100 + threshold) // threshold - size
        first = np.searchsorted(self._blocks, prefix - (-threshold * size) // 100)
        blocks = concat_ranges(
            first, np.searchsorted(self._blocks, prefix + max_sizes, "right") - first
        )

        # Blocks are sorted by position, so stop at the first entry that fails the position filter.
        sizes = self._blocks[blocks] & 0xFFFFFFFF
        min_overlaps = -(-threshold * (size + sizes) // (100 + threshold))
        starts = self._block_offsets[blocks]
        ends = np.searchsorted(
            self._entries, (blocks << 32) + sizes - min_overlaps, "right"
        )
        return np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, ends - starts)])
        )

    def _of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _has(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marked[self._of(set_id)] = True
        is_member = self._marked[tokens]
        self._marked[self._of(set_id)] = False
        return is_member

    def _difference(self, set_id: int, other_id: int) -> np.ndarray:
        return self._of(set_id)[~self._has(other_id, self._of(set_id))]

    def _overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        counts = self._counts[other_ids]
        is_shared = self._has(
            set_id, self._tokens[concat_ranges(self._offsets[other_ids], counts)]
        )
        return np.diff(sizes_to_offsets(is_shared)[sizes_to_offsets(counts)])

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        starts = self._list_offsets[tokens]
        postings = concat_ranges(starts, self._list_offsets[tokens + 1] - starts)
        return np.bincount(self._entry_sets[postings], minlength=len(self._sizes))

    def _similar(
        self, set_id: int, other_ids: np.ndarray, overlaps: np.ndarray, threshold: int
    ) -> np.ndarray:
        union_sizes = self._sizes[set_id] + self._sizes[other_ids] - overlaps
        return (100 * overlaps >= threshold * union_sizes) | (other_ids == set_id)
