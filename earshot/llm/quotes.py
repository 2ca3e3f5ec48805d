"""Find all exact word n-gram matches between texts and indexed items."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earshot.llm.hashing import mix64
from earshot.llm.passages import N_TERMS, Passages, to_term_ids
from earshot.llm.texts import group_indices, concat_ranges


class NgramIndex(NamedTuple):
    """Word n-grams sorted by hash, each with its item and its word offset in it (``skipped``).

    ``lengths`` holds the distinct n-gram lengths. ``openings`` is a bitmap of the hashed prefixes
    of ``shortest`` words, which filters out most text positions with a single lookup.
    """

    hashes: np.ndarray
    items: np.ndarray
    skipped: np.ndarray
    lengths: np.ndarray
    openings: np.ndarray
    shortest: int

    @classmethod
    def of(cls, items: Passages, min_n: int, max_n: int) -> NgramIndex:
        """Index all ``max_n``-grams. Shorter items of ``min_n`` words or more are indexed whole."""
        counts = np.diff(items.word_offsets)
        min_n = max(min(min_n, max_n), 1)
        n_ngrams = np.where(counts >= min_n, np.maximum(counts - max_n, 0) + 1, 0)
        item_ids = group_indices(n_ngrams)
        offsets = concat_ranges(0, n_ngrams)
        starts = items.word_offsets[item_ids] + offsets
        lengths = np.minimum(counts, max_n)[item_ids]
        hashes = np.zeros(len(starts), np.uint64)
        prefix_filter = np.zeros(N_TERMS, bool)
        for length in np.unique(lengths):
            hashes[lengths == length] = _ngram_hashes(
                items.words, starts[lengths == length], length
            )
        prefix_filter[to_term_ids(_ngram_hashes(items.words, starts, min_n))] = True
        # Deduplicate n-grams within each item to avoid quadratic matches on repetitive texts.
        _, distinct = np.unique(
            np.stack([hashes, item_ids.astype(np.uint64)]), axis=1, return_index=True
        )
        return cls(
            hashes[distinct],
            item_ids[distinct],
            offsets[distinct],
            np.unique(lengths),
            prefix_filter,
            min_n,
        )

    def find(self, texts: Passages) -> np.ndarray:
        """Return each match's text index, item index, and the item's implied start in the text."""
        starts = np.arange(len(texts.words))
        starts = starts[
            self.openings[
                to_term_ids(_ngram_hashes(texts.words, starts, self.shortest))
            ]
        ]
        text_ids = np.searchsorted(texts.word_offsets, starts, "right") - 1
        offsets = starts - texts.word_offsets[text_ids]
        n_remaining = texts.word_offsets[text_ids + 1] - starts
        matches = [np.empty((3, 0), np.int64)]
        for length in self.lengths:
            hashes = _ngram_hashes(texts.words, starts, length)
            left, right = (
                np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
            )
            n_matches = (right - left) * (n_remaining >= length)
            hits = group_indices(n_matches)
            ngram_ids = concat_ranges(left, n_matches)
            matches.append(
                np.stack(
                    [
                        text_ids[hits],
                        self.items[ngram_ids],
                        offsets[hits] - self.skipped[ngram_ids],
                    ]
                )
            )
        return np.hstack(matches)


def _ngram_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + word_hashes.take(starts + offset, mode="clip"))
    return hashes
