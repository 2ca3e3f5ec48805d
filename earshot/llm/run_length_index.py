"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for one text shard.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space", JACM 2020. More repetitive texts produce fewer runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from earshot.llm.hashing import uint64_windows
from earshot.llm.texts import run_offsets

# Symbol 0 is the text terminator and bytes are encoded as byte + 1, so seven symbols fit an int64.
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 7


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length BWT that stores per-run metadata, but neither the text nor the suffix array.

    A row is the rank of a suffix in sorted order. Run ``i`` starts at row ``offsets[i]``, and the
    LF mapping (prepending the preceding byte) maps it to the rows starting at ``targets[i]``.
    ``above[i]`` is the longest common prefix (LCP) length of the first target row and the previous
    row; ``below[i]`` is that of the last target row and the next row. ``end_rows`` holds the row of
    each text's terminator.
    """

    offsets: np.ndarray
    targets: np.ndarray
    above: np.ndarray
    below: np.ndarray
    end_rows: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, text_offsets: np.ndarray) -> RunLengthIndex:
        """Build an index over one or more texts in ``data``, delimited by ``text_offsets``."""
        symbols = np.insert(data.astype(np.uint16) + 1, text_offsets[1:], 0)
        ends = text_offsets[1:] + np.arange(len(text_offsets) - 1)
        suffixes, rows = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        offsets = run_offsets(bwt)
        heads = bwt[offsets[:-1]]
        first_samples = suffixes[offsets[:-1]]
        last_samples = suffixes[offsets[1:] - 1]

        order = np.argsort(heads, kind="stable")
        lengths = np.diff(offsets)[order]
        targets = np.empty(len(order), np.int64)
        targets[order] = np.cumsum(lengths) - lengths

        # LF maps a run's last suffix next to the first suffix of the same symbol's next run.
        same_symbol = (heads[order[1:]] == heads[order[:-1]]) & (heads[order[1:]] > 0)
        prev_run = order[:-1][same_symbol]
        next_run = order[1:][same_symbol]
        above, below = np.zeros((2, len(order)), np.int32)
        lcp = _common_prefix_lengths(
            symbols, ends, last_samples[prev_run], first_samples[next_run]
        )
        above[next_run] = below[prev_run] = lcp + 1
        return cls(offsets, targets, above, below, rows[ends], text_offsets)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position.

        All texts are traversed backwards through the index in lockstep. The longest match is always
        with an adjacent row. Within a run, adjacent rows stay adjacent and the LCP grows by one
        byte; at a run boundary it resets to the value precomputed from the suffix array samples.
        """
        sizes = np.diff(self.text_offsets)
        longest_first = np.argsort(-sizes)
        rows = self.end_rows[longest_first].astype(np.int64)
        positions = self.text_offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self.text_offsets[-1], np.int32)
        for n_active in np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max())
        ).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = np.searchsorted(self.offsets, rows, "right") - 1
            offset_in_run = rows - self.offsets[runs]
            is_last = rows + 1 == self.offsets[runs + 1]
            lcp_above = np.where(
                offset_in_run == 0, self.above[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(is_last, self.below[runs], lcp_below[:n_active] + 1)
            rows = self.targets[runs] + offset_in_run
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for step in range(_INITIAL_DEPTH):
        keys <<= _SYMBOL_BITS
        keys[: max(0, size - step)] |= symbols[step:] + 1

    # Ranks are 1-based; the extra trailing 0 is the rank of the empty suffix.
    suffixes = np.arange(size, dtype=np.int32)
    ranks = np.zeros(size + 1, np.int32)
    unresolved_rows = suffixes.copy()
    depth = _INITIAL_DEPTH
    while len(unresolved_rows):
        order = np.argsort(keys, kind="stable" if depth > _INITIAL_DEPTH else None)
        starts = suffixes[unresolved_rows[order]]
        suffixes[unresolved_rows] = starts
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        new_ranks = np.repeat(unresolved_rows[group_offsets[:-1]] + 1, group_sizes)
        ranks[starts] = new_ranks

        is_tied = np.repeat(group_sizes > 1, group_sizes)
        next_ranks = ranks[np.minimum(starts[is_tied] + depth, size)]
        keys = (new_ranks[is_tied].astype(np.int64) << 32) | next_ranks
        unresolved_rows = unresolved_rows[is_tied]
        depth = 2 * depth
    return suffixes, ranks[:size] - 1


def _common_prefix_lengths(
    symbols: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each ``left``/``right`` position pair, stopping at text ends."""
    max_lengths = np.minimum(
        *(ends[np.searchsorted(ends, pos)] - pos for pos in (left, right))
    )
    windows = uint64_windows(symbols.astype(np.uint8))
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        matched = lengths[active]
        diff_bits = windows[left[active] + matched] ^ windows[right[active] + matched]
        lengths[active] = matched = matched + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        active = active[(diff_bits == 0) & (matched < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
