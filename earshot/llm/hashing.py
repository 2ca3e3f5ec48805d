"""Vectorised 64-bit hashing of words, shingles and byte windows over batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from earshot.llm.texts import Texts, flat_bytes, sizes_to_offsets, concat_ranges

SPACE = 0x20

# The odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def space_terminated_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a space appended to each text, so no word spans two texts."""
    data, offsets = flat_bytes(texts)
    return np.insert(data, offsets[1:], SPACE), offsets + np.arange(len(offsets))


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch. ``offsets[i]`` indexes the first word of text ``i``."""

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, data: np.ndarray, offsets: np.ndarray, table: bytes) -> WordSpans:
        """Split the output of :func:`space_terminated_bytes` into words.

        ``table`` comes from :func:`make_translation_table` and defines the separators.
        """
        data = translate_bytes(data, table)
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = edges[::2].copy()
        return cls(
            uint64_windows(data),
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word as a uint64."""
        return (
            self.eights[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        hashes = mix64(self.heads(8)) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) >> 3
        byte_offsets = concat_ranges(1, n_tail_chunks) << 3
        chunks = self.eights[
            np.repeat(self.starts[long_words], n_tail_chunks) + byte_offsets
        ]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(self.lengths[long_words], n_tail_chunks) - byte_offsets, 8
            )
        ]
        chunk_hashes = mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes, concatenated, and the size of each set.

    A text with fewer than ``n_words`` words has one shingle, and a text with no words has none.
    """
    words = WordSpans.split(*space_terminated_bytes(texts), WHITESPACE_TABLE)
    counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + n_words * np.arange(len(counts))
    padded = np.zeros(words.offsets[-1] + n_words * len(counts), np.uint64)
    padded[concat_ranges(starts, counts)] = mix64(words.hashes())
    ngram_hashes = padded
    for step in range(1, n_words):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + padded[step:]

    sizes = np.maximum(counts - n_words + 1, counts > 0)
    shingles = mix64(ngram_hashes[concat_ranges(starts, sizes)])
    offsets = sizes_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def window_hashes(windows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes (at least eight) at each position in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = mix64(hashes + windows[starts + offset] + GOLDEN_GAMMA)
    return hashes


def rolling_hashes(windows: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position by repeatedly doubling the window size."""
    hashes, current_width = mix64(windows), 8
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes
