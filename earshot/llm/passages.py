"""Split texts into overlapping passages and build sparse term-frequency matrices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from earshot.functions.arrays import padded_batches
from earshot.llm.hashing import (
    PUNCTUATION_TABLE,
    SPACE,
    WordSpans,
    space_terminated_bytes,
)
from earshot.llm.texts import Texts, sizes_to_offsets, group_indices, concat_ranges

BATCH_BYTES = 1 << 18
BATCH_PASSAGES = 1 << 12
PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16
TERM_BITS = 20
N_TERMS = 1 << TERM_BITS


def normalized_words(texts: Texts) -> WordSpans:
    """Split texts into lowercase words, dropping punctuation."""
    data, offsets = space_terminated_bytes(pc.utf8_lower(texts))
    # In the UTF-8 bytes, replace the symbols and spaces in U+0080..U+00BF and U+2000..U+203F with
    # ASCII spaces, and sharp s with "ss".
    leads = np.flatnonzero(data >= 0xC2)
    first_byte = data[leads]
    second_byte = data[leads + 1]
    data[leads[first_byte == 0xC2, None] + np.arange(2)] = SPACE
    data[leads[(first_byte == 0xE2) & (second_byte == 0x80), None] + np.arange(3)] = (
        SPACE
    )
    data[leads[(first_byte == 0xC3) & (second_byte == 0x9F), None] + np.arange(2)] = (
        ord("s")
    )
    return WordSpans.split(data, offsets, PUNCTUATION_TABLE)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id in ``[0, N_TERMS)``."""
    return (word_hashes >> (64 - TERM_BITS)).astype(np.int32)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.zeros((self.n_rows, dense.shape[1]), np.float32)
        sizes = np.bincount(self.rows, minlength=self.n_rows)
        for rows, indices, is_valid in padded_batches(sizes, 1024):
            weights = (self.values[indices] * is_valid)[:, None]
            product[rows] = (weights @ dense.take(self.columns[indices], axis=0))[:, 0]
        return product

    def row_products(
        self, rows: np.ndarray, other: SparseMatrix, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of each of ``rows`` with the corresponding row of ``other``."""
        sizes = np.bincount(other.rows, minlength=other.n_rows)
        pair_ids = group_indices(sizes[other_rows])
        other_indices = concat_ranges(
            sizes_to_offsets(sizes)[other_rows], sizes[other_rows]
        )
        keys = (self.rows << 32) | self.columns
        lookup_keys = (rows[pair_ids] << 32) | other.columns[other_indices]
        indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        products = (
            self.values[indices]
            * other.values[other_indices]
            * (keys[indices] == lookup_keys)
        )
        return np.bincount(pair_ids, products, len(rows))

    def transposed(self, n_columns: int) -> SparseMatrix:
        """Return the transpose of this matrix."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )


class Passages(NamedTuple):
    """Word hashes for a batch of texts, with each passage's text index, start offset and length."""

    words: np.ndarray
    word_offsets: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Passages:
        """Split each text into overlapping passages that cover all of its words.

        A passage is shorter than ``PASSAGE_WORDS`` only if its whole text is.
        """
        words = normalized_words(texts)
        word_counts = np.diff(words.offsets)
        max_starts = np.maximum(word_counts - PASSAGE_WORDS, 0)
        n_passages = -(-max_starts // PASSAGE_STRIDE) + (word_counts > 0)
        text_ids = group_indices(n_passages)
        starts = np.minimum(
            concat_ranges(0, n_passages) * PASSAGE_STRIDE, max_starts[text_ids]
        )
        lengths = np.minimum(word_counts, PASSAGE_WORDS)[text_ids]
        return cls(
            words.hashes(),
            words.offsets,
            text_ids,
            words.offsets[text_ids] + starts,
            lengths,
        )

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def term_counts(self, selection: slice = slice(None)) -> SparseMatrix:
        """Return the term-frequency matrix, with one row per selected passage."""
        positions = np.arange(PASSAGE_WORDS)
        lengths = self.lengths[selection]
        terms = to_term_ids(
            self.words.take(self.starts[selection, None] + positions, mode="clip")
        )
        short_rows = np.flatnonzero(lengths < PASSAGE_WORDS)
        terms[short_rows] = np.where(
            positions < lengths[short_rows, None], terms[short_rows], -1
        )
        terms.sort(axis=1)
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=terms.size).astype(np.float32)
        columns = terms.ravel()[run_starts]
        is_valid = columns >= 0
        return SparseMatrix(
            run_starts[is_valid] // PASSAGE_WORDS,
            columns[is_valid],
            counts[is_valid],
            len(terms),
        )
