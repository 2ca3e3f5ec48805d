"""Hashed feature extraction for the two document views used in co-training.

The content view contains word features. The metadata view contains features that do not depend on
the specific words: the page's source, size and layout.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.llm.hashing import (
    PUNCTUATION_TABLE,
    GOLDEN_GAMMA,
    WordSpans,
    uint64_windows,
    space_terminated_bytes,
    translate_bytes,
)
from earshot.llm.texts import (
    Texts,
    sizes_to_offsets,
    group_indices,
    run_offsets,
    to_binary,
)

VIEWS = ("content", "metadata")
FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

_ENTRY_DTYPE = np.dtype([("feature", "<u4"), ("value", "<f2")])
_STEM_BYTES = (4, 5)
# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_BINS_PER_DOUBLING = (1, 3)


class Features(NamedTuple):
    """L2-normalized sparse vectors. The ``entries`` of document ``i`` start at ``offsets[i]``."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(
        cls, doc_indices: np.ndarray, groups: list[np.ndarray], n_docs: int
    ) -> Features:
        """Hash and count feature ``groups``, each a 64-bit array aligned with ``doc_indices``.

        Each value is the square root of the feature's relative frequency in its document, which
        normalizes for document length.
        """
        keys = np.empty((len(groups), len(doc_indices)), np.uint64)
        for i, values in enumerate(groups):
            keys[i] = (values * np.uint64(2 * i + 1) * GOLDEN_GAMMA) >> (
                64 - FEATURE_BITS
            )
        keys |= (doc_indices << FEATURE_BITS).view(np.uint64)
        keys = np.sort(
            keys.astype(np.min_scalar_type((n_docs + 1) << FEATURE_BITS)), None
        )
        key_offsets = run_offsets(keys)
        unique_keys = keys[key_offsets[:-1]]
        rows = unique_keys >> FEATURE_BITS
        totals = len(groups) * np.bincount(doc_indices, minlength=n_docs)
        entries = np.empty(len(unique_keys), _ENTRY_DTYPE)
        entries["feature"] = unique_keys & (N_FEATURES - 1)
        entries["value"] = np.sqrt(
            np.diff(key_offsets) / totals[rows], dtype=np.float32
        )
        return cls(
            entries,
            sizes_to_offsets(np.bincount(rows.astype(np.intp), minlength=n_docs)),
        )

    @classmethod
    def unpacked(
        cls, serialized: Sequence[bytes], doc_indices: Sequence[int]
    ) -> Features:
        """Deserialize the selected documents from the output of :meth:`to_arrow`."""
        selected = [serialized[index] for index in doc_indices]
        offsets = (
            sizes_to_offsets([len(value) for value in selected])
            // _ENTRY_DTYPE.itemsize
        )
        return cls(np.frombuffer(b"".join(selected), _ENTRY_DTYPE), offsets)

    def to_arrow(self) -> pa.BinaryArray:
        """Serialize to one binary value per document."""
        return to_binary(self.entries, self.offsets)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries in COO format: document indices, feature indices and values."""
        features = self.entries["feature"]
        values = self.entries["value"]
        return (
            group_indices(np.diff(self.offsets)),
            features.astype(np.intp),
            values.astype(np.float64),
        )


def extract_views(
    texts: Texts, metadata_hashes: pa.ListArray
) -> tuple[Features, Features]:
    """Extract content and metadata features, given one hash per document and metadata column."""
    data, offsets = space_terminated_bytes(texts)
    words = WordSpans.split(data, offsets, PUNCTUATION_TABLE)
    shapes = translate_bytes(data, _WORD_SHAPE_TABLE)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    doc_indices = group_indices(n_words)

    # An ending encodes the shapes of a word's last byte and the next two, and a repeated-word flag.
    ends = words.starts + words.lengths
    masks = np.where(
        ends + 2 > offsets[doc_indices + 1], np.uint64(0xFFFF), np.uint64(0xFFFFFF)
    )
    endings = (uint64_windows(shapes)[ends - 1] & masks) << 1
    endings[1:] |= (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    feature_groups = [hashes, endings, *map(words.heads, _STEM_BYTES)]
    content = Features.counted(doc_indices, feature_groups, len(texts))

    def count_chars(chars: bytes) -> np.ndarray:
        return sum(
            np.add.reduceat(shapes == char, offsets[:-1], dtype=np.int32)
            for char in chars
        )

    n_bytes = np.diff(offsets)
    n_lines = count_chars(b"\n") + 1
    n_upper = count_chars(b"A")
    n_digits = count_chars(b"0")
    n_punct = count_chars(b".,")
    n_symbols = (
        n_bytes + 1 - n_lines - n_upper - n_digits - n_punct - count_chars(b"a ")
    )
    sizes = [n_bytes, n_lines, n_bytes / n_lines, n_bytes / (n_words + 1)]
    char_ratios = [count / n_bytes for count in (n_upper, n_digits, n_punct, n_symbols)]
    lexical_diversity = np.diff(content.offsets) / (n_words + 1)
    log_stats = np.log2(
        np.stack([*sizes, *char_ratios, lexical_diversity], axis=1) + 0.01
    )
    bins = np.hstack(
        [np.floor(log_stats * resolution) for resolution in _BINS_PER_DOUBLING]
    )
    bin_ids = (bins + 1000 * np.arange(1, bins.shape[1] + 1)).astype(np.int64)
    metadata = np.hstack(
        [bin_ids, metadata_hashes.flatten().to_numpy().reshape(len(texts), -1)]
    )
    doc_indices = group_indices(np.full(len(texts), metadata.shape[1]))
    return content, Features.counted(
        doc_indices, [metadata.ravel().view(np.uint64)], len(texts)
    )
