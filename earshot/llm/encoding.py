"""Batch text encoding with a public tokenizer and a cache of encoded pieces.

Texts are split before a space or line feed that follows a non-whitespace character, and before a
full stop or comma that follows a letter. Common tokenizers never merge across these boundaries, so
the pieces encode to the same ids as the full text. Splitting bounds the tokenizer's memory use on
long texts and allows repeated pieces to be served from the cache.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earshot.functions.arrays import to_lists
from earshot.llm.hashing import SPACE
from earshot.llm.texts import (
    Texts,
    balanced_ranges,
    flat_bytes,
    sizes_to_offsets,
    to_binary,
)

BATCH_BYTES = 4 << 20
MEMO_BYTES = 40 << 20
MAX_FILE_BYTES = 256 << 20
LINE_FEED = 0x0A

Encode = Callable[[list[str]], list[list[int]]]

_ENCODE_BATCH_BYTES = 2 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SEPARATOR = " ~"
# Non-ASCII whitespace, and the metaspace symbol that SentencePiece uses to represent a space.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_METASPACE_CODEPOINT = 0x2581
# Matches a split boundary inside a vocabulary entry, including encoded spaces and line feeds.
_CROSSES_SPLIT_BOUNDARY = re.compile(r"[A-Za-z][.,]|[!-~][ \n▁ĠĊ]")
_PROBE_TEXTS = [
    "It's one, of the  best.\n\n  In a.b 12 345 (x);\n} é \u0301 ΟΔΟΣ 語 \t\n",
    " a\nb ",
    " ",
]
# The protocol buffer message ``normalizer_spec { add_dummy_prefix: false }``.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class _TokenizerBackend(NamedTuple):
    """A loaded tokenizer. If ``leading_space`` is set, a text's first piece gets a space prefix."""

    encode_texts: Encode
    encode_pieces: Encode
    leading_space: bool
    vocabulary: list[str]


class Encoder:
    """A tokenizer that caches encoded pieces, up to roughly ``MEMO_BYTES``.

    Splitting is disabled if the vocabulary or probe texts show that it could change the token ids.
    """

    def __init__(self, suffix: str, content: bytes) -> None:
        encode_texts, self._encode, self._leading_space, vocabulary = _LOADERS[suffix](
            content
        )
        self._ends_visibly = _non_whitespace_suffix_table()
        self._may_cut = _split_boundary_table()
        self.cuts_texts = not any(map(_CROSSES_SPLIT_BOUNDARY.search, vocabulary))
        probes = [self.cut(pa.array([text]))[0].to_pylist() for text in _PROBE_TEXTS]
        self.cuts_texts &= [
            sum(self._encode(pieces), []) for pieces in probes
        ] == encode_texts(_PROBE_TEXTS)
        if not self.cuts_texts:
            self._encode = encode_texts
        (self._divider_ids,) = self._encode([_SEPARATOR])
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def cut(self, texts: Texts) -> tuple[pa.StringArray, np.ndarray]:
        """Split the texts and return a flat array of pieces with each text's offset into it."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + len(offsets), bool)
        if self.cuts_texts:
            if self._leading_space:
                non_empty = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][non_empty], SPACE)
                offsets = offsets + sizes_to_offsets(non_empty)
            candidates = np.flatnonzero(data[2:] <= ord("."))
            prev2, prev, current = (data[shift:][candidates] for shift in range(3))
            is_boundary[2:][candidates] = (
                self._ends_visibly[prev2, prev] & self._may_cut[prev, current]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def lengths(self, pieces: pa.StringArray) -> np.ndarray:
        """Return the token count of each piece."""
        chunks = [
            np.diff(self._known_ids.offsets)[slots][indices]
            for slots, indices in self._slots(pieces)
        ]
        return np.concatenate([np.empty(0, np.int32), *chunks])

    def ids(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each piece."""
        chunks = [
            self._known_ids.take(slots).take(indices)
            for slots, indices in self._slots(pieces)
        ]
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _slots(self, pieces: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the distinct pieces' cache slots and each piece's index into them.

        Cache misses are encoded and added. Slots are only valid until the next batch.
        """
        # Each batch requires a full cache scan, so avoid splitting one that is slightly oversized.
        for batch in _balanced_batches(pieces, BATCH_BYTES + BATCH_BYTES // 8):
            dict_array = batch.dictionary_encode()
            # Build the hash table on the batch, the smaller side, and probe it with the cache.
            dict_indices = pc.index_in(self._known, dict_array.dictionary)
            if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
                self._known = self._known.filter(dict_indices.is_valid())
                self._known_ids = self._known_ids.filter(dict_indices.is_valid())
                dict_indices = dict_indices.drop_null()
            slots = np.full(len(dict_array.dictionary), -1)
            slots[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
                dict_indices.is_valid()
            )

            data, offsets = flat_bytes(dict_array.dictionary)
            last = offsets[1:] - 1
            joinable = np.isin(data[offsets[:-1]], [SPACE, LINE_FEED]) & self.cuts_texts
            joinable &= self._ends_visibly[data[last - 1], data[last]] & (
                len(self._divider_ids) == 1
            )
            cached_pieces = [self._known]
            cached_ids = [self._known_ids]
            for mask, encode in (
                (joinable, self._encode_together),
                (~joinable, self._encode_apart),
            ):
                misses = np.flatnonzero(mask & (slots < 0))
                slots[misses] = sum(map(len, cached_pieces)) + np.arange(len(misses))
                cached_pieces.append(dict_array.dictionary.take(misses))
                cached_ids += map(
                    encode, _balanced_batches(cached_pieces[-1], _ENCODE_BATCH_BYTES)
                )
            self._known, self._known_ids = pa.concat_arrays(
                cached_pieces
            ), pa.concat_arrays(cached_ids)
            yield slots, dict_array.indices.to_numpy()

    def _encode_apart(self, pieces: pa.StringArray) -> pa.ListArray:
        return pa.array(self._encode(pieces.to_pylist()), _TOKEN_IDS_TYPE)

    def _encode_together(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces with split boundaries at both ends as one string, which is much cheaper."""
        text = pc.binary_join(to_lists(pieces, [len(pieces)]), _SEPARATOR).to_pylist()
        ids = np.array(self._encode(text)[0], np.uint32)
        separator_positions = np.flatnonzero(ids == self._divider_ids[0])
        if len(separator_positions) != len(pieces) - 1:
            return self._encode_apart(pieces)
        sizes = np.diff(separator_positions, prepend=-1, append=len(ids)) - 1
        return to_lists(np.delete(ids, separator_positions), sizes)


def distribute_encoder(
    spark: SparkSession, path: str | os.PathLike
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder.

    The file must be a ``.json`` from the tokenizers library or a SentencePiece ``.model``.
    """
    file = Path(path)
    suffix = file.suffix
    if suffix not in _LOADERS:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_LOADERS)}, unlike {file}"
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file")
    broadcast = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(suffix, state["content"])
        return state["encoder"]

    return get_encoder


def _load_tokenizers(content: bytes) -> _TokenizerBackend:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _TokenizerBackend(encode, encode, False, list(tokenizer.get_vocab()))


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    sp = SentencePieceProcessor(model_proto=content, num_threads=1)
    sp_no_prefix = SentencePieceProcessor(
        model_proto=content + _NO_LEADING_SPACE, num_threads=1
    )
    return _TokenizerBackend(
        sp.encode, sp_no_prefix.encode, True, sp.id_to_piece(list(range(len(sp))))
    )


_LOADERS = {".json": _load_tokenizers, ".model": _load_sentencepiece}


def _non_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of two-byte suffixes that are guaranteed not to end in whitespace."""
    table = np.ones((256, 256), bool)
    table[:, : SPACE + 1] = False
    for codepoint in (*_UNICODE_SPACES, _METASPACE_CODEPOINT):
        table[tuple(chr(codepoint).encode()[-2:])] = False
    return table


def _split_boundary_table() -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that may be split after non-whitespace text."""
    table = np.zeros((256, 256), bool)
    table[:, [SPACE, LINE_FEED]] = True
    table[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    return table


def _balanced_batches(pieces: pa.StringArray, size: int) -> Iterator[pa.StringArray]:
    offsets = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
    return (pieces[start:end] for start, end in balanced_ranges(offsets, size))
