"""Test piecewise encoding against each tokenizer library's whole-text encoding."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earshot.llm import encoding
from earshot.llm.encoding import Encoder
from earshot.llm.queries import token_counts
from earshot.llm.token_counts import count_tokens
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    with_edge_case_rows,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_CHARS = [*"ab Z.,'~\n\r\t1éßΣİ語😀▁\x00\x1f\x85\xa0\u0301\u2003\u3000"]
EDGE_CASE_CHARS += [" ", "'s", "<|endoftext|>", "<s>"]


@cache
def whole_encoding(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder_of(path):
    return Encoder(path.suffix, path.read_bytes())


def encode_piecewise(encoder, texts):
    pieces, offsets = encoder.cut(pa.array(texts, pa.string()))
    ids = encoder.ids(pieces)
    return [
        ids[start:end].flatten().to_pylist() for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=40).map("".join) | st.text()
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(tokenizer_dir, file, texts):
    path = tokenizer_dir / file
    assert encoder_of(path).cuts_texts
    assert encode_piecewise(encoder_of(path), texts) == list(
        map(whole_encoding(path), texts)
    )


def test_encodes_long_text_across_batches_with_bounded_cache(
    tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "BATCH_BYTES", 2_000)
    monkeypatch.setattr(encoding, "MEMO_BYTES", 10_000)
    path = tokenizer_dir / TOKENIZER_FILES[0]
    text = generate_text(Random(1), 9_000)
    encoder = Encoder(path.suffix, path.read_bytes())
    assert encode_piecewise(encoder, [text]) == [whole_encoding(path)(text)]
    assert encoder._known.nbytes < 15_000


def test_does_not_split_text_when_tokenizer_has_multiword_tokens(tokenizer_dir):
    definition = json.loads((tokenizer_dir / TOKENIZER_FILES[1]).read_text())
    special_token = definition["added_tokens"][0]
    definition["added_tokens"].append(
        special_token | {"id": special_token["id"] + 1, "content": "New York"}
    )
    encoder = Encoder(".json", json.dumps(definition).encode())
    assert encode_piecewise(encoder, ["New York"]) == [[special_token["id"] + 1]]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, tokenizer_dir, file):
    rows = with_edge_case_rows(
        [generate_text(Random(2), 30), generate_text(Random(3), 40_000), "ab" * 20_000]
    )
    encode = whole_encoding(tokenizer_dir / file)
    result = count_tokens(make_documents_df(spark, rows), tokenizer_dir / file)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert count_row_occurrences(result) == Counter(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_table_and_rejects_unknown_tokenizer_format(spark, tokenizer_dir):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_dir / TOKENIZER_FILES[0]
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(make_documents_df(spark, []), tokenizer_dir / "README.md")


def test_sample_documents_match_reference_tokenizer(spark, samples, tokenizer_dir):
    encode = whole_encoding(tokenizer_dir / TOKENIZER_FILES[0])
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n := len(encode(text)), n > 2048)
        for doc_id, text in rows
    ]
    assert count_row_occurrences(token_counts(spark, samples / "sf0.001")) == Counter(
        expected
    )
