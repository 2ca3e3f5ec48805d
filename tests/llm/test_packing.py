"""Test that packing round-trips all token IDs and splits match a naive dynamic programme."""

from __future__ import annotations

import sys
from itertools import accumulate, groupby, pairwise
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from earshot.llm.queries import packed_pieces
from earshot.llm.tables import default_tokenizer
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def run_packing(spark, rows, **options):
    return pack_documents(
        make_documents_df(spark, rows), default_tokenizer(), end_id=1, **options
    )


def unpacked(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), max_size=40))
def test_finds_minimum_cost_splits(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        reachable = (start for start in min_cost if end - start <= 10)
        min_cost[end] = (
            min(min_cost[start] + 10 - (end - start) for start in reachable)
            + penalties[end]
        )

    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < end - start <= 10 for start, end in pairwise(splits))
    cost = sum(10 - (end - start) + penalties[end] for start, end in pairwise(splits))
    assert cost == min_cost[positions[-1]]


def test_token_ids_round_trip_in_order_regardless_of_partitioning(
    spark, cramped, ids_of
):
    rng = Random(1)
    rows = with_edge_case_rows(
        [*(generate_text(rng, rng.randrange(90)) for _ in range(80)), "la " * 5000]
    )
    result = run_packing(spark, rows, window=100, block_bytes=5000)
    assert count_row_occurrences(result) == count_row_occurrences(
        run_packing(cramped, rows[::-1], window=100, block_bytes=5000)
    )

    pieces = result.orderBy("sequence_id", "offset").collect()
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, text in sorted_rows
        for ids in [ids_of(text)]
        for token in enumerate(ids)
    ]
    assert expected == [
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpacked(piece.ids), piece.start)
    ]
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= 100 and min(lengths) > 0


def test_sentence_penalty_trades_truncation_for_padding(spark, ids_of):
    rows = [
        (doc_id, "the cat sat on the mat. " * (3 + doc_id % 5)) for doc_id in range(60)
    ]
    split_pieces, unsplit_pieces = (
        run_packing(spark, rows, window=64, sentence_penalty=p).collect()
        for p in (1, 999)
    )
    assert {unpacked(piece.ids)[-1] for piece in split_pieces} == set(ids_of("."))
    assert len(unsplit_pieces) == len(rows) < len(split_pieces)
    assert len({piece.sequence_id for piece in split_pieces}) < len(
        {piece.sequence_id for piece in unsplit_pieces}
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, ids_of):
    pieces = run_packing(spark, [(1, "a"), (2, "a b c d"), (3, "a b c")], window=10)
    sequences = (
        build_padded_sequences(pieces, pad_id=7, window=10)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [[*ids_of("a"), *ids_of("a b c d"), 7, 7, 7], ids_of("a b c")]
    assert [unpacked(sequence.ids) for sequence in sequences] == expected


def test_handles_empty_table_and_empty_texts(spark):
    assert run_packing(spark, []).count() == 0
    assert set(
        count_row_occurrences(
            run_packing(spark, [(1, None), (2, "")]), "length", "offset"
        )
    ) == {(1, 0), (1, 1)}


def test_sample_documents_have_low_padding_overhead(spark, samples, ids_of):
    texts = dict(read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text"))
    pieces = packed_pieces(spark, samples / "sf0.001").collect()
    for piece in pieces:
        ids = ids_of(texts[piece.doc_id])[piece.start :][: piece.length]
        assert piece.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
    token_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.97 * token_capacity


def test_split_search_call_count_scales_with_sequences_not_tokens():
    positions, calls = list(range(100_001)), []
    penalties = [0, *[256] * 99_999, 0]
    sys.setprofile(lambda *event: calls.append(None))
    try:
        splits = find_optimal_splits(positions, penalties, 2000)
    finally:
        sys.setprofile(None)
    assert splits == positions[::2000]
    assert len(calls) < 5000
