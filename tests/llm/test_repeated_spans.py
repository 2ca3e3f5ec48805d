"""Test the run-length index and span removal against brute-force window counting."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.queries import repeated_span_report
from earshot.llm.repeated_spans import remove_repeated_spans
from earshot.llm.run_length_index import RunLengthIndex, build_suffix_array
from earshot.llm.texts import flat_bytes
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    with_edge_case_rows,
)


def brute_force_repeated_spans(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result = remove_repeated_spans(
        make_documents_df(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_repeated_spans(rows, min_bytes))


@given(
    st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=20),
    st.integers(1, 6),
)
def test_suffixes_are_sorted(pattern, n_repeats):
    symbols = pattern * n_repeats
    suffixes, ranks = build_suffix_array(np.array(symbols, np.uint16))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert ranks[suffixes].tolist() == list(range(len(symbols)))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"abcabcabc", b"\0", b"\xff"]), max_size=8).map(
            b"".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in [b"", *suffixes[:i], *suffixes[i + 1 :]]
        )
        for i, suffix in enumerate(suffixes)
    ]
    index = RunLengthIndex.build(*flat_bytes(pa.array(texts)))
    assert index.matching_statistics().tolist() == expected


def test_index_size_is_nearly_constant_with_duplicate_texts():
    text = generate_text(Random(1), 200)
    single_index, repeated_index = (
        RunLengthIndex.build(*flat_bytes(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(repeated_index.targets) <= len(single_index.targets) + 2


@pytest.mark.parametrize("options", [{}, {"bundle_bytes": 9_000, "shard_bytes": 3_000}])
def test_handles_shared_passages_near_duplicates_and_edge_cases(
    spark, cramped, options
):
    rng = Random(2)
    passage = generate_text(rng, 12)
    original = generate_text(rng, 70)
    min_length_span = "0123456789abcdefghij" * 2
    texts = [generate_text(rng, 30), generate_text(rng, 40)]
    texts += [
        f"{generate_text(rng, 8)} {passage} {generate_text(rng, 8)}" for _ in range(150)
    ]
    texts += [replace_random_words(rng, original, 3) for _ in range(30)]
    texts += [
        texts[1],
        texts[1][20:90],
        "short",
        "short",
        "ab" * 4000,
        "q" * 40,
        "r" * 41,
    ]
    texts += [
        f"<{min_length_span}>",
        f"[{min_length_span}]",
        f"({min_length_span[:39]})",
        f"x{min_length_span[:20]}",
        f"{min_length_span[20:]}y",
    ]
    assert_matches_brute_force(
        cramped if options else spark, with_edge_case_rows(texts), 40, **options
    )


def test_detects_repeated_span_at_end_of_long_text(spark):
    text = generate_text(Random(3), 40_000)
    assert_matches_brute_force(spark, [(1, text + text[1000:9000])], 100)


def test_handles_tables_with_no_indexable_text(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, None), (2, "short")], 400)


def test_sample_documents_match_brute_force(spark, samples):
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeated_spans(
            rows, 400
        )
    ]
    assert count_row_occurrences(
        repeated_span_report(spark, samples / "sf0.001")
    ) == Counter(expected)
