"""Tests for the Jaccard join and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.jobs import get_reference_sql
from earshot.llm.components import connected_components
from earshot.llm.jaccard_join import find_similar_documents, remove_near_duplicates
from earshot.llm.queries import near_duplicate_classes
from earshot.llm.set_relations import SkippingIndex
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_df,
    generate_text,
    run_sql,
    count_row_occurrences,
    with_edge_case_rows,
    words,
)


def meets_jaccard_threshold(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force_jaccard_join(rows, shingle_size=5, threshold_percent=80):
    doc_ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    token_lists = [
        (text or "").encode().lower().split()
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and meets_jaccard_threshold(left, right, threshold_percent)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    labels, previous_labels = doc_ids, None
    while labels != previous_labels:
        labels, previous_labels = [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ], labels
    return Counter(zip(doc_ids, map(len, shingle_sets), labels, map(len, adjacency)))


def build_skipping_index(token_sets):
    sizes = np.array(list(map(len, token_sets)))
    return SkippingIndex(
        np.array([token for tokens in token_sets for token in sorted(tokens)]),
        sizes,
        sizes,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(1, 100)
)
def test_skipping_index_matches_brute_force(token_sets, threshold_percent):
    results = build_skipping_index(token_sets).answers(
        np.arange(len(token_sets)), threshold_percent
    )
    assert sorted((probe, matches.tolist()) for probe, matches in results) == [
        (
            i,
            [
                j
                for j, right in enumerate(token_sets)
                if meets_jaccard_threshold(left, right, threshold_percent)
            ],
        )
        for i, left in enumerate(token_sets)
    ]


def test_position_and_length_filters_prune_candidates():
    probe = set(range(10, 20))
    token_sets = [probe, set(range(1, 11)), set(range(10, 40)), probe - {19} | {9}]
    assert build_skipping_index(token_sets).candidates(0, 80).tolist() == [0, 3]


def test_near_duplicates_reuse_single_index_probe():
    index = build_skipping_index([set(range(100)) - {missing} for missing in range(50)])
    with patch.object(index, "candidates", wraps=index.candidates) as candidates_spy:
        assert [len(matches) for _, matches in index.answers(np.arange(50), 80)] == [
            50
        ] * 50
    assert candidates_spy.call_count == 1


@pytest.mark.parametrize(
    "options", [{}, {"bundle_bytes": 30_000, "block_tokens": 4_000}]
)
def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark, cramped, options):
    rng = Random(1)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    chain_tokens = words(rng, 400)
    texts = [generate_text(rng, 50) for _ in range(10)]
    texts += [replace_random_words(rng, original, rng.randrange(5)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(40)
    ]
    texts += [
        " ".join(chain_tokens[offset : offset + 100])
        for offset in rng.sample(range(0, 300, 10), 30)
    ]
    texts += [
        "a b",
        "A\tB\n",
        "a b c",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
        "la " * 9,
    ]
    texts += ["long" * 9 + "a", "long" * 9 + "b", "la " * 5]
    rows = with_edge_case_rows(texts)
    result_df = find_similar_documents(
        make_documents_df(cramped if options else spark, rows), **options
    )
    assert count_row_occurrences(result_df) == brute_force_jaccard_join(rows)


def test_pairs_sharing_multiple_bins_are_counted_once(spark):
    rng = Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", 1 + doc_id % 9)))
        for doc_id in range(150)
    ]
    result_df = find_similar_documents(
        make_documents_df(spark, rows), n_words=1, percent=55, block_tokens=5_000
    )
    assert count_row_occurrences(result_df) == brute_force_jaccard_join(rows, 1, 55)


def test_long_texts_are_compared_without_truncation(spark):
    rng = Random(3)
    prefix = generate_text(rng, 40_000)
    base_suffix = generate_text(rng, 20_000)
    suffixes = [
        base_suffix,
        replace_random_words(rng, base_suffix, 50),
        generate_text(rng, 9_000),
    ]
    rows = [(doc_id, prefix + suffix) for doc_id, suffix in enumerate(suffixes)]
    assert count_row_occurrences(
        find_similar_documents(make_documents_df(spark, rows))
    ) == brute_force_jaccard_join(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 160)]
        + [(7, 7), (0, 1)]
    )
    result_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(61), 0) | dict.fromkeys([*range(100, 160), 500], 100)
    assert count_row_occurrences(result_df, "node", "component") == Counter(
        expected.items()
    )


def test_matches_reference_sql_on_sample_documents(spark, samples):
    expected = run_sql(
        get_reference_sql(near_duplicate_classes), samples / "sf0.01", "documents"
    )
    assert_same_table(
        near_duplicate_classes(spark, samples / "sf0.01").toArrow(), expected
    )


def test_rows_with_same_id_are_deduplicated_by_text(session):
    rng = Random(3)
    text_a, text_b, text_c = (generate_text(rng, 120) for _ in range(3))
    expected_rows = [
        (1, text_a, "a"),
        (5, text_b, "a"),
        (5, text_c, "c"),
        (7, None, "a"),
        (8, "", "a"),
    ]
    dropped_rows = [
        (5, replace_random_words(rng, text_a, 1), "a"),
        (5, text_b, "b"),
        (6, text_b, "a"),
        (None, "x", "a"),
    ]
    documents_df = make_df(
        session,
        [*dropped_rows, *expected_rows, expected_rows[0]],
        "doc_id int, text string, rank string",
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert count_row_occurrences(
        deduplicated_df, "doc_id", "text", "rank"
    ) == dict.fromkeys(expected_rows, 1)
