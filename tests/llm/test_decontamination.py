"""Tests for decontamination: injected benchmark items, recall against brute force, and SVD accuracy."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.decontamination import (
    Thresholds,
    find_contaminated_documents,
    longest_common_subsequence,
)
from earshot.llm.latent_space import TermSpace, compute_idf, randomised_svd
from earshot.llm.passages import Passages
from earshot.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
)


def find_contaminated_pairs(spark, rows, items, **options):
    benchmark_df = make_df(spark, items, "item_id bigint, text string")
    result_df = find_contaminated_documents(
        make_documents_df(spark, rows), benchmark_df, **options
    )
    return sorted(
        count_row_occurrences(result_df, "doc_id", "item_id").elements(), key=repr
    )


@given(*[st.lists(st.integers(0, 4), max_size=30)] * 2)
def test_longest_common_subsequence_matches_dynamic_programming(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        match_length = lcs_lengths[i, j] + (left[i] == right[j])
        lcs_lengths[i + 1, j + 1] = max(
            match_length, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
    assert longest_common_subsequence(left, right) == lcs_lengths[-1, -1]


def test_randomised_svd_matches_dense_svd(cramped):
    rng = Random(1)
    topics = [generate_text(rng, 25).split() for _ in range(6)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=50)) for _ in range(200)]
    documents_df = make_documents_df(cramped, enumerate(texts))
    corpus, queries = (
        Passages.of(pa.array(batch)).term_counts() for batch in (texts, texts[:30])
    )
    idf, n_passages = compute_idf(documents_df)
    term_space = TermSpace.of(queries, idf)
    vectors, values = randomised_svd(
        documents_df, n_passages, queries, term_space, rank=6, passes=3
    )

    identity = np.eye(term_space.size, dtype=np.float32)
    matrices = [
        term_space.vectors(counts).times(identity) / counts.n_rows**0.5
        for counts in (corpus, queries)
    ]
    _, exact_values, exact_vectors = np.linalg.svd(
        np.vstack(matrices), full_matrices=False
    )
    assert n_passages == corpus.n_rows
    assert values == pytest.approx(exact_values[:6], rel=0.01)
    assert np.linalg.norm(exact_vectors[:6] @ vectors, axis=0) == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("n_items, options", [(1500, {}), (90, {"block_bytes": 9_000})])
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, n_items, options
):
    rng = Random(2)
    items = [generate_text(rng, rng.randint(15, 70)) for _ in range(n_items)]

    def swap_halves(text):
        tokens = text.split()
        return " ".join(tokens[len(tokens) // 2 :] + tokens[: len(tokens) // 2])

    transforms = [
        lambda text: text,
        lambda text: "“" + text.upper().replace(" ", ",\xa0\n") + "”",
        lambda text: replace_random_words(rng, text, len(text.split()) // 6),
        swap_halves,
    ]
    injected_pairs = [(doc_id, doc_id % n_items) for doc_id in range(200)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, doc_id)} {transforms[doc_id % 4](items[item_id])} {generate_text(rng, 200 - doc_id)}",
        )
        for doc_id, item_id in injected_pairs
    ]
    rows += [(doc_id, generate_text(rng, 200)) for doc_id in range(200, 400)]
    detected_pairs = set(
        find_contaminated_pairs(spark, rows, enumerate(items), **options)
    )
    assert (
        {pair for pair in injected_pairs if pair[0] % 4 < 2}
        <= detected_pairs
        <= set(injected_pairs)
    )
    assert len(detected_pairs) >= 0.97 * len(injected_pairs)


def test_detects_short_items_in_full_block(spark):
    # Items and documents are synthetic. The items fill one block of the default size.
    rng = Random(5)
    items = [generate_text(rng, rng.randint(6, 20)) for _ in range(4900)]
    injected_items = items[:400] + [
        replace_random_words(rng, item, 1) for item in items[400:800]
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(50))} {item} {generate_text(rng, 40)}"
        for item in injected_items
    ]
    detected_pairs = set(
        find_contaminated_pairs(spark, enumerate(texts), enumerate(items))
    )

    def normalise_texts(raw_texts):
        return [(i, f" {text.replace('.', '')} ") for i, text in enumerate(raw_texts)]

    texts, items = normalise_texts(texts), normalise_texts(items)
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert len(exact_matches) == 400
    assert (
        exact_matches <= detected_pairs <= {(doc_id, doc_id) for doc_id in range(800)}
    )
    assert len(detected_pairs - exact_matches) >= 0.97 * 400


def test_exact_copies_and_quotes_bypass_cosine_thresholds(spark):
    # Synthetic items. Documents 4 and 5 would only match an item if they were concatenated.
    rng = Random(6)
    short_text = generate_text(rng, 5)
    long_tokens = generate_text(rng, 80).split()
    items = [
        (1, short_text),
        (2, " ".join(long_tokens)),
        (3, short_text.upper()),
        (4, f"{short_text} and so on and on"),
    ]
    rows = [
        (1, f"{generate_text(rng, 70)} {short_text}"),
        (2, " ".join(long_tokens[33:53])),
    ]
    rows += [
        (3, " ".join(long_tokens[33:52])),
        (4, " ".join(long_tokens[:10])),
        (5, " ".join(long_tokens[10:20])),
    ]
    unreachable_thresholds = Thresholds(latent_cosine=9, term_cosine=9)
    assert find_contaminated_pairs(
        spark, rows, items, thresholds=unreachable_thresholds
    ) == [(1, 1), (1, 3), (2, 2)]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = Random(3)
    question = generate_text(rng, 30)
    paraphrase = replace_random_words(rng, question, 11)
    rows = [
        (1, f"{paraphrase} It is Mount Example."),
        (2, f"{paraphrase} Who knows?"),
        (3, "Mount Example"),
    ]
    benchmark_df = make_df(
        spark, [(7, question, "mount example")], "item_id int, text string, gold string"
    )
    documents_df = make_documents_df(
        spark, rows + [(doc_id, generate_text(rng, 99)) for doc_id in range(4, 40)]
    )
    result_df = find_contaminated_documents(
        documents_df, benchmark_df, answer_column="gold"
    )
    assert list(count_row_occurrences(result_df)) == [
        (1, 7, pytest.approx(19 / 30), True)
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(cramped):
    rng = Random(4)
    item = generate_text(rng, 20) + " Straße"
    long_item = generate_text(rng, 900)
    rows = [
        (1, item),
        (1, item),
        (None, item.upper()),
        (2, f"{generate_text(rng, 90_000)} {long_item}"),
    ]
    rows.append(
        (3, f"{generate_text(rng, 50)} {long_item[1000:1250]} {generate_text(rng, 50)}")
    )
    items = [(5, item), (5, item), (None, long_item), (6, None), (7, "?!"), (8, "x")]
    detected_pairs = find_contaminated_pairs(
        cramped, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)], items
    )
    assert detected_pairs == [(1, 5), (2, None), (3, None), (None, 5)]


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contaminated_pairs(spark, [], [(1, "some item")])
        == find_contaminated_pairs(spark, [(1, "some text")], [])
        == []
    )


def test_matches_substring_search_on_sample_documents(spark, samples):
    def read_normalised_texts(table, id_column):
        rows = read_sample_rows(samples / "sf0.01", table, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    texts = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        set(
            count_row_occurrences(
                benchmark_leaks(spark, samples / "sf0.01"), "doc_id", "item_id"
            )
        )
        == expected
    )
