"""Test MaxScore against brute-force scoring of every pair."""

from __future__ import annotations

from math import inf, nan
from random import Random

import pyarrow as pa
import pytest

from earshot.jobs import get_reference_sql
from earshot.llm.max_score import Postings, Segment, quantize, top_k_by_max_score
from earshot.llm.queries import nearest_embeddings
from tests.helpers import assert_same_table
from tests.llm.corpora import make_df, run_sql, count_row_occurrences


def vectors(spark, rows):
    return make_df(spark, rows, "id bigint, weights map<int,int>")


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(w * (vector.get(term) or 0) for term, w in query.items() if w),
                vector_id,
            )
            for vector_id, vector in corpus
            if vector_id != query_id
        ]
        for rank, (negated_score, vector_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vector_id, -negated_score


@pytest.mark.parametrize(
    "n_terms, per_vector, lowest, highest",
    [(12, 12, -3, 3), (200, 6, 1, 40), (30, 3, -9, 2)],
)
def test_dense_sparse_and_tied_vectors_match_brute_force(
    spark, n_terms, per_vector, lowest, highest
):
    rng = Random(n_terms)
    term_lists = [rng.sample(range(n_terms), per_vector) for _ in range(1500)]
    corpus = list(
        enumerate(
            {t: rng.randint(lowest, highest) for t in terms} for terms in term_lists
        )
    )
    corpus += [(1500, {}), (1501, {0: None}), (1502, dict.fromkeys(range(n_terms), -5))]
    corpus += [(vector_id, corpus[0][1]) for vector_id in range(1600, 2200)]
    queries = corpus[:40] + corpus[1500:1504]
    edge_case_rows = [(None, {0: 99}), (3000, None), corpus[3]]
    input_dfs = vectors(spark, queries + edge_case_rows), vectors(
        spark, corpus + edge_case_rows
    )
    result = top_k_by_max_score(*input_dfs, 4, skip_own=True, shard_rows=800)
    assert sorted(count_row_occurrences(result).elements()) == sorted(
        brute_force_top_k(queries, corpus, 4)
    )


def test_frequent_low_weight_term_is_probed_not_traversed(monkeypatch):
    rows = [
        {"id": vector_id, "terms": [0, 1 + vector_id % 100], "weights": [1, 50]}
        for vector_id in range(1000)
    ]
    probe_calls, original_probe = [], Postings.probe
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda *args: probe_calls.append(args[1]) or original_probe(*args),
    )
    ids, scores = Segment(pa.Table.from_pylist(rows)).above({0: 2, 7: 1}, threshold=10)
    assert (ids.tolist(), set(scores)) == (list(range(6, 1000, 100)), {52})
    assert list(map(len, probe_calls)) == [10]


def test_raises_on_score_overflow():
    segment = Segment(
        pa.Table.from_pylist([{"id": 1, "terms": [0], "weights": [2**40]}])
    )
    with pytest.raises(OverflowError):
        segment.above({0: 2**40}, threshold=0)


def test_handles_fewer_than_k_vectors_across_shards(cramped):
    rows = [(1, {0: 1}), (2, {0: -2}), (3, {})]
    small_df = vectors(cramped, rows)
    empty_df = vectors(cramped, [])
    result = top_k_by_max_score(small_df, small_df, 5, skip_own=True, shard_rows=1)
    assert set(count_row_occurrences(result)) == set(brute_force_top_k(rows, rows, 5))
    assert (
        top_k_by_max_score(small_df, empty_df, 5).isEmpty()
        and top_k_by_max_score(empty_df, small_df, 5).isEmpty()
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.001],), ([],), (None,), ([1.0, None],), ([nan],), ([-inf],)]
    result = (
        make_df(spark, rows, "vector array<float>")
        .select(quantize("vector", 256))
        .collect()
    )
    assert [weights for (weights,) in result] == [
        {0: 128, 1: -1},
        {},
        None,
        None,
        None,
        None,
    ]


def test_sample_embeddings_match_reference_sql(spark, samples):
    expected = run_sql(
        get_reference_sql(nearest_embeddings), samples / "sf0.1", "embeddings"
    )
    assert_same_table(nearest_embeddings(spark, samples / "sf0.1").toArrow(), expected)
