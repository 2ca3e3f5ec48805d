"""Test exact and approximate (forest) search against brute-force scoring."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from earshot.functions.arrays import rows_to_lists
from earshot.operators import waves
from earshot.operators.exact_search import ExactIndex, exact_search
from earshot.operators.forest import Forest, with_score_thresholds, with_recall
from earshot.operators.frames import create_literal_frame
from earshot.operators.tiles import visit_counts
from earshot.plans import search, search_benchmarks, stored_models
from earshot.session import BLOCK_ROWS
from earshot.sources.outputs import Output
from earshot.sources.staging import stage
from earshot.sources.tables import read_table, resolve_table_path
from earshot.sources.vector_files import read_vectors
from tests import made_up
from tests.helpers import brute_force_top_k, read_vector_file, make_vector_df


def generate_clustered_vectors(size, seed, dims=8):
    """Generate vectors of varying norm near the axes, integer-valued so that scores are exact."""
    rng = np.random.default_rng(seed)
    directions = 12 * np.eye(dims)[rng.integers(dims, size=size)]
    vectors = (directions + rng.integers(-2, 4, (size, dims))) * rng.integers(
        1, 9, (size, 1)
    )
    return dict(zip(rng.permutation(3 * size).tolist(), vectors))


def with_block_rows(spark, block_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(BLOCK_ROWS.setting, block_rows)
    return session


def answers(result_df):
    return {row.id: list(zip(row.neighbors, row.scores)) for row in result_df.collect()}


def validate_and_compute_recall(query, neighbors, corpus, k):
    """Assert that ``neighbors`` is full-length, distinct and ranked by score; return its recall."""
    assert len(set(neighbors)) == len(neighbors) == min(k, len(corpus))
    ranked = brute_force_top_k(query, {key: corpus[key] for key in neighbors}, k)
    assert [key for key, _ in ranked] == neighbors
    threshold = brute_force_top_k(query, corpus, k)[-1][1]
    return fmean(score >= threshold for _, score in ranked)


def compute_forest_recall(forest, queries, corpus, k):
    rows = forest.search(
        make_vector_df(forest.vectors.sparkSession, queries), k
    ).collect()
    assert sorted(row.id for row in rows) == sorted(queries)
    return fmean(
        validate_and_compute_recall(row.vector, row.neighbors, corpus, k)
        for row in rows
    )


@pytest.fixture(scope="module")
def lines(spark, messy):
    """Return the valid query and corpus vectors from the ``messy`` dataset."""
    tables = ("query_lines", "corpus_lines")
    return [dict(read_vectors(spark, messy, table, 20).collect()) for table in tables]


@pytest.mark.parametrize(("block_rows", "k"), [(1000, 7), (40, 7), (40, 400), (4, 9)])
def test_exact_search_matches_brute_force_for_any_block_size(spark, block_rows, k):
    spark = with_block_rows(spark, block_rows)
    corpus = generate_clustered_vectors(200, seed=1) | {
        1000 + i: np.full(8, 9.0) for i in range(100)
    }
    queries = generate_clustered_vectors(12, seed=2)
    queries |= {-1: np.zeros(8), -2: np.zeros(8), -3: -np.ones(8), -4: np.ones(8)}
    exclusions = {
        -2: sorted(corpus)[:150],
        -3: [*corpus, 12345],
        -4: [1000, 1001, 1001],
    }
    pairs = [(query_id, key) for query_id, keys in exclusions.items() for key in keys]
    excluded_df = create_literal_frame(
        spark, [*pairs, (-4, None), (None, 1002)], "id long, neighbor long"
    )

    input_dfs = make_vector_df(spark, queries), make_vector_df(spark, corpus)
    assert answers(exact_search(*input_dfs, k, excluded_df)) == {
        key: brute_force_top_k(query, corpus, k, exclusions.get(key, ()))
        for key, query in queries.items()
    }


@pytest.fixture
def visited(monkeypatch):
    """Track the cumulative number of visits to each block."""
    visits_by_block = Counter()

    def spy_visit_counts(visits):
        visits_by_block.update(counts := visit_counts(visits))
        return counts

    monkeypatch.setattr(waves, "visit_counts", spy_visit_counts)
    return visits_by_block


@pytest.mark.parametrize("equal_lengths", [False, True])
def test_exact_search_prunes_irrelevant_blocks(spark, visited, equal_lengths):
    spark = with_block_rows(spark, 128)
    corpus, queries = generate_clustered_vectors(
        2048, seed=1
    ), generate_clustered_vectors(30, seed=2) | {-1: np.zeros(8)}
    if equal_lengths:
        corpus = {
            key: np.round(999 * vector / np.linalg.norm(vector))
            for key, vector in corpus.items()
        }

    result_df = exact_search(
        make_vector_df(spark, queries), make_vector_df(spark, corpus), 3
    )
    assert answers(result_df) == {
        key: brute_force_top_k(query, corpus, 3) for key, query in queries.items()
    }
    assert 31 < visited.total() < 31 * 16 / 3


def test_hot_block_is_replicated_by_multiple_tasks(spark):
    corpus = generate_clustered_vectors(50, seed=1)
    queries = generate_clustered_vectors(60, seed=2)
    index = ExactIndex.build(make_vector_df(spark, corpus))
    result_df = index.search(make_vector_df(spark, queries), 5, n_queries=3_000_000)
    assert answers(result_df) == {
        key: brute_force_top_k(query, corpus, 5) for key, query in queries.items()
    }


def test_search_preserves_extra_query_columns(spark, output):
    spark = with_block_rows(spark, 40)
    corpus_df = make_vector_df(spark, generate_clustered_vectors(100, seed=1))
    extra_columns = [
        "id + 1 AS block",
        "if(id % 2 = 0, array('a', NULL), NULL) AS tags",
    ]
    queries_df = make_vector_df(
        spark, generate_clustered_vectors(9, seed=2)
    ).selectExpr("*", *extra_columns)
    forest = Forest.build(corpus_df, Output(spark, output.folder))
    for index in (ExactIndex.build(corpus_df), forest):
        result_df = index.search(queries_df, 50)
        assert sorted(result_df.drop("neighbors", "scores").collect()) == sorted(
            queries_df.collect()
        )


def test_exact_and_forest_search_accept_explicit_query_vector(spark, messy, lines):
    query = [0.5, -0.25] * 10
    expected = brute_force_top_k(query, lines[1], 700)
    for job in (search.exact_search_one, search.forest_search_one):
        rows = job(spark, messy, query=query, k=700).orderBy("pos").collect()
        assert [(row.corpus_line, row.score) for row in rows] == expected
        with pytest.raises(ValueError, match="2 numbers"):
            job(spark, messy, query=[1.0, 2.0])


def test_search_returns_no_neighbors_when_all_corpus_lines_are_invalid(spark, tmp_path):
    malformed_lines = list(enumerate(made_up.MALFORMED_LINES))
    data = made_up.write_tables(
        tmp_path, query_lines=[(4, str([1.0] * 20))], corpus_lines=malformed_lines
    )
    assert search.exact_search_batch(spark, data).collect() == [(4, [], None, None)]
    assert search.forest_search_batch(spark, data).collect() == [(4, [], None)]
    query_benchmark_df = search_benchmarks.search_benchmark_queries(
        spark, data, query_counts=[5]
    )
    assert query_benchmark_df.collect() == [(5, 1, None, None, None, None, None)]
    tree_benchmark_df = search_benchmarks.search_benchmark_trees(
        spark, data, tree_counts=[2]
    )
    assert tree_benchmark_df.collect() == [(2, 1, 0, None, None)]


def mean_recall(forest, queries_df, k):
    thresholds_df = with_score_thresholds(
        ExactIndex.build(forest.vectors, size=1).search(queries_df, k)
    )
    return (
        with_recall(forest.search(thresholds_df, k))
        .selectExpr("avg(recall)")
        .first()[0]
    )


def generate_unit_vectors(spark, size, seed):
    """Generate random unit vectors, a hard case for any index: no clusters or norms to prune by."""
    vectors = np.abs(
        np.random.default_rng(seed).standard_normal((size, 20), np.float32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table({"id": np.arange(size), "vector": rows_to_lists(vectors)})
    return stage(spark.createDataFrame(table))


def test_recall_on_unit_vectors_increases_with_tree_count(spark, output):
    forest = Forest.build(generate_unit_vectors(spark, 2**16, 1), output)
    queries_df = generate_unit_vectors(spark, 100, 2)
    one_tree_recall, three_tree_recall, ten_tree_recall = (
        mean_recall(forest.first_trees(n), queries_df, 500) for n in (1, 3, 10)
    )
    assert one_tree_recall < three_tree_recall < ten_tree_recall
    assert ten_tree_recall >= 0.9


def test_recall_on_unit_vectors_meets_target_with_many_shards(spark, output):
    spark = with_block_rows(spark, 2**11)
    forest = Forest.build(
        generate_unit_vectors(spark, 2**16, 1), Output(spark, output.folder)
    )
    assert forest.outline.n_blocks == 32
    assert mean_recall(forest, generate_unit_vectors(spark, 100, 2), 500) >= 0.9


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS.default, 250])
def test_recall_on_sample_vectors_meets_target(spark, samples, output, block_rows):
    spark = with_block_rows(spark, block_rows)
    queries_df, corpus_df = (
        read_vectors(spark, samples / "sf0.1", name, 20)
        for name in ("query_lines", "corpus_lines")
    )
    forest = Forest.build(corpus_df, Output(spark, output.folder))
    assert mean_recall(forest, queries_df.orderBy("id").limit(200), 500) >= 0.9


def test_single_query_recall_meets_target(spark, samples):
    jobs = (search.forest_search_one, search.exact_search_one)
    forest_scores, exact_scores = (
        [row.score for row in job(spark, samples / "sf0.1").collect()] for job in jobs
    )
    assert (
        len(forest_scores) == 500
        and fmean(score >= min(exact_scores) for score in forest_scores) >= 0.8
    )


def test_sharded_forest_returns_k_neighbors_and_reads_only_visited_shards(
    spark, output, visited
):
    spark = with_block_rows(spark, 600)
    index_output = Output(spark, output.folder)
    duplicates = {-i: np.ones(8) for i in range(1, 3000)}
    corpus = generate_clustered_vectors(6000, seed=1) | duplicates
    queries = generate_clustered_vectors(20, seed=2) | {-1: np.zeros(8)}
    Forest.build(make_vector_df(spark, corpus), index_output)

    forest = Forest.load(index_output)
    assert {size for _, size in forest.vectors.groupBy("shard").count().collect()} == {
        599,
        600,
    }
    assert compute_forest_recall(forest.first_trees(1), queries, corpus, 1000) >= 0.8

    visited.clear()
    query = {1: np.eye(8)[0]}
    recall = compute_forest_recall(forest, query, corpus, 50)
    assert recall >= 0.8 and len(visited) <= 5
    for shard in set(range(15)) - visited.keys():
        for file in Path(output.folder).glob(f"*/shard={shard}/*.parquet"):
            file.write_text("deliberately corrupted")
    assert compute_forest_recall(forest, query, corpus, 50) == recall


def test_forest_depends_on_seed_not_input_partitioning(spark, output):
    corpus_df = make_vector_df(spark, generate_clustered_vectors(1000, seed=1))

    def build_leaves(vectors_df, n_trees, seed):
        return sorted(
            Forest.build(vectors_df, output, n_trees, seed)
            .first_trees(2)
            .leaves.collect()
        )

    baseline = build_leaves(corpus_df, 2, seed=1)
    assert build_leaves(corpus_df.repartition(3), 9, seed=1) == baseline
    assert build_leaves(corpus_df, 2, seed=2) != baseline


def test_stored_forest_is_reused_until_corpus_changes(spark, lines, tmp_path, output):
    tables = {name: made_up.TABLES[name] for name in ("query_lines", "corpus_lines")}
    data, (queries, corpus) = made_up.write_tables(tmp_path / "in", **tables), lines
    trees = search.forest_index_build(spark, data, output_dir=output.folder).collect()
    assert {row.tree: row.n_vectors for row in trees} == dict.fromkeys(
        range(10), len(corpus)
    )

    index_files = set(Path(output.folder).rglob("*.parquet"))
    search_rows = search.forest_search_batch(
        spark, data, k=90, output_dir=output.folder
    ).collect()
    recall_rows = search.forest_recall_per_query(
        spark, data, k=90, output_dir=output.folder
    ).collect()
    assert set(Path(output.folder).rglob("*.parquet")) == index_files
    expected_recall = {
        line: validate_and_compute_recall(queries[line], neighbors, corpus, 90)
        for line, neighbors, _ in search_rows
    }
    assert expected_recall.keys() == queries.keys()
    assert {row.query_line: row.recall for row in recall_rows} == pytest.approx(
        expected_recall
    )

    made_up.write_tables(tmp_path / "in", corpus_lines=[(7, str([1.0] * 20))])
    search_rows = search.forest_search_batch(
        spark, data, output_dir=output.folder
    ).collect()
    assert sorted(search_rows) == [
        (line, [7], sum(queries[line])) for line in sorted(queries)
    ]


def test_approximate_recommendations_meet_recall_target(spark, messy):
    users, tracks = (
        made_up.get_valid_vectors(kind, "features") for kind in ("user", "track")
    )
    rows = stored_models.approx_recommend_top500(spark, messy, k=100).collect()
    test_users = {user for user, *_ in made_up.TABLES["plays_test"]}
    assert sorted(row.user_id for row in rows) == sorted(test_users & users.keys())
    assert (
        fmean(
            validate_and_compute_recall(users[user], track_ids, tracks, 100)
            for user, track_ids, _ in rows
        )
        >= 0.8
    )
    assert all(
        top_score == np.dot(users[user], tracks[track_ids[0]])
        for user, track_ids, top_score in rows
    )


def test_exported_vectors_are_searched_by_line_number(spark, messy, output):
    rows = search.search_exported_vectors(
        spark, messy, k=9, output_dir=output.folder
    ).collect()
    queries = read_vector_file(output.path("all_users.csv"))
    corpus = dict(enumerate(read_vector_file(output.path("test_users.csv"))))
    expected = [
        [line for line, _ in brute_force_top_k(query, corpus, 9)] for query in queries
    ]
    assert sorted(row[:2] for row in rows) == list(enumerate(expected))


def test_query_benchmark_runs_both_searches_for_each_query_count(spark, messy, lines):
    options = {"k": 30, "n_trees": 3}
    recall_df = search.forest_recall_per_query(spark, messy, **options)
    recalls = [row.recall for row in sorted(recall_df.collect())]
    options["query_counts"] = (4, 50, 99)
    with (
        patch.object(
            Forest, "search", autospec=True, side_effect=Forest.search
        ) as forest_spy,
        patch.object(
            ExactIndex, "search", autospec=True, side_effect=ExactIndex.search
        ) as exact_spy,
    ):
        benchmark_df = search_benchmarks.search_benchmark_queries(
            spark, messy, **options
        )
    assert forest_spy.call_count == exact_spy.call_count == 3
    for row, n_queries in zip(
        benchmark_df.collect(), (4, len(lines[0]), len(lines[0])), strict=True
    ):
        assert (row.n_queries, row.mean_recall) == (
            n_queries,
            pytest.approx(fmean(recalls[:n_queries])),
        )
        assert row.exact_seconds * row.exact_qps == pytest.approx(1)
        assert row.forest_seconds * row.forest_qps == pytest.approx(1)


def test_tree_benchmark_recall_increases_with_tree_count(spark, samples):
    data = samples / "sf0.1"
    options = {"tree_counts": (1, 10), "query_count": 100}
    one_tree_row, ten_tree_row = search_benchmarks.search_benchmark_trees(
        spark, data, **options
    ).collect()
    assert one_tree_row.n_queries == 100
    assert (
        one_tree_row.n_corpus == read_vectors(spark, data, "corpus_lines", 20).count()
    )
    assert 0.5 < one_tree_row.mean_recall < ten_tree_row.mean_recall <= 1
    assert min(one_tree_row.forest_seconds, ten_tree_row.forest_seconds) > 0


def test_tree_benchmark_uses_fixed_margin(spark, samples):
    def measure_recalls(**overrides):
        options = {"tree_counts": (1, 10), "query_count": 100, **overrides}
        benchmark_df = search_benchmarks.search_benchmark_trees(
            spark, samples / "sf0.1", **options
        )
        return [row.mean_recall for row in benchmark_df.collect()]

    default_recalls = measure_recalls()
    assert default_recalls[0] == pytest.approx(default_recalls[1], abs=0.03)
    assert max(measure_recalls(margin=0.5)) < min(default_recalls)


@pytest.mark.parametrize(("target", "tried"), [(0.9, [1, 10]), (1.01, [1, 10, 12])])
def test_tuning_stores_smallest_forest_meeting_recall_target(
    spark, samples, tmp_path, output, target, tried
):
    data = {"corpus_lines": resolve_table_path(samples / "sf0.1", "corpus_lines")}
    query_rows = (
        read_table(spark, samples / "sf0.1", "query_lines").orderBy("line_no").head(100)
    )
    data["query_lines"] = made_up.write_table(
        tmp_path / "asked.parquet", "query_lines", query_rows
    )
    options = {
        "tree_counts": (12, 1, 10),
        "recall_target": target,
        "output_dir": output.folder,
    }
    rows = search_benchmarks.tune_then_search(spark, data, **options).collect()

    trials = output.noted("tune_then_search")["trials"]
    assert [trial["n_trees"] for trial in trials] == tried
    assert {row.n_trees for row in rows} == {
        Forest.load(output.child("forest")).n_trees,
        tried[-1],
    }
    corpus, queries = (
        dict(read_vectors(spark, data, table, 20).collect()) for table in data
    )
    corpus_matrix = np.array(list(corpus.values()))
    recalls = []
    for row in rows:
        threshold = np.sort(corpus_matrix @ queries[row.query_line])[-500] - 1e-12
        scores = (
            np.array([corpus[line] for line in set(row.neighbors)])
            @ queries[row.query_line]
        )
        recalls.append((scores >= threshold).sum() / 500)
    assert len(rows) == len(queries) and fmean(recalls) == pytest.approx(
        trials[-1]["mean_recall"]
    )
