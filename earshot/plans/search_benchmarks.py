"""Benchmarks of forest search recall and speed against exact search, measured on actual runs.

Timings exclude index building and input parsing. Each covers the full Spark job, which for both
methods runs the search, reduces each result list to a scalar, and writes it with the query.
For small query counts, job startup overhead dominates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.exact_search import ExactIndex
from earshot.operators.forest import (
    Forest,
    leaf_stddevs,
    with_score_thresholds,
    with_recall,
)
from earshot.operators.frames import create_literal_frame
from earshot.operators.numbering import NumberedRows, number_rows
from earshot.session import run_concurrently
from earshot.settings import (
    NUM_BENCHMARK_QUERIES,
    BENCHMARK_QUERY_COUNTS,
    BENCHMARK_TREE_COUNTS,
    IMPLICIT_CONFIG,
    LIST_LENGTH,
    SEED,
    NUM_TREES,
)
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import create_scratch_dir, stage, staging_scope
from earshot.sources.tables import DataLocation
from earshot.sources.vector_files import read_vectors

_DEFAULT_MARGIN = leaf_stddevs(NUM_TREES)
_TUNED_RESULTS_SCHEMA = (
    "query_line bigint, neighbors array<bigint>, "
    "n_trees int, exact_seconds double, forest_seconds double"
)


def search_benchmark_queries(
    spark: SparkSession,
    data: DataLocation,
    *,
    query_counts: Sequence[int] = BENCHMARK_QUERY_COUNTS,
    n_trees: int = NUM_TREES,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    seed: int = SEED,
) -> DataFrame:
    """Measure recall, seconds per query and queries per second for each query batch size."""
    benchmark = _SearchBenchmark.prepare(spark, data, n_trees, k, dims, seed)

    def run_benchmark(n_queries: int) -> tuple[float | None, ...]:
        if not n_queries or not benchmark.forest.n_vectors:
            return None, None, None
        with staging_scope():
            queries_with_thresholds, exact_seconds = benchmark.search_exactly(n_queries)
            recall, forest_seconds = benchmark.search_forest(
                n_queries, n_trees, queries_with_thresholds
            )
            return recall, exact_seconds, forest_seconds

    batch_sizes = {
        requested: min(requested, benchmark.queries.size) for requested in query_counts
    }
    rows = [
        (requested, size, *run_benchmark(size))
        for requested, size in batch_sizes.items()
    ]
    schema = (
        "n_requested int, n_queries bigint, "
        "mean_recall double, exact_seconds double, forest_seconds double"
    )
    return create_literal_frame(spark, rows, schema).selectExpr(
        "*", "1 / exact_seconds AS exact_qps", "1 / forest_seconds AS forest_qps"
    )


def search_benchmark_trees(
    spark: SparkSession,
    data: DataLocation,
    *,
    tree_counts: Sequence[int] = BENCHMARK_TREE_COUNTS,
    query_count: int = NUM_BENCHMARK_QUERIES,
    margin: float = _DEFAULT_MARGIN,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    seed: int = SEED,
) -> DataFrame:
    """Measure how the recall and runtime of forest search change with the number of trees.

    Every forest is searched with the same ``margin``, so the tree count is the only variable.
    """
    benchmark = _SearchBenchmark.prepare(spark, data, max(tree_counts), k, dims, seed)
    n_queries = min(query_count, benchmark.queries.size)
    n_corpus = benchmark.forest.n_vectors
    if n_queries and n_corpus:
        queries_with_thresholds, _ = benchmark.search_exactly(n_queries)
        results = [
            benchmark.search_forest(n_queries, n_trees, queries_with_thresholds, margin)
            for n_trees in tree_counts
        ]
    else:
        results = [(None, None)] * len(tree_counts)
    rows = [
        (n_trees, n_queries, n_corpus, *metrics)
        for n_trees, metrics in zip(tree_counts, results)
    ]
    schema = "n_trees int, n_queries bigint, n_corpus bigint, mean_recall double, forest_seconds double"
    return create_literal_frame(spark, rows, schema)


def tune_then_search(
    spark: SparkSession,
    data: DataLocation,
    *,
    tree_counts: Sequence[int] = BENCHMARK_TREE_COUNTS,
    recall_target: float = 0.95,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Search with the smallest forest that meets ``recall_target``, falling back to the largest.

    Each trial is evaluated on all queries. Saves the selected ``forest`` and reports every trial.
    Each result row includes the seconds per query for exact search and for the selected forest.
    """
    output = Output.of(spark, "tune_then_search", data, output_dir)
    benchmark = _SearchBenchmark.prepare(spark, data, max(tree_counts), k, dims, seed)
    n_queries, trials = benchmark.queries.size, []
    if not n_queries or not benchmark.forest.n_vectors:
        output.report(recall_target=recall_target, n_trees=None, trials=trials)
        return create_literal_frame(spark, [], _TUNED_RESULTS_SCHEMA)

    with staging_scope():
        queries_with_thresholds, exact_seconds = benchmark.search_exactly(n_queries)
        for n_trees in sorted(tree_counts):
            recall, forest_seconds = benchmark.search_forest(
                n_queries, n_trees, queries_with_thresholds
            )
            trials.append(
                {
                    "n_trees": n_trees,
                    "mean_recall": recall,
                    "forest_seconds": forest_seconds,
                }
            )
            if recall >= recall_target:
                break
    fingerprint = output.fingerprint(data, ["corpus_lines"], dims, seed)
    forest = replace(benchmark.forest.first_trees(n_trees), origin=fingerprint).save(
        output.child("forest")
    )
    output.report(
        recall_target=recall_target,
        n_trees=n_trees,
        exact_seconds=exact_seconds,
        trials=trials,
    )
    return forest.search(benchmark.queries.rows, k, n_queries).selectExpr(
        "id AS query_line",
        "neighbors",
        f"{n_trees} AS n_trees",
        f"{exact_seconds}D AS exact_seconds",
        f"{forest_seconds}D AS forest_seconds",
    )


@dataclass(frozen=True)
class _SearchBenchmark:
    """Valid queries numbered in file order, with the exact and forest indexes of the corpus."""

    queries: NumberedRows
    exact: ExactIndex
    forest: Forest
    k: int

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data: DataLocation,
        n_trees: int,
        k: int,
        dims: int,
        seed: int,
    ) -> _SearchBenchmark:
        def number_queries() -> NumberedRows:
            return number_rows(
                read_vectors(spark, data, "query_lines", dims), ["id"], "place"
            )

        def build_forest() -> Forest:
            corpus = read_vectors(spark, data, "corpus_lines", dims)
            return Forest.build(
                corpus, Output(spark, create_scratch_dir(spark)), n_trees, seed
            )

        queries, forest = run_concurrently(spark, number_queries, build_forest)
        return cls(
            queries, ExactIndex.build(forest.vectors, forest.n_vectors), forest, k
        )

    def search_exactly(self, n_queries: int) -> tuple[DataFrame, float]:
        """Return the first ``n_queries`` with their lowest exact top-k score, and seconds per query."""
        queries = self.queries.rows.filter(f"place < {n_queries}")
        start_time = perf_counter()
        queries_with_thresholds = stage(
            with_score_thresholds(self.exact.search(queries, self.k, n_queries))
        )
        return queries_with_thresholds, (perf_counter() - start_time) / n_queries

    def search_forest(
        self,
        n_queries: int,
        n_trees: int,
        queries_with_thresholds: DataFrame,
        margin: float | None = None,
    ) -> tuple[float, float]:
        """Search with ``n_trees`` trees and return the mean recall and seconds per query."""
        forest = self.forest.first_trees(n_trees)
        with staging_scope():
            start_time = perf_counter()
            results = with_recall(
                forest.search(queries_with_thresholds, self.k, n_queries, margin)
            )
            recalls = stage(results.drop("neighbors", "scores", "bar"))
            seconds_per_query = (perf_counter() - start_time) / n_queries
            return recalls.selectExpr("avg(recall)").first()[0], seconds_per_query
