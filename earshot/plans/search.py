"""Maximum inner product search over ``corpus_lines`` for the vectors in ``query_lines``.

Each input is a Parquet table of numbered lines or a ``.csv`` export. Lines that do not contain
exactly ``dims`` finite numbers are skipped. Vectors are not normalised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.exact_search import ExactIndex, search_one
from earshot.operators.forest import Forest, with_score_thresholds, with_recall
from earshot.operators.frames import create_literal_frame, union_with_label
from earshot.operators.models import export_users, select_valid_vectors, user_ids
from earshot.operators.tiles import explode_results
from earshot.session import run_concurrently
from earshot.settings import IMPLICIT_CONFIG, LIST_LENGTH, SEED, NUM_TREES
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_tables
from earshot.sources.vector_files import (
    decode_lines,
    read_lines,
    read_sized_vectors,
    read_vectors,
)

DIMS = IMPLICIT_CONFIG.rank


def parse_vector_lines(
    spark: SparkSession,
    data: DataLocation,
    *,
    dims: int = DIMS,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Parse the query and corpus vector files and quarantine invalid lines.

    Writes ``vectors`` and ``quarantine``, which keeps the raw text. Returns every line's status.
    """
    output = Output.of(spark, "parse_vector_lines", data, output_dir)
    lines_by_source = {
        source: read_lines(spark, data, f"{source}_lines")
        for source in ("query", "corpus")
    }
    lines = decode_lines(union_with_label("source", lines_by_source), dims)
    vectors = lines.filter("status = 'ok'").select("source", "line_no", "vector")
    vectors, invalid_lines = run_concurrently(
        spark,
        lambda: output.table("vectors", vectors, partition_by="source"),
        lambda: output.table(
            "quarantine", lines.filter("status != 'ok'").drop("vector")
        ),
    )
    valid_lines = vectors.selectExpr(
        "source", "line_no", "'ok' AS status", f"{dims} AS dims", "vector"
    )
    return valid_lines.unionByName(
        invalid_lines.drop("features"), allowMissingColumns=True
    )


def exact_search_one(
    spark: SparkSession,
    data: DataLocation,
    *,
    query: Sequence[float] | None = None,
    k: int = LIST_LENGTH,
    dims: int = DIMS,
) -> DataFrame:
    """Run an exact search for ``query``, defaulting to the first valid query line."""
    query_row = _build_single_query(spark, data, query, dims).first()
    if query_row is None:
        schema = "query_line bigint, pos int, corpus_line bigint, score double"
        return create_literal_frame(spark, [], schema)
    results = search_one(
        read_vectors(spark, data, "corpus_lines", dims), query_row.vector, k
    )
    query_line_col = F.lit(query_row.id).cast("bigint").alias("query_line")
    return results.select(query_line_col, "pos", F.expr("id AS corpus_line"), "score")


def exact_search_batch(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH, dims: int = DIMS
) -> DataFrame:
    """Run an exact search for every query, producing the ground truth for approximate search."""
    queries, index = run_concurrently(
        spark,
        lambda: read_sized_vectors(spark, data, "query_lines", dims),
        lambda: ExactIndex.build(
            *read_sized_vectors(spark, data, "corpus_lines", dims)
        ),
    )
    return index.search(queries.vectors, k, queries.at_most).selectExpr(
        "id AS query_line",
        "neighbors",
        "get(scores, 0) AS best_score",
        "try_element_at(scores, -1) AS last_score",
    )


def search_exported_vectors(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    dims: int = DIMS,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Export the stored user vectors to CSV, then find every user's nearest test users.

    This mirrors the handoff between model and search teams, where files are the only interface.
    """
    output = Output.of(spark, "search_exported_vectors", data, output_dir)
    factors, test = read_tables(spark, data, "user_factors", "plays_test")
    export_users(
        select_valid_vectors(factors, "user", "features", dims), user_ids(test), output
    )
    query_path = output.path("all_users.csv")
    corpus_path = output.path("test_users.csv")
    input_paths = {"query_lines": query_path, "corpus_lines": corpus_path}
    return exact_search_batch(spark, input_paths, k=k, dims=dims)


def forest_index_build(
    spark: SparkSession,
    data: DataLocation,
    *,
    n_trees: int = NUM_TREES,
    dims: int = DIMS,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Build and save a forest index of the corpus for searches with the same ``output_dir``.

    Returns one row per tree with its shard, leaf and vector counts and its min and max leaf size.
    """
    output = Output.of(spark, "forest_index_build", data, output_dir)
    leaves_by_tree = _load_or_build_forest(
        output, data, n_trees, dims, seed
    ).leaves.groupBy("tree")
    return leaves_by_tree.agg(
        F.expr("count(DISTINCT shard) AS n_shards"),
        F.expr("count(*) AS n_leaves"),
        F.expr("sum(size(slots)) AS n_vectors"),
        F.expr("min(size(slots)) AS smallest_leaf"),
        F.expr("max(size(slots)) AS largest_leaf"),
    )


def forest_search_batch(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    n_trees: int = NUM_TREES,
    dims: int = DIMS,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Run every query against the stored forest index, building it first if missing or stale."""
    output = Output.of(spark, "forest_search_batch", data, output_dir)
    queries, forest = run_concurrently(
        spark,
        lambda: read_sized_vectors(spark, data, "query_lines", dims),
        lambda: _load_or_build_forest(output, data, n_trees, dims, seed),
    )
    results = forest.search(queries.vectors, k, queries.at_most)
    return results.selectExpr(
        "id AS query_line", "neighbors", "get(scores, 0) AS best_score"
    )


def forest_search_one(
    spark: SparkSession,
    data: DataLocation,
    *,
    query: Sequence[float] | None = None,
    k: int = LIST_LENGTH,
    n_trees: int = NUM_TREES,
    dims: int = DIMS,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Run ``query`` against the stored forest index, defaulting to the first valid query line."""
    output = Output.of(spark, "forest_search_one", data, output_dir)
    query_df = _build_single_query(spark, data, query, dims)
    results = _load_or_build_forest(output, data, n_trees, dims, seed).search(
        query_df, k, n_queries=1
    )
    return explode_results(results, "query_line", "corpus_line")


def forest_recall_per_query(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    n_trees: int = NUM_TREES,
    dims: int = DIMS,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Compute per-query recall of forest search against exact search to find low-recall queries."""
    output = Output.of(spark, "forest_recall_per_query", data, output_dir)
    queries, forest = run_concurrently(
        spark,
        lambda: read_sized_vectors(spark, data, "query_lines", dims),
        lambda: _load_or_build_forest(output, data, n_trees, dims, seed),
    )
    exact_index = ExactIndex.build(forest.vectors, forest.n_vectors)
    queries_with_thresholds = stage(
        with_score_thresholds(exact_index.search(queries.vectors, k, queries.at_most))
    )
    results = with_recall(forest.search(queries_with_thresholds, k, queries.at_most))
    return results.selectExpr("id AS query_line", "size(scores) AS n_found", "recall")


def _build_single_query(
    spark: SparkSession, data: DataLocation, query: Sequence[float] | None, dims: int
) -> DataFrame:
    if query is None:
        return read_vectors(spark, data, "query_lines", dims).orderBy("id").limit(1)
    if len(query) != dims:
        raise ValueError(
            f"the query has {len(query)} numbers, but the corpus is read with {dims}"
        )
    return create_literal_frame(
        spark, [(None, list(query))], "id bigint, vector array<double>"
    )


def _load_or_build_forest(
    output: Output, data: DataLocation, n_trees: int, dims: int, seed: int
) -> Forest:
    forest_output = output.child("forest")
    fingerprint = output.fingerprint(data, ["corpus_lines"], dims, seed)
    stored_forest = Forest.load(forest_output)
    if (
        stored_forest
        and stored_forest.origin == fingerprint
        and stored_forest.n_trees >= n_trees
    ):
        return stored_forest.first_trees(n_trees)
    corpus = read_vectors(output.spark, data, "corpus_lines", dims)
    return Forest.build(corpus, forest_output, n_trees, seed, fingerprint)
