"""Exact maximum inner product search.

Queries and corpus are DataFrames with a unique ``id`` of any sortable type and a finite ``vector``.
The result adds two columns to each query row: its ``neighbors``, ordered by descending score with
ties broken by ascending id, and their ``scores``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import isfinite

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import list_sizes, to_lists, to_matrix
from earshot.functions.top_k import Matches, top_k_matches, sure_scores
from earshot.functions.vectors import array_literal, dot, norm
from earshot.operators.frames import top_n_rows, row_counts
from earshot.operators.skew import collect_distinct_values, skew_join
from earshot.operators.tiles import extract_query_vectors, search_tiles
from earshot.operators.trunk import BlockSummary, partition_into_blocks
from earshot.operators.waves import search_in_waves
from earshot.sources.staging import stage

# Number of high-norm vectors sent to the queries to detect those that need only one block.
_PILOT_ROWS = 1 << 13


def exact_search(
    queries: DataFrame, corpus: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return each query's top ``k``, omitting the (``id``, ``neighbor``) pairs in ``excluded``."""
    n_queries, corpus_size = row_counts(queries, corpus)
    return ExactIndex.build(corpus, corpus_size).search(queries, k, n_queries, excluded)


def search_one(corpus: DataFrame, query: Sequence[float], k: int) -> DataFrame:
    """Return the top ``k`` corpus rows for one query vector, with their ``pos`` and ``score``."""
    if not len(query) or not all(map(isfinite, query)):
        raise ValueError("a query must consist of finite numbers")
    scored = corpus.selectExpr(
        "*", f"{array_literal(map(float, query), 'double')} AS query"
    )
    scored = scored.withColumn("score", dot("vector", "query", len(query))).drop(
        "query"
    )
    return top_n_rows(scored, [F.desc("score"), "id"], k)


@dataclass(frozen=True)
class ExactIndex:
    """A corpus partitioned into bounded-size blocks of vectors with similar norm and direction.

    A query probes only the blocks whose norms and directions could still reach its k-th score
    (Teflioudi, Gemulla and Mykytiuk, 2015). Results match a brute-force search. Pruning improves
    the more the norms vary or the directions cluster.
    """

    rows: DataFrame
    outline: BlockSummary

    @classmethod
    def build(cls, corpus: DataFrame, size: int | None = None) -> ExactIndex:
        """Partition a corpus into blocks. Pass an upper bound on its ``size`` to skip the count."""
        return cls(
            *partition_into_blocks(corpus, corpus.count() if size is None else size)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_queries: int | None = None,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Search as in :func:`exact_search`. Pass an upper bound ``n_queries`` to skip the count."""
        lower_bound_fn = None
        if excluded is not None:
            excluded = self._exclusion_sets(excluded.select("id", "neighbor"))
        elif self.outline.n_blocks > 1:
            lower_bound_fn = partial(sure_scores, block=self._pilots, k=k)
        probe_blocks = partial(self._visit, k=k, excluded=excluded)
        return search_in_waves(
            queries,
            self.rows,
            self.outline,
            k,
            probe_blocks,
            n_queries,
            sure_scores=lower_bound_fn,
        )

    @cached_property
    def _pilots(self) -> np.ndarray:
        """The first block's highest-norm vectors, which give a lower bound on the top-k scores."""
        by_norm = self.rows.filter("block = 0").orderBy(norm("vector").desc(), "id")
        return to_matrix(by_norm.limit(_PILOT_ROWS).toArrow()["vector"])

    def _exclusion_sets(self, pairs: DataFrame) -> DataFrame:
        """Collect excluded ids per query and block, so each set is bounded by the block size."""
        with_block = skew_join(
            pairs, self.rows.selectExpr("id AS neighbor", "block"), "neighbor"
        )
        if self.outline.n_blocks == 1:
            return collect_distinct_values(
                with_block.drop("block"), "neighbor", "excluded", like=pairs
            )
        return stage(
            collect_distinct_values(with_block, "neighbor", "excluded", like=pairs)
        )

    def _visit(
        self,
        probes: DataFrame,
        counts: dict[int, int],
        k: int,
        excluded: DataFrame | None,
    ) -> DataFrame:
        if excluded is not None:
            # Force a sort-merge join: Spark underestimates array sizes and would broadcast huge sets.
            probes = probes.join(excluded.hint("merge"), excluded.columns[:-1], "left")
            probes = probes.withColumn(
                "excluded", F.expr("coalesce(excluded, array())")
            )
        return search_tiles(probes, self.rows, counts, k, partial(_load_block, k))


def _load_block(
    k: int, block: pa.Table
) -> tuple[pa.Array, Callable[[pa.RecordBatch], Matches]]:
    block = block.sort_by("id")
    ids = block["id"].combine_chunks()
    vectors = to_matrix(block["vector"])

    def search(probes: pa.RecordBatch) -> Matches:
        excluded = None
        if "excluded" in probes.column_names:
            excluded_indices = pc.index_in(pc.list_flatten(probes["excluded"]), ids)
            excluded = to_lists(excluded_indices, list_sizes(probes["excluded"]))
        min_scores = probes["floor"].to_numpy()
        return top_k_matches(
            extract_query_vectors(probes), vectors, k, excluded, min_scores
        )

    return ids, search
