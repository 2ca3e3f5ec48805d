"""Exact top-k inner product search over an inverted index, with MaxScore pruning.

A vector is a map from terms to integer weights. Once a query has ``k`` results, the terms whose
combined upper bounds cannot beat the k-th score become non-essential. Only the posting lists of
essential terms are traversed; the rest are probed for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import list_sizes
from earshot.llm.texts import group_indices, run_offsets
from earshot.operators.frames import row_counts
from earshot.session import ceil_div, get_task_slots
from earshot.sources.staging import stage

_HIT_SCHEMA = "query_id bigint, id bigint, score bigint"
_MIN_SCORE = -(2**63)
_FIRST_SEGMENT_ROWS = 256
_SEGMENT_GROWTH = 8


def quantize(vector: str, scale: int) -> Column:
    """Quantize a float array into a map from each index to ``floor(scale * component)``.

    Returns null if the array is null or contains a null or non-finite component.
    """
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(
        all_finite,
        F.map_from_arrays(F.transform(vector, lambda _, term: term), weights),
    )


def top_k_by_max_score(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    shard_rows: int = 1 << 14,
) -> DataFrame:
    """Return up to ``k`` corpus vectors with the largest inner product for each query.

    Both DataFrames have an integer ``id`` and ``weights``, a map from integer terms to signed
    integers; a missing term or a null weight counts as 0. ``skip_own`` excludes the vector with the
    same id as the query. Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    The corpus is hash-partitioned into shards and the queries into blocks, each of about
    ``shard_rows`` rows. Every block is searched against every shard and the results are merged.

    Ties are broken by the smaller id. Rows with a null id or null weights are dropped, and an empty
    map scores 0. Rows are deduplicated by id, keeping the one whose terms and weights sort first.
    The result is empty if either input is empty. Other columns are ignored. Weights large enough to
    risk overflowing a 64-bit score raise an error instead of wrapping around.
    """
    if min(k, shard_rows) < 1:
        raise ValueError("k and shard_rows must be at least 1")
    queries, corpus = stage(_deduplicate_by_id(queries)), stage(
        _deduplicate_by_id(corpus)
    )
    n_blocks, n_shards = (
        max(1, ceil_div(n, shard_rows)) for n in row_counts(queries, corpus)
    )
    n_tasks = max(n_blocks * n_shards, 2 * get_task_slots(corpus.sparkSession))

    def grid_partition(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_col, F.expr(f"int(pmod(xxhash64(id), {n_buckets}))")
        )
        replicated = bucketed.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
        )
        return replicated.repartition(n_tasks, "block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        segments = list(_build_segments(shard.sort_by("id")))
        hits = [np.empty((3, 0), np.int64)]
        for query in (
            row for batch in block.to_batches(256) for row in batch.to_pylist()
        ):
            terms = dict(zip(query["terms"], query["weights"]))
            ids, scores = _shard_top_k(
                segments, terms, k, query["id"] if skip_own else None
            )
            hits.append(np.stack([np.full_like(ids, query["id"]), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])

    blocks = grid_partition(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "block", "shard"
    )
    shards = grid_partition(corpus, "shard", n_shards, "block", n_blocks).groupBy(
        "block", "shard"
    )
    hits = blocks.cogroup(shards).applyInArrow(search_shard, _HIT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class Postings(NamedTuple):
    """A term's posting list in a segment: row indices, weights, and weight bounds that include 0.

    A list that covers most of its segment is stored densely, so lookups need no binary search.
    """

    rows: np.ndarray | slice
    weights: np.ndarray
    lowest: int
    highest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> Postings:
        """Build a posting list from ascending ``rows`` of a segment with ``n_rows`` vectors."""
        bounds = int(weights.min(initial=0)), int(weights.max(initial=0))
        if 2 * len(rows) < n_rows:
            return cls(rows, weights, *bounds)
        dense_weights = np.zeros(n_rows, np.int64)
        dense_weights[rows] = weights
        return cls(slice(None), dense_weights, *bounds)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows``, returning 0 for rows without the term."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        positions = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class Segment:
    """An inverted index over a batch of vectors."""

    def __init__(self, vectors: pa.Table) -> None:
        self.ids = vectors["id"].to_numpy()
        terms = vectors["terms"].combine_chunks().flatten().to_numpy()
        weights = vectors["weights"].combine_chunks().flatten().fill_null(0).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = group_indices(list_sizes(vectors["terms"]))
        self.lists = {
            int(terms[group[0]]): Postings.of(
                rows[group], weights[group], len(self.ids)
            )
            for group in np.split(order, run_offsets(terms[order]))[1:-1]
        }

    def above(
        self, query: dict[int, int], threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors whose score exceeds ``threshold``."""
        terms = [
            (w, self.lists[term])
            for term, w in query.items()
            if w and term in self.lists
        ]
        if (
            sum(
                abs(w) * max(-postings.lowest, postings.highest)
                for w, postings in terms
            )
            >= 2**63
        ):
            raise OverflowError("the weights are too large for a score of 64 bits")
        terms.sort(key=_term_upper_bound)
        prefix_bounds = list(accumulate(map(_term_upper_bound, terms), initial=0))
        n_nonessential = sum(bound <= threshold for bound in prefix_bounds[1:])

        scores = np.zeros(len(self.ids), np.int64)
        for weight, essential in terms[n_nonessential:]:
            scores[essential.rows] += weight * essential.weights
        rows = np.flatnonzero(scores > threshold - prefix_bounds[n_nonessential])
        scores = scores[rows]

        for index in reversed(range(n_nonessential)):
            if not len(rows):
                break
            weight, nonessential = terms[index]
            scores += weight * nonessential.probe(rows)
            competitive = np.flatnonzero(scores > threshold - prefix_bounds[index])
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


def _term_upper_bound(term: tuple[int, Postings]) -> int:
    weight, postings = term
    return weight * (postings.highest if weight > 0 else postings.lowest)


def _build_segments(shard: pa.Table) -> Iterator[Segment]:
    """Yield geometrically growing segments, starting small to set an initial threshold."""
    offset, size = 0, _FIRST_SEGMENT_ROWS
    while offset < shard.num_rows:
        yield Segment(shard.slice(offset, size))
        offset = offset + size
        size = size * _SEGMENT_GROWTH


def _shard_top_k(
    segments: list[Segment], query: dict[int, int], k: int, excluded_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    # Ids increase across segments, so a later vector must strictly exceed the k-th score.
    ids = scores = np.empty(0, np.int64)
    for segment in segments:
        threshold = int(scores[-1]) if len(scores) == k else _MIN_SCORE
        new_ids, new_scores = segment.above(query, threshold)
        eligible = new_ids != excluded_id
        ids = np.append(ids, new_ids[eligible])
        scores = np.append(scores, new_scores[eligible])
        top_k = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[top_k], scores[top_k]
    return ids, scores


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter("id IS NOT NULL AND weights IS NOT NULL").selectExpr(
        "bigint(id) AS id",
        "cast(map_keys(weights) AS array<bigint>) AS terms",
        "cast(map_values(weights) AS array<bigint>) AS weights",
    )
    min_vector = F.expr("min(struct(terms, weights)) AS vector")
    return valid_vectors.groupBy("id").agg(min_vector).select("id", "vector.*")
