"""Top-k search that probes corpus blocks in waves, in descending order of their score bounds.

A query's k-th best score so far is its pruning threshold (``floor``). It only probes blocks whose
upper bound meets the threshold, and each wave raises it before the next, larger wave is planned.

A long result list is much larger than its query, so the waves keep only a few of its scores and a
reference to its block (``leads``). Results are fetched once, when the threshold is final. Most are
usually in the query's top-ranked, or primary, block (``home``). The others are sent there with the
query, and the final list is built by the task that returns it to the caller. Regardless of the
number of waves, a query shuffles at most about ``k`` results, and none if all are in that block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import to_lists, to_matrix
from earshot.operators.frames import union_all
from earshot.operators.tiles import (
    answers,
    bringing_lists,
    build_empty_results,
    build_initial_probes,
    merge_lists,
    visit_counts,
    merge_prior_results,
)
from earshot.operators.trunk import BlockSummary
from earshot.session import ceil_div, get_task_slots
from earshot.sources.staging import stage

_WAVE_GROWTH_FACTOR = 4
# Number of evenly spaced scores kept from a full list: for the primary block, and for other blocks.
_MARKS = 8
_NUM_SAMPLES = 64
# Storing a list this short inline takes less space than resending its query to fetch it.
_SHORT_LIST = 4
_NO_THRESHOLD_SQL = "double('-inf')"
_BOUNDS_PER_BATCH = 1 << 20
_RESULTS_PER_TASK = 1 << 22

# Takes probes with a ``floor`` and the maximum probe count per block. Returns a list per probe.
ProbeFunction = Callable[[DataFrame, dict[int, int]], DataFrame]
# Takes query vectors. Returns a lower bound on the scores in each query's final results.
LowerBoundFunction = Callable[[np.ndarray], np.ndarray]


def search_in_waves(
    queries: DataFrame,
    corpus: DataFrame,
    summary: BlockSummary,
    k: int,
    probe_fn: ProbeFunction,
    n_queries: int | None = None,
    spreads: float | None = None,
    sure_scores: LowerBoundFunction | None = None,
) -> DataFrame:
    """Return each query's top ``k`` results from ``probe_fn`` over the blocks that are not pruned.

    See :meth:`BlockSummary.bounds` for ``spreads``. An upper bound ``n_queries`` avoids a count.
    A query skips the waves if only its primary block can meet its lower bound from ``sure_scores``.
    """
    if k < 1:
        raise ValueError(f"the number of results must be positive, not {k}")
    probes = _with_default_threshold(build_initial_probes(queries))
    if summary.n_blocks == 1:
        return answers(
            probe_fn(probes, {0: queries.count() if n_queries is None else n_queries})
        )

    assigned = probes.withColumn(
        "home", _select_primary_block(summary, spreads, sure_scores)
    )
    primary_probes = stage(assigned.select("home.block", "id", "query", "home.rival"))
    resolved = primary_probes.filter("rival IS NULL")
    unresolved = primary_probes.filter("rival IS NOT NULL")
    unresolved_counts = visit_counts(unresolved)
    if not (
        primary_counts := Counter(visit_counts(resolved)) + Counter(unresolved_counts)
    ):
        return answers(build_empty_results(primary_probes, corpus))

    search = _WaveSearch(corpus, summary, k, probe_fn, spreads)
    # Stage before selecting the next blocks, or a task would need a Python worker for each step.
    primary_scores = stage(search.scout(unresolved, unresolved_counts))
    candidates = search.explore(primary_scores.filter("marks IS NOT NULL"))
    fetched = search.fetch(candidates.filter("size(leads) > 0"))

    primary_only = [
        build_empty_results(resolved, corpus),
        build_empty_results(primary_scores.filter("marks IS NULL"), corpus),
        build_empty_results(candidates.filter("size(leads) = 0"), corpus),
    ]
    final_probes = bringing_lists(
        union_all([*primary_only, fetched.filter("block IS NOT NULL")])
    )
    merged = merge_prior_results(
        probe_fn(_with_default_threshold(final_probes), primary_counts), k
    )
    return answers(merged).unionByName(answers(fetched.filter("block IS NULL")))


@dataclass(frozen=True)
class _WaveSearch:
    """The steps of a search. Between steps, a query has one row with its primary ``block``."""

    corpus: DataFrame
    outline: BlockSummary
    k: int
    visit: ProbeFunction
    spreads: float | None

    @property
    def places(self) -> list[int]:
        """The 1-based result positions of the scores kept in ``marks``."""
        return sorted({ceil_div(self.k * i, _MARKS) for i in range(1, _MARKS + 1)})

    @property
    def n_samples(self) -> int:
        """The number of scores sampled from a full result list."""
        return min(self.k, _NUM_SAMPLES)

    def scout(self, probes: DataFrame, counts: dict[int, int]) -> DataFrame:
        """Sample primary block scores into ``marks``, or null if ``rival`` cannot improve on them.

        The results of an all-zero query are final once it has found the lowest ids.
        """
        query_sql = "struct(query.vector AS vector, query AS asked, rival) AS query"
        results = self.visit(
            _with_default_threshold(probes.selectExpr("block", "id", query_sql)), counts
        )
        sampled_scores = [
            F.expr(_build_score_at_sql("scores", position)) for position in self.places
        ]
        is_zero_vector = F.expr("forall(query.vector, x -> x = 0)")
        wins_tiebreak = is_zero_vector & (
            F.get("neighbors", self.k - 1) <= self.outline.low_id
        )
        is_done = wins_tiebreak | (F.col("query.rival") < sampled_scores[-1])
        pending_scores = F.when(is_done, None).otherwise(F.array(*sampled_scores))
        return results.select(
            "block", "id", F.expr("query.asked AS query"), pending_scores.alias("marks")
        )

    def explore(self, primary_scores: DataFrame) -> DataFrame:
        """Add each query's final threshold (``floor``) and candidate blocks (``leads``).

        Candidates have results that meet the query's ``cut``. It is only set if the primary block
        alone fills the list, so the list stays full even if a repeated approximate probe finds less.
        """
        inline_fields = (
            f"neighbors: array<{dict(self.corpus.dtypes)['id']}>, scores: array<double>"
        )
        candidate_type = (
            f"struct<block: int, floor: double, best: double, {inline_fields}>"
        )
        state = primary_scores.selectExpr(
            "*",
            "array_repeat(0D, 0) AS samples",
            f"CAST(array() AS array<{candidate_type}>) AS leads",
        )
        cutoff_sql = (
            f"if(array_min(marks) > {_NO_THRESHOLD_SQL}, floor, {_NO_THRESHOLD_SQL})"
        )
        finished = []
        ranks = range(1, 1 + _WAVE_GROWTH_FACTOR)
        while True:
            planned = stage(
                state.withColumn("floor", self._floor())
                .withColumn("cut", F.expr(cutoff_sql))
                .withColumn("leads", F.expr("filter(leads, x -> x.best >= cut)"))
                .withColumn(
                    "next", _select_next_blocks(self.outline, self.spreads, ranks)
                )
            )
            finished.append(planned.filter("size(next) = 0"))
            query_sql = "struct(query.vector AS vector, floor) AS query"
            probes = planned.selectExpr(
                "explode(next) AS block", "id", query_sql, "floor"
            )
            if not (counts := visit_counts(probes)):
                return union_all(finished)
            active = planned.filter("size(next) > 0").select(state.columns)
            state = self._noted(active, self.visit(probes, counts))
            ranks = range(ranks.stop, ranks.stop + _WAVE_GROWTH_FACTOR * len(ranks))

    def fetch(self, state: DataFrame) -> DataFrame:
        """Merge each query's candidate results into one list, with the ``block`` still to be probed.

        If the primary block holds less than half of the results, they are fetched with the others,
        which is cheaper than reshuffling those. The list is then complete and ``block`` is null.
        """
        if not (n_queries := state.count()):
            return build_empty_results(state, self.corpus)
        median_idx = (len(self.places) - 1) // 2
        defer_primary = (
            f"marks[{median_idx}] >= floor OR forall(leads, x -> x.scores IS NOT NULL)"
        )
        candidates = state.selectExpr("*", "explode(leads) AS lead")
        # A higher threshold than before would make an approximate probe stop early and miss results.
        thresholds = (
            ("floor", "floor")
            if self.spreads is None
            else ("lead.floor", _NO_THRESHOLD_SQL)
        )
        query_sql = "struct(query.vector AS vector, cut) AS query"
        secondary = candidates.filter("lead.scores IS NULL").selectExpr(
            "lead.block", "id", query_sql, thresholds[0]
        )
        primary = state.filter(f"NOT ({defer_primary})").selectExpr(
            "block", "id", query_sql, thresholds[1]
        )
        probes = secondary.union(primary)

        n_kept_sql = "size(filter(scores, x -> x >= query.cut)) AS n_kept"
        slice_exprs = (
            f"slice({name}, 1, n_kept) AS {name}" for name in ("neighbors", "scores")
        )
        probe_results = self.visit(probes, visit_counts(probes)).selectExpr(
            "*", n_kept_sql
        )
        inline_results = candidates.filter("lead.scores IS NOT NULL")
        results = probe_results.selectExpr("block", "id", *slice_exprs).union(
            inline_results.select("lead.block", "id", "lead.neighbors", "lead.scores")
        )
        queries = build_empty_results(
            state, self.corpus, f"if({defer_primary}, block, NULL) AS home"
        )
        n_partitions = max(
            get_task_slots(queries.sparkSession),
            n_queries * self.k // _RESULTS_PER_TASK,
        )
        partials = queries.unionByName(results, allowMissingColumns=True).repartition(
            n_partitions, "id"
        )
        merged = merge_lists(partials, self.outline.n_blocks, self.k)
        return merged.selectExpr("home AS block", "id", "query", "neighbors", "scores")

    def _noted(self, active: DataFrame, results: DataFrame) -> DataFrame:
        """Record each result list's block in ``leads`` and evenly spaced scores in ``samples``."""
        n, k = self.n_samples, self.k
        inline_sql = ", ".join(
            f"if(size(scores) <= {_SHORT_LIST}, {name}, NULL) AS {name}"
            for name in ("neighbors", "scores")
        )
        updates = results.filter("size(scores) > 0").selectExpr(
            "id",
            f"filter(scores, (x, i) -> (i + 1) * {n}L DIV {k} > i * {n}L DIV {k}) AS samples",
            f"array(struct(block, query.floor AS floor, scores[0] AS best, {inline_sql})) AS leads",
        )
        by_query = active.unionByName(updates, allowMissingColumns=True).groupBy("id")
        return by_query.agg(
            *(
                F.any_value(name, True).alias(name)
                for name in ("block", "query", "marks")
            ),
            F.expr(
                f"slice(sort_array(flatten(collect_list(samples)), false), 1, {n}) AS samples"
            ),
            F.expr("flatten(collect_list(leads)) AS leads"),
        )

    def _floor(self) -> Column:
        """Compute a lower bound on the k-th best score from primary and secondary block samples."""
        primary = ["double('inf')", *(f"marks[{i}]" for i in range(len(self.places)))]
        remaining = (self.k - position for position in [0, *self.places[:-1]])
        secondary = (
            _build_score_at_sql("samples", ceil_div(n * self.n_samples, self.k))
            for n in remaining
        )
        lower_bounds = (
            f"least({left}, {right})" for left, right in zip(primary, secondary)
        )
        return F.expr(f"greatest({', '.join(lower_bounds)}, {primary[-1]})")


def _with_default_threshold(probes: DataFrame) -> DataFrame:
    return probes.selectExpr("*", f"{_NO_THRESHOLD_SQL} AS floor")


def _build_score_at_sql(scores_col: str, position: int) -> str:
    return f"coalesce(get({scores_col}, {position - 1}), {_NO_THRESHOLD_SQL})"


def _select_primary_block(
    summary: BlockSummary, spreads: float | None, sure_scores: LowerBoundFunction | None
) -> Column:
    """Select the ``block`` with the highest bound, and the next bound as ``rival`` unless pruned."""
    compute_bounds = _make_block_bounds_fn(summary, spreads)

    @F.arrow_udf("struct<block: int, rival: double>")
    def select_block(vectors: pa.Array) -> pa.Array:
        selected = []
        for _, queries, bounds in compute_bounds(vectors):
            blocks = pa.array(bounds.argmax(axis=1), pa.int32())
            second_best = np.partition(bounds, -2, axis=1)[:, -2]
            next_bounds = pa.array(
                second_best,
                mask=second_best < sure_scores(queries) if sure_scores else None,
            )
            selected.append(
                pa.StructArray.from_arrays([blocks, next_bounds], ["block", "rival"])
            )
        return pa.concat_arrays(selected)

    return select_block("query.vector")


def _select_next_blocks(
    summary: BlockSummary, spreads: float | None, ranks: range
) -> Column:
    """Rank blocks by bound and select those in ``ranks`` that meet the query's ``floor``."""
    compute_bounds = _make_block_bounds_fn(summary, spreads)

    @F.arrow_udf("array<int>")
    def select_blocks(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        selected = []
        for chunk, _, bounds in compute_bounds(vectors):
            blocks = np.argsort(-bounds, axis=1, kind="stable")[
                :, ranks.start : ranks.stop
            ]
            is_candidate = (
                np.take_along_axis(bounds, blocks, axis=1)
                >= thresholds[chunk].to_numpy()[:, None]
            )
            selected.append(
                to_lists(
                    blocks[is_candidate].astype(np.int32), is_candidate.sum(axis=1)
                )
            )
        return pa.concat_arrays(selected)

    return select_blocks("query.vector", "floor")


def _make_block_bounds_fn(
    summary: BlockSummary, spreads: float | None
) -> Callable[[pa.Array], Iterator[tuple[slice, np.ndarray, np.ndarray]]]:
    """Return a function that yields the slice, vectors and per-block bounds of each query chunk."""
    region_bounds_fn, (n_blocks, region_blocks, *_) = summary.bounds(spreads), summary
    chunk_size = _BOUNDS_PER_BATCH // (len(summary.balls) + n_blocks) + 1

    def iter_bounds(
        vectors: pa.Array,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for start in range(0, len(vectors), chunk_size):
            chunk = slice(start, start + chunk_size)
            queries = to_matrix(vectors[chunk])
            yield chunk, queries, np.repeat(
                region_bounds_fn(queries), region_blocks, axis=1
            )[:, :n_blocks]

    return iter_bounds
