"""Approximate maximum inner product search using a persisted forest of random trees.

All trees share a top-level partitioning, which splits the corpus into task-sized shards of similar
vectors. Each tree then splits every shard into small leaves in its own way. The same pruning rule
applies at both levels: a shard or leaf is probed while its estimated best score exceeds the query's
current k-th score. Easy queries therefore probe little, and hard ones as much as they need. More
trees give a query a better partitioning of each shard. Recall depends mostly on the rule's margin,
which by default grows with the number of trees.

Queries, corpus and results use the same schemas as :mod:`earshot.operators.exact_search`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import list_sizes, rows_to_lists, to_lists, to_matrix
from earshot.functions.measures import score_recall
from earshot.functions.top_k import Matches
from earshot.functions.trees import LeafIndex, Tree, build_tree
from earshot.operators.tiles import (
    answers,
    build_empty_results,
    build_initial_probes,
    extract_query_vectors,
    search_tiles,
)
from earshot.operators.trunk import BlockSummary, partition_into_blocks
from earshot.operators.waves import search_in_waves
from earshot.session import get_task_slots
from earshot.settings import SEED, NUM_TREES
from earshot.sources.outputs import Output
from earshot.sources.staging import staging_scope

LEAF_ROWS = 256

# A shard has far more vectors than a leaf, so its maximum score lies further above its mean.
_SHARD_STDDEVS = 2.0
_LEAF_ARRAY_COLUMNS = ("centroid", "deviations", "slots")
_LEAF_SCHEMA = (
    "shard int, tree int, leaf int, "
    "centroid array<float>, deviations array<float>, slots array<int>"
)


@dataclass(frozen=True)
class Forest:
    """A persisted index, partitioned by shard.

    ``vectors`` holds one copy of the corpus, with each row's ``shard``. ``leaves`` has one row per
    ``shard``, ``tree`` and ``leaf``, with its ``centroid``, the ``deviations`` from it and its
    ``slots``. A slot is a vector's position within its shard when sorted by id.
    """

    vectors: DataFrame
    leaves: DataFrame
    outline: BlockSummary
    n_vectors: int
    n_trees: int
    origin: str | None

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        output: Output,
        n_trees: int = NUM_TREES,
        seed: int = SEED,
        origin: str | None = None,
    ) -> Forest:
        """Build a forest and write it to ``output``, overwriting any existing one.

        ``origin`` is stored as metadata so callers can later identify the source data.
        """
        if n_trees < 1:
            raise ValueError(f"a forest needs at least one tree, not {n_trees}")
        n_vectors = corpus.count()
        with staging_scope():
            partitioned, summary = partition_into_blocks(corpus, n_vectors)
            vectors = _write_vectors(
                output, partitioned.withColumnRenamed("block", "shard"), n_vectors
            )
        leaves = _build_leaves(vectors, summary.n_blocks, n_trees, seed)
        return cls(vectors, leaves, summary, n_vectors, n_trees, origin)._complete(
            output
        )

    @classmethod
    def load(cls, output: Output) -> Forest | None:
        """Load the forest :meth:`build` wrote to ``output``; return None if missing or incomplete."""
        if "outline" not in (metadata := output.noted("forest") or {}):
            return None
        metadata["outline"] = BlockSummary(*metadata["outline"])
        return cls(output.read("vectors"), output.read("leaves"), **metadata)

    def save(self, output: Output) -> Forest:
        """Write a copy to ``output``, overwriting any existing forest, and return the copy."""
        vectors = _write_vectors(output, self.vectors, self.n_vectors)
        return replace(self, vectors=vectors)._complete(output)

    def first_trees(self, n_trees: int) -> Forest:
        """Return the first ``n_trees`` trees, identical to a smaller forest with the same seed."""
        if not 1 <= n_trees <= self.n_trees:
            raise ValueError(f"cannot take {n_trees} of {self.n_trees} trees")
        return replace(
            self, leaves=self.leaves.filter(f"tree < {n_trees}"), n_trees=n_trees
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_queries: int | None = None,
        margin: float | None = None,
    ) -> DataFrame:
        """Return exactly ``k`` distinct neighbors per query (all if fewer), ranked by exact score.

        Pass an upper bound ``n_queries`` to skip the count. A larger ``margin`` improves recall but
        is slower; the default is :func:`leaf_stddevs` of the number of trees.
        """
        if not self.n_vectors:
            return answers(
                build_empty_results(build_initial_probes(queries), self.vectors)
            )
        # Pad with empty arrays: Spark takes quadratic time to convert a run of null arrays to Arrow.
        vectors = self.vectors.withColumns(
            dict.fromkeys(_LEAF_ARRAY_COLUMNS, F.array())
        )
        leaves = self.leaves.withColumn("vector", F.array())
        combined = vectors.unionByName(leaves, allowMissingColumns=True)
        shards = combined.withColumnRenamed("shard", "block")
        n_stddevs = leaf_stddevs(self.n_trees) if margin is None else margin

        def probe_shards(probes: DataFrame, counts: dict[int, int]) -> DataFrame:
            return search_tiles(
                probes, shards, counts, k, partial(_load_shard, k, n_stddevs)
            )

        return search_in_waves(
            queries,
            self.vectors,
            self.outline,
            k,
            probe_shards,
            n_queries,
            n_stddevs + _SHARD_STDDEVS,
        )

    def _complete(self, output: Output) -> Forest:
        leaves = output.table(
            "leaves", self.leaves, "shard" if self.n_vectors else None
        )
        metadata_fields = ("outline", "n_vectors", "n_trees", "origin")
        output.note("forest", {name: getattr(self, name) for name in metadata_fields})
        return replace(self, leaves=leaves)


def leaf_stddevs(n_trees: int) -> float:
    """Estimate how many standard deviations a leaf's best score lies above its centroid's score."""
    return 1.2 + 0.5 * log(n_trees)


def with_score_thresholds(exact_results: DataFrame) -> DataFrame:
    """Replace each query's exact results with ``bar``, the minimum score needed for its top k."""
    return exact_results.selectExpr(
        "* EXCEPT (neighbors, scores)", "try_element_at(scores, -1) AS bar"
    )


def with_recall(results: DataFrame) -> DataFrame:
    """Add ``recall``, the fraction of scores that reach ``bar`` from :func:`with_score_thresholds`."""
    return results.withColumn("recall", score_recall("scores", "bar"))


def _write_vectors(output: Output, vectors: DataFrame, n_vectors: int) -> DataFrame:
    # Clearing the metadata marks the forest incomplete, so an interrupted write cannot mix versions.
    output.note("forest", {})
    # An empty partitioned table cannot be read back, so write it unpartitioned.
    return output.table("vectors", vectors, "shard" if n_vectors else None)


def _build_leaves(
    vectors: DataFrame, n_shards: int, n_trees: int, seed: int
) -> DataFrame:
    """Build all trees for each shard, spreading them across tasks when there are few shards."""
    tasks_per_shard = max(
        1, min(n_trees, get_task_slots(vectors.sparkSession) // n_shards)
    )

    def build_trees(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        shard, task_index = divmod(key[0].as_py(), tasks_per_shard)
        block = to_matrix(rows.sort_by("id")["vector"])
        tree_ids = range(task_index, n_trees, tasks_per_shard)
        return pa.concat_tables(
            _leaf_table(block, shard, tree_id, seed) for tree_id in tree_ids
        )

    task_expr = f"explode(sequence(shard * {tasks_per_shard}, (shard + 1) * {tasks_per_shard} - 1)) AS task"
    replicated = vectors.selectExpr(task_expr, "id", "vector").repartitionById(
        n_shards * tasks_per_shard, "task"
    )
    return replicated.groupBy("task").applyInArrow(build_trees, _LEAF_SCHEMA)


def _leaf_table(block: np.ndarray, shard: int, tree_id: int, seed: int) -> pa.Table:
    depth = ((len(block) - 1) // LEAF_ROWS).bit_length()
    tree = build_tree(
        block, depth, np.random.default_rng([seed % 2**64, shard, tree_id])
    )
    centroids, deviations = tree.moments(block)
    leaf_ids = np.arange(len(tree.sizes), dtype=np.int32)
    return pa.table(
        {
            "shard": np.full_like(leaf_ids, shard),
            "tree": np.full_like(leaf_ids, tree_id),
            "leaf": leaf_ids,
            "centroid": rows_to_lists(centroids.astype(np.float32)),
            "deviations": rows_to_lists(deviations.astype(np.float32)),
            "slots": to_lists(tree.rows.astype(np.int32), tree.sizes),
        }
    )


def _load_shard(
    k: int, spreads: float, shard: pa.Table
) -> tuple[pa.Array, Callable[[pa.RecordBatch], Matches]]:
    vector_rows = (
        shard.select(["id", "vector"]).filter(shard["leaf"].is_null()).sort_by("id")
    )
    leaf_rows = shard.filter(shard["leaf"].is_valid())
    leaf_rows = leaf_rows.sort_by([("tree", "ascending"), ("leaf", "ascending")])
    trees = Tree(
        pc.list_flatten(leaf_rows["slots"]).to_numpy(), list_sizes(leaf_rows["slots"])
    )
    moments = to_matrix(leaf_rows["centroid"]), to_matrix(leaf_rows["deviations"])
    leaf_index = LeafIndex(to_matrix(vector_rows["vector"]), trees, *moments)

    def search(probes: pa.RecordBatch) -> Matches:
        return leaf_index.search(
            extract_query_vectors(probes), probes["floor"].to_numpy(), k, spreads
        )

    return vector_rows["id"].combine_chunks(), search
