"""Work partitioning shared by exact and approximate search.

The corpus is split into blocks of bounded size, and each query probes a subset of them. A tile is
one block plus a subset of its probes. Each task loads a block, streams the probes through it and
emits one top-k list per probe, so individual query-vector pairs are never materialized as rows.

A probe has a ``block``, the query's ``id``, and the full query row as ``query``. That row is passed
through with its results, which avoids shuffling the long result arrays to join it back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from earshot.functions.arrays import from_bytes, to_bytes, to_lists, to_matrix
from earshot.functions.top_k import Matches
from earshot.functions.vectors import array_literal
from earshot.session import ceil_div, get_task_slots

_MIN_TILE_PROBES = 1 << 8
_MAX_TILE_PROBES = 1 << 17
_MAX_RESULTS_IN_MEMORY = 1 << 21
_RESULTS_PER_BATCH = 1 << 16
_MAX_LISTED_BLOCKS = 1 << 10
_COPIES_PER_TASK = 16
_LISTS_PER_MERGE = 64
_TOP_SCORES_SQL = "transform(best.lack, x -> 0D - x)"

# Takes a block's rows and returns its ids in ascending order and a search function over them.
BlockLoader = Callable[[pa.Table], tuple[pa.Array, Callable[[pa.RecordBatch], Matches]]]


def build_initial_probes(queries: DataFrame) -> DataFrame:
    """Build a probe of block 0 for each query."""
    return queries.selectExpr("0 AS block", "id", "struct(*) AS query")


def extract_query_vectors(probes: pa.RecordBatch) -> np.ndarray:
    """Return the query vectors of a batch of probes as a matrix."""
    return to_matrix(probes["query"].field("vector"))


def answers(results: DataFrame) -> DataFrame:
    """Flatten final results into the original query columns plus ``neighbors`` and ``scores``."""
    return results.selectExpr("query.*", "neighbors", "scores")


def visit_counts(probes: DataFrame) -> dict[int, int]:
    """Count the probes per block."""
    return dict(probes.groupBy("block").count().collect())


def search_tiles(
    probes: DataFrame,
    blocks: DataFrame,
    probe_counts: Mapping[int, int],
    k: int,
    open_block: BlockLoader,
) -> DataFrame:
    """Return each probe's top ``k`` from ``blocks``, which must have ``block`` and ``id`` columns.

    ``probe_counts`` is an upper bound on the probes per block. Each block is replicated to as many
    tiles as its count requires, so a block probed by every query does not become a straggler.
    """
    if not any(probe_counts.values()):
        return build_empty_results(probes, blocks)
    tile_size = _compute_tile_size(
        sum(probe_counts.values()), get_task_slots(probes.sparkSession)
    )
    tile_counts = [
        ceil_div(probe_counts.get(block, 0), tile_size)
        for block in range(max(probe_counts) + 1)
    ]
    first_tile = (
        f"get({array_literal(accumulate(tile_counts, initial=0), 'int')}, block)"
    )
    n_tiles = f"get({array_literal(tile_counts, 'int')}, block)"

    probe_rows = probes.selectExpr(
        f"{first_tile} + pmod(hash(id), {n_tiles}) AS tile",
        "NULL AS parcel",
        "struct(*) AS visitor",
    )
    block_rows = blocks.where(f"{n_tiles} > 0")
    if len(probe_counts) <= _MAX_LISTED_BLOCKS:
        # An explicit IN list can be pushed down, so the scan skips the other blocks.
        block_rows = block_rows.where(f"block IN ({', '.join(map(str, probe_counts))})")
    if max(tile_counts) > _COPIES_PER_TASK:
        # Repartition so that the task reading a hot block does not have to create all its replicas.
        block_rows = block_rows.repartition(
            ceil_div(sum(tile_counts), _COPIES_PER_TASK), *block_rows.columns
        )
    replicas = block_rows.mapInArrow(
        _pack_blocks, "block int, parcel binary"
    ).selectExpr(
        f"explode(sequence({first_tile}, {first_tile} + {n_tiles} - 1)) AS tile",
        "parcel",
        "NULL AS visitor",
    )
    tile_rows = replicas.union(probe_rows).repartitionById(sum(tile_counts), "tile")
    tile_rows = tile_rows.sortWithinPartitions(F.expr("parcel IS NULL")).drop("tile")

    probe_types = dict(probes.dtypes)
    block_types = dict(blocks.dtypes)
    schema = (
        f"block int, id {probe_types['id']}, query {probe_types['query']}, "
        f"neighbors array<{block_types['id']}>, scores array<double>"
    )
    no_rows = to_arrow_schema(blocks.schema).empty_table()
    return tile_rows.mapInArrow(partial(_search_tile, open_block, k, no_rows), schema)


def build_empty_results(
    probes: DataFrame, corpus: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Build an empty result for each probe, appending the SQL expressions in ``extra_exprs``."""
    neighbors = f"CAST(array() AS array<{dict(corpus.dtypes)['id']}>) AS neighbors"
    scores = "array_repeat(0D, 0) AS scores"
    return probes.selectExpr("block", "id", "query", neighbors, scores, *extra_exprs)


def merge_lists(results: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Merge each query's results from up to ``n_blocks`` zero-indexed blocks into its top ``k``.

    A tree aggregation bounds the number of lists merged at once, however many blocks were probed.
    Any other column takes an arbitrary value from the query's rows, ignoring nulls.
    """
    passthrough_cols = results.drop("block", "id", "neighbors", "scores").columns
    columns = results.columns
    top_k = _build_top_k_sql("flatten(parts.neighbors)", "flatten(parts.scores)", k)
    while n_blocks > 1:
        grouped = results.groupBy(
            "id", F.expr(f"block DIV {_LISTS_PER_MERGE} AS block")
        )
        results = (
            grouped.agg(
                *(F.any_value(name, True).alias(name) for name in passthrough_cols),
                F.expr("collect_list(struct(neighbors, scores)) AS parts"),
            )
            .selectExpr("* EXCEPT (parts)", f"{top_k} AS best")
            .selectExpr(
                "*", "best.neighbor AS neighbors", f"{_TOP_SCORES_SQL} AS scores"
            )
        )
        n_blocks = ceil_div(n_blocks, _LISTS_PER_MERGE)
    return results.select(columns)


def bringing_lists(results: DataFrame) -> DataFrame:
    """Build probes of ``block`` that embed the results so far, for :func:`merge_prior_results`."""
    query = "struct(query.vector AS vector, query AS asked, neighbors, scores)"
    return results.selectExpr("block", "id", f"{query} AS query")


def merge_prior_results(results: DataFrame, k: int) -> DataFrame:
    """Merge each probe's new and prior results into its top ``k``, without a shuffle."""
    top_k = _build_top_k_sql(
        "concat(neighbors, query.neighbors)", "concat(scores, query.scores)", k
    )
    return results.selectExpr(
        "*", f"if(size(query.scores) > 0, {top_k}, NULL) AS best"
    ).selectExpr(
        "query.asked AS query",
        "coalesce(best.neighbor, neighbors) AS neighbors",
        f"coalesce({_TOP_SCORES_SQL}, scores) AS scores",
    )


def remove_self_matches(results: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from the results of a ``k + 1`` search and keep the top ``k``."""
    non_self_matches = f"slice(filter(arrays_zip(neighbors, scores), found -> found.neighbors != id), 1, {k})"
    filtered = results.selectExpr(
        "* EXCEPT (neighbors, scores)", f"{non_self_matches} AS others"
    )
    return filtered.selectExpr("* EXCEPT (others)", "others.neighbors", "others.scores")


def explode_results(results: DataFrame, query_col: str, neighbor_col: str) -> DataFrame:
    """Explode results into rows of ``query_col``, 1-based ``pos``, ``neighbor_col``, ``score``."""
    exploded = results.selectExpr(
        "id", "posexplode(arrays_zip(neighbors, scores)) AS (place, entry)"
    )
    return exploded.selectExpr(
        f"id AS {query_col}",
        "place + 1 AS pos",
        f"entry.neighbors AS {neighbor_col}",
        "entry.scores AS score",
    )


def _build_top_k_sql(neighbors: str, scores: str, k: int) -> str:
    """Build SQL for the top ``k`` entries, as structs of ``neighbor`` and negated score ``lack``."""
    entries = (
        f"zip_with({scores}, {neighbors}, (s, n) -> struct(-s AS lack, n AS neighbor))"
    )
    return f"slice(sort_array({entries}), 1, {k})"


def _compute_tile_size(n_probes: int, task_slots: int) -> int:
    """Compute a bounded number of probes per tile so that tasks run in full waves."""
    waves = ceil_div(n_probes, task_slots * _MAX_TILE_PROBES)
    return max(ceil_div(n_probes, task_slots * waves), _MIN_TILE_PROBES)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block into a few payloads, which are far cheaper to replicate than rows."""
    for batch in batches:
        rows = batch.sort_by("block")
        blocks, starts, sizes = np.unique(
            rows["block"], return_index=True, return_counts=True
        )
        payloads = [
            to_bytes(rows.slice(start, size)) for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch(
            {"block": blocks, "parcel": pa.array(payloads, pa.binary())}
        )


def _search_tile(
    open_block: BlockLoader,
    k: int,
    no_rows: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deserialize the block from its payloads, which sort first, then search it for each probe."""
    payloads = []
    search = None
    batch_size = ceil_div(_MAX_RESULTS_IN_MEMORY, k)
    for batch in batches:
        n_payloads = batch["visitor"].null_count
        payloads += batch["parcel"][:n_payloads].to_pylist()
        for start in range(n_payloads, len(batch), batch_size):
            if search is None:
                block = (
                    pa.concat_tables(map(from_bytes, payloads)) if payloads else no_rows
                )
                ids, search = open_block(block)
            probes = pa.RecordBatch.from_struct_array(
                batch["visitor"][start : start + batch_size]
            )
            yield from _build_result_batches(probes, ids, search(probes))


def _build_result_batches(
    probes: pa.RecordBatch, ids: pa.Array, matches: Matches
) -> Iterator[pa.RecordBatch]:
    batch_size = ceil_div(_RESULTS_PER_BATCH, max(1, matches[0].shape[1]))
    for start in range(0, len(probes), batch_size):
        indices, scores = (matrix[start : start + batch_size] for matrix in matches)
        is_valid = scores > -np.inf
        sizes = is_valid.sum(axis=1)
        results = probes[start : start + batch_size].select(["block", "id", "query"])
        results = results.append_column(
            "neighbors", to_lists(ids.take(indices[is_valid]), sizes)
        )
        yield results.append_column("scores", to_lists(scores[is_valid], sizes))
