"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse exact duplicates into one set, and order shingles by ascending document frequency.
2. Apply prefix filtering: similar sets must share a prefix token, so drop any set whose prefix
   tokens occur in no other set.
3. Assign each prefix token to a bin, and replicate each set to the bins of its prefix tokens.
   Tokens that occur in the same sets get the same bin, so most sets are shuffled to only one.
4. Self-join each bin with a :class:`SkippingIndex`, splitting bins too large for one task into
   tiles. A tile returns one row per set instead of materialising the pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import list_sizes, to_lists
from earshot.llm.census import KeyAggregator
from earshot.llm.components import connected_components
from earshot.llm.copies import (
    BUNDLE_BYTES,
    DistinctTexts,
    digest_sql,
    deduplicate_bundle,
)
from earshot.llm.hashing import shingle_sets
from earshot.llm.joins import salted_join
from earshot.llm.set_relations import SkippingIndex, prefix_length
from earshot.llm.texts import (
    flat_bytes,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    to_binary,
)
from earshot.session import ceil_div, get_task_slots
from earshot.sources.staging import stage, staging_scope

_SET_SCHEMA = (
    "digest binary, doc_id bigint, copies bigint, n_shingles bigint,"
    " tokens binary, prefix array<bigint>, label bigint"
)
_LINK_SCHEMA = "set_id bigint, n_links bigint, root bigint"
# A token packs a shingle's log frequency above its hash bits, so rare shingles sort first.
_HASH_BITS = 59
_MAX_FREQUENCY = 2**16 - 1
# Fixed overhead added to each set's token count, which bounds the number of small sets per tile.
_SET_WEIGHT = 128
_BLOCK_TOKENS = 1 << 18


def find_similar_documents(
    documents: DataFrame,
    *,
    n_words: int = 5,
    percent: int = 80,
    bundle_bytes: int = BUNDLE_BYTES,
    block_tokens: int = _BLOCK_TOKENS,
) -> DataFrame:
    """Link ``(doc_id, text)`` rows whose shingle sets have Jaccard similarity >= ``percent``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its
    distinct shingles of ``n_words`` words, compared by hash; a shorter text is a single shingle.
    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other rows linked to it). There are no false
    negatives. ``bundle_bytes`` and ``block_tokens`` limit task size and do not affect the result.

    A text that is null or has no words has an empty set and no links. Duplicate rows are treated
    like any other exact duplicates. Rows that share an id are each compared by their own text, and
    rows with a null id are dropped. Empty input gives an empty result. Other columns are ignored.
    """
    return _cluster_documents(
        documents, n_words, percent, bundle_bytes, block_tokens
    ).drop("digest")


def remove_near_duplicates(
    documents: DataFrame, *, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the minimum id in each :func:`find_similar_documents` cluster.

    Different texts with the same id are evaluated separately, and each is kept unless its component
    contains a smaller id. Ties on id and text are broken by the other columns. A null or empty text
    forms its own cluster, and rows with a null id are dropped. Empty input gives an empty result.
    """
    clusters = _cluster_documents(
        documents, n_words, percent, BUNDLE_BYTES, _BLOCK_TOKENS
    )
    canonical_keys = (
        clusters.filter("doc_id = component_id").select("doc_id", "digest").distinct()
    )
    rows = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{digest_sql('text')} AS digest",
        "to_json(struct(* EXCEPT (text))) AS others",
        "struct(*) AS row",
    )
    # Spark keeps one row per key in each task before shuffling, so duplicates cannot skew the join.
    rank = F.row_number().over(
        Window.partitionBy(canonical_keys.columns).orderBy("others")
    )
    deduplicated = rows.withColumn("rank", rank).filter("rank = 1")
    return deduplicated.join(
        canonical_keys.hint("merge"), canonical_keys.columns
    ).select("row.*")


def _cluster_documents(
    documents: DataFrame,
    n_words: int,
    percent: int,
    bundle_bytes: int,
    block_tokens: int,
) -> DataFrame:
    """Return the result of :func:`find_similar_documents` plus the ``digest`` of each text."""
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be at least 1, and percent from 1 to 100")
    texts = DistinctTexts.of(documents.filter("doc_id IS NOT NULL"), bundle_bytes)
    with staging_scope() as scope:
        sets = KeyAggregator(np.uint32, np.uint16, _summed).take(
            texts.bundles,
            ceil_div(texts.n_bundles, 2),
            partial(_shingle_frequencies, n_words),
            partial(_build_prefix_sets, n_words, percent),
            _SET_SCHEMA,
        )
        sets = stage(sets.withColumn("set_id", F.monotonically_increasing_id()))
        tiles = _replicate_to_tiles(sets.filter("size(prefix) > 0"), block_tokens)
        by_tile = tiles.groupBy("bin", "low", "high")
        tile_links = by_tile.applyInArrow(
            lambda tile: _join_tile(tile, percent), _LINK_SCHEMA
        )
        results = scope.keep(stage(_merge_tile_links(sets, tile_links)))

    return salted_join(texts.members, results, "digest", ["holder"]).selectExpr(
        "doc_id",
        "digest",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
        "if(n_shingles = 0, 0, n_links) AS n_links",
    )


def _shingle_frequencies(
    n_words: int, bundle: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _ = shingle_sets(deduplicate_bundle(bundle)["text"], n_words)
    distinct, counts = np.unique(shingles, return_counts=True)
    return distinct, np.minimum(counts, _MAX_FREQUENCY)


def _summed(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Shingles whose truncated keys collide are counted together. This only affects their order.
    totals = np.minimum(np.diff(sizes_to_offsets(counts)[offsets]), _MAX_FREQUENCY)
    return np.repeat(totals, np.diff(offsets))


def _build_prefix_sets(
    n_words: int, percent: int, bundle: pa.Table, totals: np.ndarray
) -> pa.Table:
    """Return each distinct text's set size and, for candidates, shared ``tokens`` and ``prefix``.

    ``label`` is the first token of the highest frequency bucket in the prefix. It acts as a
    MinHash, so near-duplicates usually get the same label.
    """
    texts = deduplicate_bundle(bundle)
    shingles, sizes = shingle_sets(texts["text"], n_words)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    set_indices = group_indices(sizes)
    n_shared = np.bincount(set_indices[frequencies > 1], minlength=len(sizes))
    prefix_sizes = np.clip(
        prefix_length(sizes, percent) - (sizes - n_shared), 0, n_shared
    )
    is_candidate = prefix_sizes > 0

    token_mask = (frequencies > 1) & is_candidate[set_indices]
    freq_buckets = np.log2(frequencies[token_mask]).astype(np.int64)
    tokens = (freq_buckets << _HASH_BITS) | (
        shingles[token_mask] >> (64 - _HASH_BITS)
    ).view(np.int64)
    tokens = tokens[np.lexsort((tokens, set_indices[token_mask]))]
    offsets = sizes_to_offsets(n_shared * is_candidate)

    bucket_keys = (set_indices[token_mask] << 8) | (tokens >> _HASH_BITS)
    prefix_ends = (offsets[:-1] + prefix_sizes)[is_candidate]
    labels = np.zeros(len(sizes), np.int64)
    labels[is_candidate] = tokens[
        np.searchsorted(bucket_keys, bucket_keys[prefix_ends - 1])
    ]
    return pa.table(
        {
            **{name: texts[name] for name in ("digest", "doc_id", "copies")},
            "n_shingles": sizes,
            "tokens": to_binary(tokens, offsets),
            "prefix": to_lists(
                tokens[concat_ranges(offsets[:-1], prefix_sizes)], prefix_sizes
            ),
            "label": labels,
        }
    )


def _replicate_to_tiles(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Replicate each set to every tile it belongs to.

    Each ``bin`` is split into blocks, with one tile per ``(low, high)`` pair of blocks.
    """
    weight_sql = f"least(length(tokens) div 8 + {_SET_WEIGHT}, {block_tokens})"
    sets = sets.withColumn("weight", F.expr(weight_sql))
    (n_bins,) = sets.selectExpr(
        f"nvl(sum(weight), 0) * 2 div {block_tokens} + 1"
    ).first()

    prefixes = sets.selectExpr("set_id", "weight", "label", "explode(prefix) AS token")
    top_label_sql = f"max_by(label, label ^ {2**_HASH_BITS - 1})"
    token_bins = prefixes.groupBy("token").agg(
        F.expr("count(*) AS n_sets"),
        F.expr(f"int(pmod({top_label_sql}, {n_bins})) AS bin"),
    )
    token_bins = stage(token_bins.filter("n_sets > 1").drop("n_sets"))
    prefix_bins = salted_join(prefixes.drop("label"), token_bins, "token", ["set_id"])
    set_bins = stage(
        prefix_bins.groupBy("set_id", "weight").agg(F.collect_set("bin").alias("bins"))
    )
    set_bins = set_bins.withColumn("bin", F.explode("bins"))

    n_blocks = F.expr(f"int(ceil(sum(weight) / {block_tokens})) AS n_blocks")
    block_counts = stage(set_bins.groupBy("bin").agg(n_blocks))
    assignments = salted_join(set_bins, block_counts, "bin", ["set_id"]).selectExpr(
        "set_id",
        "bin",
        "filter(bins, other -> other < bin) AS earlier_bins",
        "int(pmod(hash(set_id), n_blocks)) AS block",
        "n_blocks",
    )
    joined = assignments.join(
        sets.drop("digest", "prefix", "label", "weight").hint("merge"), "set_id"
    )
    tiled = joined.withColumn(
        "other", F.expr("explode(sequence(0, n_blocks - 1))")
    ).selectExpr(
        "* EXCEPT (other, n_blocks)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    (n_tiles,) = block_counts.selectExpr(
        "nvl(sum(bigint(n_blocks) * (n_blocks + 1)), 0) div 2"
    ).first()
    n_partitions = max(n_tiles // 8, 2 * get_task_slots(sets.sparkSession))
    return tiled.repartition(n_partitions, "bin", "low", "high")


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Self-join a tile, returning each matched set's link count and minimum reachable id."""
    data, offsets = flat_bytes(tile["tokens"])
    index = SkippingIndex(
        data.view(np.int64), np.diff(offsets) // 8, tile["n_shingles"].to_numpy()
    )
    is_low, is_high = (
        tile["block"].to_numpy() == tile[side].to_numpy() for side in ("low", "high")
    )
    copies = tile["copies"].to_numpy()
    roots = tile["doc_id"].to_numpy().copy()
    n_earlier = list_sizes(tile["earlier_bins"])
    earlier_sets = group_indices(n_earlier)
    earlier_bins = tile["earlier_bins"].combine_chunks().flatten().to_numpy()

    n_links = np.zeros(tile.num_rows, np.int64)
    for probe, matches in index.answers(np.flatnonzero(is_low), percent):
        matches = (
            matches[matches > probe] if is_high[probe] else matches[is_high[matches]]
        )
        if n_earlier[probe]:
            # A pair of sets may share several bins. Count its link only in the first.
            is_shared_bin = np.isin(earlier_bins, earlier_bins[earlier_sets == probe])
            matches = matches[~np.isin(matches, earlier_sets[is_shared_bin])]
        n_links[matches] += copies[probe]
        n_links[probe] += copies[matches].sum()
        linked_roots = np.append(roots[matches], roots[probe])
        if linked_roots.min() != linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    links = pa.table({"set_id": tile["set_id"], "n_links": n_links, "root": roots})
    return links.filter(n_links > 0)


def _merge_tile_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Sum link counts across tiles and merge components that share a set."""
    links = stage(links)
    merged = links.groupBy("set_id").agg(
        F.expr("sum(n_links) AS n"), F.expr("min(root) AS node")
    )
    edges = links.join(merged, "set_id").selectExpr("root AS a", "node AS b").distinct()
    components = salted_join(
        merged, connected_components(edges), "node", ["set_id"], "left"
    )
    return sets.join(components, "set_id", "left").selectExpr(
        "digest",
        "n_shingles",
        "coalesce(component, node, doc_id) AS component_id",
        "nvl(n, 0) + copies - 1 AS n_links",
    )
