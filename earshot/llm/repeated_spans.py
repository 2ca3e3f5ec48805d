"""Remove long repeated byte substrings using sharded run-length indexes.

A window is a substring of the minimum match length. Matching windows must be co-located in a shard:

1. Each window has an anchor, a substring selected by content alone. A window with a unique anchor
   cannot be repeated. The others are shuffled, in contiguous segments, to their anchor's partition
   (``home``), which is the same for all anchors of a shared passage.
2. A partition too large for one shard is split into several. A window that is then unique within
   its shard is also replicated to one other shard that has the same fingerprint.
3. Each shard is indexed, and its matching statistics identify exactly which bytes are repeated.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.census import KeyAggregator
from earshot.llm.copies import (
    BUNDLE_BYTES,
    DistinctTexts,
    with_hash_keys,
    deduplicate_bundle,
)
from earshot.llm.hashing import (
    GOLDEN_GAMMA,
    uint64_windows,
    rolling_hashes,
    window_hashes,
)
from earshot.llm.joins import salted_join
from earshot.llm.run_length_index import RunLengthIndex
from earshot.llm.texts import (
    flat_bytes,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from earshot.session import ceil_div, get_task_slots
from earshot.sources.staging import stage, staging_scope

_SEGMENT_SCHEMA = (
    "holder bigint, digest binary, copies bigint, start bigint, bytes binary"
)
_SPAN_SCHEMA = "holder bigint, digest binary, start bigint, end bigint"
_WINDOWS_PER_SEGMENT = 3072
_WINDOWS_PER_STEP = 1 << 15


def remove_repeated_spans(
    documents: DataFrame,
    *,
    min_bytes: int = 400,
    bundle_bytes: int = BUNDLE_BYTES,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes``.

    A repeat may be in any ``text``, including the same one. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. For each row, returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as ``start`` and ``end`` byte offsets, and the
    ``kept`` bytes. These may not be valid UTF-8, as a span can end inside a character.
    ``bundle_bytes`` and ``shard_bytes`` limit the data per task and do not affect the result.

    A null text is treated as empty. Every row is a document, even with a null id, so a duplicate
    row counts as a second occurrence. Empty input gives an empty result. Other columns are ignored.
    """
    if min_bytes < 16:
        raise ValueError(f"min_bytes must be at least 16, not {min_bytes}")
    with staging_scope() as scope:
        texts = DistinctTexts.of(documents, bundle_bytes)
        segments = KeyAggregator(np.uint32, np.uint32, _resolve_anchor_partitions).take(
            texts.bundles,
            ceil_div(texts.n_bundles * 32, min_bytes),
            partial(_propose_anchor_partitions, min_bytes),
            partial(_partition_segments, min_bytes),
            f"{_SEGMENT_SCHEMA}, home bigint",
        )
        shards = _assign_shards(stage(segments), min_bytes, shard_bytes).groupBy(
            "shard"
        )
        matched_spans = shards.applyInArrow(
            lambda shard: _find_repeated_spans(shard, min_bytes), _SPAN_SCHEMA
        )
        duplicate_spans = _exact_duplicate_spans(texts.members, min_bytes)
        spans = scope.keep(stage(_merged(matched_spans.unionByName(duplicate_spans))))

    gaps_sql = """zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, bigint(length(bytes))),
        (first, stop) -> string(substring(bytes, first + 1, stop - first)))"""
    # Avoid a broadcast join: the span lists grow with the corpus and Spark underestimates them.
    joined = with_hash_keys(documents).join(
        spans.hint("merge"), ["holder", "digest"], "left"
    )
    with_spans = joined.selectExpr(
        "doc_id", "binary(text) AS bytes", "nvl(spans, array()) AS spans"
    )
    return with_spans.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        f"binary(array_join({gaps_sql}, '')) AS kept",
    )


class Anchors(NamedTuple):
    """Anchor hashes, each with the start (``firsts``) and length (``sizes``) of its window run."""

    hashes: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Anchors:
        """Select anchors, each half a window long and starting at the 8-byte minimizer."""
        byte_ngrams = uint64_windows(data)
        width = min_bytes // 2
        n_candidates = min_bytes - width + 1
        has_window = np.diff(offsets) >= min_bytes
        starts = offsets[:-1][has_window]
        stops = offsets[1:][has_window] - min_bytes + 1

        change_points = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
            minimizers = _minimizer_positions(
                byte_ngrams[batch_start:][: _WINDOWS_PER_STEP + n_candidates - 1],
                n_candidates,
            )
            batch_changes = run_offsets(minimizers)[:-1]
            change_points.append(batch_start + batch_changes)
            positions.append(batch_start + minimizers[batch_changes].astype(np.int64))
        change_points = np.concatenate(change_points)
        positions = np.concatenate(positions)
        distinct = run_offsets(positions)[:-1]
        change_points = change_points[distinct]
        positions = positions[distinct]

        # The windows above can cross text boundaries. Clip each run to the part within one text.
        boundaries = np.sort(np.concatenate([change_points, starts, stops]))
        n_started, n_ended = (
            np.searchsorted(bounds, boundaries[:-1], "right")
            for bounds in (starts, stops)
        )
        in_text = (n_started > n_ended) & (np.diff(boundaries) > 0)
        run_starts = boundaries[:-1][in_text]
        anchors = positions[np.searchsorted(change_points, run_starts, "right") - 1]
        return cls(
            window_hashes(byte_ngrams, anchors, width),
            run_starts,
            np.diff(boundaries)[in_text],
        )


def _minimizer_positions(byte_ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window."""
    minima = (byte_ngrams * GOLDEN_GAMMA) & np.uint64(0xFFFFFFFF << 32)
    minima |= np.arange(len(minima), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _propose_anchor_partitions(
    min_bytes: int, bundle: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bundle's distinct anchor hashes and a candidate partition for each.

    Each text proposes one partition id, an even number, for all of its anchors.
    """
    texts = deduplicate_bundle(bundle)
    data, offsets = flat_bytes(texts["text"])
    anchors = Anchors.of(data, offsets, min_bytes)
    text_partitions = flat_bytes(texts["digest"])[0].view(np.uint32)[::4] << 1
    order = np.argsort(anchors.hashes)
    candidates = text_partitions[
        np.searchsorted(offsets, anchors.firsts[order], "right") - 1
    ]
    groups = run_offsets(anchors.hashes[order])
    return (
        anchors.hashes[order[groups[:-1]]],
        _resolve_anchor_partitions(candidates, groups)[groups[:-1]],
    )


def _resolve_anchor_partitions(homes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pick each anchor's smallest candidate partition, setting the low bit for repeated anchors."""
    counts = np.diff(offsets)
    return np.repeat(np.minimum.reduceat(homes, offsets[:-1]) | (counts > 1), counts)


def _partition_segments(
    min_bytes: int, bundle: pa.Table, replies: np.ndarray
) -> pa.Table:
    texts = deduplicate_bundle(bundle).rename_columns({"text": "bytes"})
    texts = texts.append_column("start", pa.array(np.zeros(texts.num_rows, np.int64)))
    anchors = Anchors.of(*flat_bytes(texts["bytes"]), min_bytes)
    partitions = replies[np.unique(anchors.hashes, return_inverse=True)[1]].astype(
        np.int64
    )
    is_repeated = partitions & 1 == 1
    runs = (
        anchors.firsts[is_repeated],
        anchors.sizes[is_repeated],
        partitions[is_repeated] >> 1,
    )
    return _build_segments(texts, *runs, min_bytes, "home")


def _build_segments(
    source: pa.Table,
    run_starts: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
    min_bytes: int,
    target_col: str,
) -> pa.Table:
    """Extract byte segments for runs of windows, merging adjacent runs with the same target."""
    data, offsets = flat_bytes(source["bytes"])
    is_group_start = np.ones(len(run_starts), bool)
    is_group_start[1:] = (run_starts[1:] != (run_starts + sizes)[:-1]) | (
        targets[1:] != targets[:-1]
    )
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.add.reduceat(sizes, group_starts)

    n_segments = -(-sizes // _WINDOWS_PER_SEGMENT)
    group_ids = group_indices(n_segments)
    segment_offsets = concat_ranges(0, n_segments) * _WINDOWS_PER_SEGMENT
    starts = run_starts[group_starts][group_ids] + segment_offsets
    stops = (
        starts
        + np.minimum(sizes[group_ids] - segment_offsets, _WINDOWS_PER_SEGMENT)
        + min_bytes
        - 1
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    chunks = [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    return pa.table(
        {
            **{
                name: source[name].take(rows) for name in ("holder", "digest", "copies")
            },
            "start": source["start"].to_numpy()[rows] + starts - offsets[rows],
            "bytes": to_binary(
                np.concatenate([data[:0], *chunks]), sizes_to_offsets(stops - starts)
            ),
            target_col: targets[group_starts][group_ids],
        }
    )


def _assign_shards(segments: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Assign each segment a ``shard``, splitting skewed bins and adding cross-shard replicas."""
    target_bytes = ceil_div(shard_bytes, 2)
    (n_bins,) = segments.selectExpr(
        f"nvl(sum(length(bytes)), 0) div {target_bytes} + 1"
    ).first()
    binned = segments.selectExpr("* EXCEPT (home)", f"int(home % {n_bins}) AS bin")
    bin_sizes = binned.groupBy("bin").agg(
        F.expr(f"sum(length(bytes)) div {target_bytes} AS n_parts")
    )
    skewed_bins = stage(bin_sizes.filter("n_parts > 1"))
    (n_parts,) = skewed_bins.selectExpr("nvl(sum(n_parts), 0)").first()

    shards = binned.withColumnRenamed("bin", "shard")
    if n_parts:
        shards = salted_join(
            binned, skewed_bins, "bin", ["digest", "start"], "left"
        ).selectExpr(
            "* EXCEPT (bin)",
            "nvl2(n_parts, hash(bin, pmod(hash(digest, start), n_parts)), bin) AS shard",
        )
        split_shards = shards.filter("n_parts IS NOT NULL").withColumnRenamed(
            "shard", "bundle"
        )
        replicas = KeyAggregator(np.uint64, np.int32, _next_shard).take(
            split_shards,
            n_parts,
            partial(_window_shards, min_bytes),
            partial(_cross_shard_segments, min_bytes),
            f"{_SEGMENT_SCHEMA}, shard int",
        )
        shards = shards.drop("n_parts").unionByName(replicas)
    n_tasks = max((n_bins + n_parts) // 4, 3 * get_task_slots(segments.sparkSession))
    return shards.repartition(n_tasks, "shard")


def _fingerprint_windows(
    shard: pa.Table, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of every window in a shard."""
    data, offsets = flat_bytes(shard["bytes"])
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    return positions, rolling_hashes(uint64_windows(data), min_bytes)[positions]


def _window_shards(min_bytes: int, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = np.sort(_fingerprint_windows(shard, min_bytes)[1])
    distinct = fingerprints[run_offsets(fingerprints)[:-1]]
    return distinct, np.full(len(distinct), shard["bundle"][0].as_py())


def _next_shard(shards: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each shard to the next one with the same fingerprint, in a ring, to avoid hot shards."""
    order = np.argsort((group_indices(np.diff(offsets)) << 32) + shards, kind="stable")
    successors = np.arange(1, len(shards) + 1)
    successors[offsets[1:] - 1] = offsets[:-1]
    target_shards = np.empty_like(shards)
    target_shards[order] = shards[order[successors]]
    return target_shards


def _cross_shard_segments(
    min_bytes: int, shard: pa.Table, hosts: np.ndarray
) -> pa.Table:
    positions, fingerprints = _fingerprint_windows(shard, min_bytes)
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    needs_replica = ((counts == 1) & (hosts != shard["bundle"][0].as_py()))[inverse]
    sizes = np.ones(needs_replica.sum(), np.int64)
    return _build_segments(
        shard,
        positions[needs_replica],
        sizes,
        hosts[inverse[needs_replica]],
        min_bytes,
        "shard",
    )


def _find_repeated_spans(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Find spans covered by matches of at least ``min_bytes`` in texts with no exact duplicate."""
    data, offsets = flat_bytes(shard["bytes"])
    is_match = RunLengthIndex.build(data, offsets).matching_statistics() >= min_bytes
    boundaries = np.flatnonzero(np.diff(is_match, prepend=False))
    rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
    shifts = shard["start"].to_numpy()[rows] - offsets[rows]
    spans = {name: shard[name].take(rows) for name in ("holder", "digest")}
    spans |= {
        "start": boundaries[::2] + shifts,
        "end": boundaries[1::2] + shifts + min_bytes - 1,
    }
    return pa.table(spans).filter(shard["copies"].to_numpy()[rows] == 1)


def _exact_duplicate_spans(members: DataFrame, min_bytes: int) -> DataFrame:
    """Return a full-length span for each duplicated text of at least ``min_bytes``.

    Such a text is still indexed once so that other texts can match against it.
    """
    eligible = members.filter(F.col("n_bytes") >= min_bytes)
    duplicate_digests = stage(
        eligible.groupBy("digest").count().filter("count > 1").drop("count")
    )
    duplicates = salted_join(eligible, duplicate_digests, "digest", ["holder"], "semi")
    return duplicates.selectExpr(
        "holder", "digest", "0L AS start", "bigint(n_bytes) AS end"
    ).distinct()


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_keys = ["holder", "digest"]
    doc_window = Window.partitionBy(doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("run", F.count_if("opens").over(doc_window))
    merged_spans = numbered.groupBy(*doc_keys, "run").agg(
        F.expr("named_struct('start', min(start), 'end', max(end)) AS span")
    )
    return merged_spans.groupBy(doc_keys).agg(
        F.expr("sort_array(collect_list(span)) AS spans")
    )
