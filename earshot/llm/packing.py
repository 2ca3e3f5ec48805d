"""Pack documents, in order, into fixed-length training sequences.

Consecutive documents form a token stream, and dynamic programming chooses the split points.
The cost is the padding of each sequence plus a penalty for each split inside a document.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.encoding import LINE_FEED, Encoder, distribute_encoder
from earshot.llm.texts import (
    Texts,
    flat_bytes,
    concat_ranges,
    run_offsets,
    sanitize_text,
    to_binary,
)
from earshot.operators.numbering import number_rows
from earshot.session import ceil_div
from earshot.sources.staging import stage, staging_scope

MAX_RANGES = 1 << 17

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
_SENTENCE_TERMINATORS = list(b".!?")
# Add a fixed per-row overhead to the text size so that blocks of empty texts are also bounded.
_ROW_WEIGHT_SQL = "bigint(octet_length(text)) + 16"
# A sequence id bit-packs the range, the block within the range, and the index within the block.
_RANGE_SHIFT, _BLOCK_SHIFT = 45, 27


def pack_documents(
    documents: DataFrame,
    tokenizer: str | os.PathLike,
    *,
    end_id: int,
    window: int = 2048,
    sentence_penalty: int = 16,
    split_penalty: int = 256,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``text`` into sequences of at most ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Splitting between documents
    has no penalty. Splitting after a sentence or line costs ``sentence_penalty``, measured in
    padding tokens. Only a sentence longer than the window may be split internally, at a cost of
    ``split_penalty``. Splits are optimal within each block of about ``block_bytes`` of consecutive
    texts. Blocks depend only on the data, so the result is the same on any cluster. The texts are
    shuffled once.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, its ``ids``
    as little-endian uint32 values, ``doc_tokens``, its ``sequence_id``, and its ``offset`` in that
    sequence. Sequence ids increase with ``doc_id`` but have gaps between blocks.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates.
    Rows with equal ids are ordered by text, and null ids sort first. Cost ties are broken by the
    later split. Empty input gives an empty result. Other columns are ignored.
    """
    if min(window, block_bytes) < 1 or min(sentence_penalty, split_penalty) < 0:
        raise ValueError(
            "window and block_bytes must be positive, and no penalty negative"
        )
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer)

    def pack_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("before")
        ids, doc_offsets, sentence_ends = _token_stream(
            get_encoder(), block["text"], end_id
        )
        boundaries = _merged(doc_offsets, sentence_ends)
        oversized = np.flatnonzero(np.diff(boundaries) > window)
        fallback_splits = concat_ranges(
            boundaries[oversized] + 1, np.diff(boundaries)[oversized] - 1
        )
        candidates = _merged(boundaries, fallback_splits)
        penalties = np.full(len(candidates), sentence_penalty)
        penalties[np.searchsorted(candidates, fallback_splits)] = split_penalty
        penalties[np.searchsorted(candidates, doc_offsets)] = 0

        splits = np.array(find_optimal_splits(candidates, penalties, window))
        piece_offsets = _merged(splits, doc_offsets)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
        sequence_indices = np.searchsorted(splits, piece_offsets[:-1], "right") - 1
        base_id = (key[0].as_py() << _RANGE_SHIFT) + (key[1].as_py() << _BLOCK_SHIFT)
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "ids": to_binary(ids, piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": base_id + sequence_indices,
                "offset": piece_offsets[:-1] - splits[sequence_indices],
            }
        )

    df = documents.select(documents["doc_id"].cast("bigint"), sanitize_text())
    return (
        _assign_blocks(df, block_bytes)
        .groupBy("range", "block")
        .applyInArrow(pack_block, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``window`` with ``pad_id``, unless their token count is a power of two.
    """
    parts_sql = "transform(sort_array(collect_list(struct(offset, ids))), piece -> string(piece.ids))"
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr(f"binary(array_join({parts_sql}, '')) AS ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    pad_bytes = F.lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn(
        "ids", F.rpad("ids", (4 * padded_length).cast("int"), pad_bytes)
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the split ``positions`` that minimize padding and penalties, including both ends.

    Positions ascend from 0, at most ``window`` apart. Splitting at ``j`` after ``i`` costs
    ``cost[i] + window - (positions[j] - positions[i]) + penalties[j]``, so the best ``i`` minimizes
    ``cost[i] + positions[i]`` within the window. That value only grows from split to split, so
    ``i`` stays optimal for every position it can reach, and these are all solved in one step.
    """
    positions = np.asarray(positions)
    step_costs = window + np.asarray(penalties)
    totals = np.zeros_like(step_costs)
    predecessors = np.zeros(len(positions), int)
    n_solved = 1
    while n_solved < len(positions):
        start = positions.searchsorted(positions[n_solved] - window)
        best = n_solved - 1 - totals[start:n_solved][::-1].argmin()
        end = positions.searchsorted(positions[best] + window, "right")
        totals[n_solved:end], predecessors[n_solved:end] = (
            totals[best] + step_costs[n_solved:end],
            best,
        )
        n_solved = end

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]].tolist()


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge and deduplicate two sorted arrays. A stable sort merges them in one pass."""
    values = np.sort(np.concatenate([left, right]), kind="stable")
    return values[run_offsets(values)[:-1]]


def _token_stream(
    encoder: Encoder, texts: Texts, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, the document offsets and the sentence end offsets."""
    pieces, piece_offsets = encoder.cut(texts)
    encoded = encoder.ids(pieces)
    token_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), token_offsets[piece_offsets[1:]], end_id)

    data, byte_offsets = flat_bytes(pieces)
    starts = byte_offsets[:-1]
    is_boundary = np.isin(data[starts - 1], _SENTENCE_TERMINATORS) | (
        data[starts] == LINE_FEED
    )
    sentence_starts = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(piece_offsets, sentence_starts, "right") - 1
    doc_offsets = token_offsets[piece_offsets] + np.arange(len(piece_offsets))
    return (
        ids.astype("<u4", copy=False),
        doc_offsets,
        token_offsets[sentence_starts] + doc_indices,
    )


def _assign_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Add each row's id ``range``, and its preceding weight (``before``) and ``block`` within it.

    Each range holds one block, or several if there would otherwise be more than ``MAX_RANGES``
    ranges. Only the first id of each range is collected to the driver.
    """
    with staging_scope():
        weights = stage(df.selectExpr("doc_id", f"{_ROW_WEIGHT_SQL} AS weight"))
        numbered = number_rows(weights, ["doc_id", "weight"], "place", "weight")
        range_bytes = block_bytes * max(
            1, ceil_div(numbered.weight, block_bytes * MAX_RANGES)
        )
        by_range = numbered.rows.groupBy(
            F.expr(f"(running_weight - weight) div {range_bytes}")
        )
        lower_bounds = (
            by_range.agg(F.expr("double(min(doc_id)) AS first")).dropna().collect()
        )

    splits = [-inf, *sorted({row["first"] for row in lower_bounds} or {0.0}), inf]
    bucketizer = Bucketizer(splits=splits, inputCol="doc_id", outputCol="range")
    bucketed = bucketizer.transform(df).selectExpr(
        "doc_id", "text", "int(nvl(range, 0)) AS range"
    )
    range_window = Window.partitionBy("range").orderBy("doc_id", "text")
    running_weight = F.sum(F.expr(_ROW_WEIGHT_SQL)).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(
        "before", running_weight - F.expr(_ROW_WEIGHT_SQL)
    )
    return with_offsets.withColumn("block", F.expr(f"before div {block_bytes}"))
