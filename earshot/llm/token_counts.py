"""Per-document token counts, computed without a shuffle and without returning token IDs."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.llm.encoding import BATCH_BYTES, distribute_encoder
from earshot.llm.texts import rebatch_by_bytes, sizes_to_offsets, sanitize_text


def count_tokens(documents: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text``.

    Counts match those of the tokenizer's own library on the full text, with no added special
    tokens, truncation or padding. Arrow batches are sized by bytes rather than rows, and long texts
    are split across batches only at safe token boundaries.

    Null text is treated as empty, with 0 bytes and 0 tokens. Each input row produces one output
    row, including duplicates and rows with a null ID. Empty input returns an empty result. Other
    columns are ignored.
    """
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            chunks, offsets = encoder.cut(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(
                        sizes_to_offsets(encoder.lengths(chunks))[offsets]
                    ),
                }
            )

    input_df = documents.select(documents["doc_id"].cast("bigint"), sanitize_text())
    return input_df.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
