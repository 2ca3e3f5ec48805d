"""Aggregate hashed keys across a corpus and join the results back, using packed arrays.

A corpus has about one shingle per six bytes, so shuffling one row per shingle would move several
times the corpus size. Instead, each bundle of texts sends its distinct keys as one array per hash
range bucket. Responses preserve request order, so they need neither keys nor ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.texts import flat_bytes, run_offsets, to_binary

_REQUEST_SCHEMA = "bundle int, bucket int, keys binary, values binary"
_RESPONSE_SCHEMA = "bundle int, bucket int, values binary"


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by key across bundles and returns the results to each bundle.

    ``combine`` receives the values sorted by key and the offsets of each key's group, and returns
    one response per value. A key has at most one value per bundle, regardless of its frequency.
    Keys are identified by their bucket and the low bits that fit in ``key_type``.
    """

    key_type: type
    value_type: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def take(
        self,
        bundles: DataFrame,
        n_buckets: int,
        extract_pairs: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        apply_responses: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``extract_pairs`` on each bundle, then ``apply_responses`` with its responses.

        ``extract_pairs`` returns distinct 64-bit hashes in ascending order, and a value for each.
        Bundle assignment is deterministic, so a retried task sends identical requests.
        """

        def build_requests(
            group_key: tuple[pa.Scalar, ...], rows: pa.Table
        ) -> pa.Table:
            keys, values = extract_pairs(rows)
            buckets = (((keys >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int32)
            offsets = run_offsets(buckets)
            return pa.table(
                {
                    "bundle": pa.repeat(group_key[0], len(offsets) - 1),
                    "bucket": buckets[offsets[:-1]],
                    "keys": to_binary(keys.astype(self.key_type), offsets),
                    "values": to_binary(values.astype(self.value_type), offsets),
                }
            )

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            keys = flat_bytes(requests["keys"])[0].view(self.key_type)
            data, byte_offsets = flat_bytes(requests["values"])
            values = data.view(self.value_type)
            order = np.argsort(keys)
            responses = np.empty_like(values)
            responses[order] = self.combine(values[order], run_offsets(keys[order]))
            packed = to_binary(responses, byte_offsets // responses.itemsize)
            return requests.select(["bundle", "bucket"]).append_column("values", packed)

        def merge_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            sorted_values = flat_bytes(responses.sort_by("bucket")["values"])[0]
            return apply_responses(rows, sorted_values.view(self.value_type))

        requests = bundles.groupBy("bundle").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        responses = requests.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )
        cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return cogrouped.applyInArrow(merge_responses, schema)
