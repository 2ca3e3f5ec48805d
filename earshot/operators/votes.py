"""Count votes and look up labels for long lists without shuffling one row per element.

Lists are processed in groups of bounded size. Each group receives every lookup row it references
once, regardless of how many of its lists reference that row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.arrays import list_sizes, to_lists
from earshot.session import ceil_div, get_task_slots
from earshot.sources.staging import stage

_GROUP_ENTRIES = 1 << 20

# Takes a group's lists as indices into the lookup values (null for unknown keys), and those values.
ListTransform = Callable[[pa.ListArray, pa.Array], list[pa.Array]]


def rank_tracks_by_votes(
    df: DataFrame, histories: DataFrame, n_neighbors: int, k: int
) -> DataFrame:
    """Replace ``neighbors`` with the top ``k`` ``tracks`` in their histories and their ``votes``.

    ``histories`` holds each user's distinct track indices. Ties are broken by the lower index.
    """

    def count_votes(
        neighbor_lists: pa.ListArray, track_lists: pa.ListArray
    ) -> list[pa.Array]:
        top_tracks, votes = [], []
        for neighbors in neighbor_lists:
            candidates = track_lists.take(neighbors.values).flatten().to_numpy()
            tracks, counts = np.unique(candidates, return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[:k]
            top_tracks.append(tracks[top_indices])
            votes.append(counts[top_indices].astype(np.int32))
        sizes = list(map(len, top_tracks))
        return [
            to_lists(np.concatenate(column), sizes) for column in (top_tracks, votes)
        ]

    output_ddl = "tracks array<bigint>, votes array<int>"
    return _transform_lists_by_group(
        df, "neighbors", n_neighbors, histories, count_votes, output_ddl
    )


def map_indices_to_labels(
    df: DataFrame, column: str, length: int, labels: DataFrame
) -> DataFrame:
    """Map lists of at most ``length`` indices to labels using an (index, label) lookup table."""

    def look_up_labels(indices: pa.ListArray, values: pa.Array) -> list[pa.Array]:
        return [to_lists(values.take(indices.values), list_sizes(indices))]

    output_ddl = f"{column} array<{labels.dtypes[1][1]}>"
    return _transform_lists_by_group(
        df, column, length, labels, look_up_labels, output_ddl
    )


def _transform_lists_by_group(
    df: DataFrame,
    column: str,
    length: int,
    lookup: DataFrame,
    transform: ListTransform,
    added: str,
) -> DataFrame:
    """Replace a list column with the output of ``transform``, using a key-value lookup table."""
    key, value = lookup.columns
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(added)])

    def transform_group(group: pa.Table, rows: pa.Table) -> pa.Table:
        indices = pc.index_in(
            group[column].combine_chunks().flatten(), rows[key].combine_chunks()
        )
        outputs = transform(
            to_lists(indices, list_sizes(group[column])), rows[value].combine_chunks()
        )
        return pa.table(
            [*group.drop_columns(["_group", column]).columns, *outputs], schema.names
        )

    group_size = ceil_div(_GROUP_ENTRIES, max(1, length))
    # Stage the rows so that group assignments are stable across task retries.
    grouped = stage(
        df.selectExpr("*", f"monotonically_increasing_id() DIV {group_size} AS _group")
    )
    lookup_keys = grouped.selectExpr(
        "_group AS _asker", f"explode({column}) AS {key}"
    ).distinct()
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast a huge table.
    lookup_rows = lookup_keys.join(lookup.hint("merge"), key)
    n_partitions = max(
        get_task_slots(df.sparkSession), ceil_div(grouped.count(), group_size)
    )
    groups = grouped.repartition(n_partitions, "_group").groupBy("_group")
    cogrouped = groups.cogroup(
        lookup_rows.repartition(n_partitions, "_asker").groupBy("_asker")
    )
    return cogrouped.applyInArrow(transform_group, schema)
