"""Exact deduplication of a corpus into size-bounded bundles of texts."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import ceil_div
from earshot.sources.staging import stage

BUNDLE_BYTES = 4 << 20

_ROW_BYTES = 64


def digest_sql(column: str) -> str:
    """Return a SQL expression for a 16-byte hash of a text column, treating null as empty."""
    return f"substring(unhex(sha2(nvl({column}, ''), 256)), 1, 16)"


def with_hash_keys(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, its hash ``holder``, ``text`` (null as empty) and its hash ``digest``."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(doc_id) AS holder",
        f"{digest_sql('text')} AS digest",
        "nvl(text, '') AS text",
    )


@dataclass(frozen=True)
class DistinctTexts:
    """A corpus as ``members`` (the :func:`with_hash_keys` rows without text) and ``bundles``.

    A bundle contains text rows, plus a small marker row for each one that represents its duplicate
    group. Texts are bundled by id and duplicates are counted by digest, so even a heavily
    duplicated text causes no skew, and the text is shuffled only once.
    """

    members: DataFrame
    bundles: DataFrame
    n_bundles: int

    @classmethod
    def of(
        cls, documents: DataFrame, bundle_bytes: int = BUNDLE_BYTES
    ) -> DistinctTexts:
        """Hash-partition rows of ``doc_id`` and ``text`` into bundles."""
        hashed = with_hash_keys(documents)
        members = stage(
            hashed.selectExpr("* EXCEPT (text)", "octet_length(text) AS n_bytes")
        )
        (total_bytes,) = members.selectExpr(
            f"nvl(sum(bigint(n_bytes) + {_ROW_BYTES}), 1)"
        ).first()
        n_bundles = ceil_div(total_bytes, bundle_bytes)
        markers = members.groupBy("digest").agg(
            F.min("holder").alias("holder"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
        combined = hashed.drop("doc_id").unionByName(markers, allowMissingColumns=True)
        bundle_id = F.expr(f"int(pmod(xxhash64(holder, digest), {n_bundles}))")
        return cls(members, combined.withColumn("bundle", bundle_id), n_bundles)


def deduplicate_bundle(bundle: pa.Table) -> pa.Table:
    """Return each distinct ``text`` with ``digest``, ``holder``, min ``doc_id`` and ``copies``."""
    is_marker = bundle["copies"].is_valid()
    markers = bundle.filter(is_marker)
    texts = bundle.filter(pc.invert(is_marker))
    text_indices = pc.index_in(markers["digest"], texts["digest"].combine_chunks())
    return markers.drop_columns("text").append_column(
        "text", texts["text"].take(text_indices)
    )
