"""Per-user lookup tables, clustered so that a micro-batch reads only its users' buckets.

Users are assigned to buckets by hash. Sorting a table by bucket confines each bucket to a few Parquet
pages, so a filter on the batch's buckets lets the scan skip the rest using page statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.skew import apply_bloom_filter
from earshot.sources.staging import stage

USER_BUCKET_COLUMN = "user_part"
NUM_USER_BUCKETS = 1 << 12


def with_user_bucket(df: DataFrame, user_column: str) -> DataFrame:
    """Add a column with the hash bucket of ``user_column``."""
    return df.withColumn(
        USER_BUCKET_COLUMN, F.pmod(F.hash(user_column), NUM_USER_BUCKETS)
    )


def cluster_by_user_bucket(df: DataFrame, user_column: str) -> DataFrame:
    """Materialise ``df`` once, sorted by user bucket."""
    return stage(
        with_user_bucket(df, user_column).orderBy(USER_BUCKET_COLUMN, *df.columns[:2])
    )


@dataclass(frozen=True)
class BatchUsers:
    """A micro-batch's ``user_id`` column and its distinct buckets (at most ``NUM_USER_BUCKETS``)."""

    users: DataFrame
    parts: list[int]

    @classmethod
    def of(cls, batch_df: DataFrame) -> BatchUsers:
        """Collect the user buckets present in a micro-batch."""
        users_df = batch_df.select("user_id")
        bucket_rows = (
            with_user_bucket(users_df, "user_id")
            .select(USER_BUCKET_COLUMN)
            .distinct()
            .collect()
        )
        return cls(users_df, sorted(bucket for (bucket,) in bucket_rows))

    def pick(self, lookup_df: DataFrame, user_column: str) -> DataFrame:
        """Filter a bucketed table to the batch's users, plus a few Bloom filter false positives."""
        if 2 * len(self.parts) < NUM_USER_BUCKETS:
            lookup_df = lookup_df.filter(
                f"{USER_BUCKET_COLUMN} IN ({', '.join(map(str, self.parts)) or 'NULL'})"
            )
        return apply_bloom_filter(
            lookup_df.drop(USER_BUCKET_COLUMN), self.users.toDF(user_column)
        )
