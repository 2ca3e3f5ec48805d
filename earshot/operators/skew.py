"""Skew-aware joins and aggregations for large tables with hot user or track keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import create_literal_frame
from earshot.session import KEY_ROWS, ceil_div, get_task_slots
from earshot.sources.staging import stage

BLOOM_FILTER_WORDS = 1 << 19
# With more keys, the Bloom filter's false positive rate would exceed one in six.
MOST_FILTER_KEYS = 16 * BLOOM_FILTER_WORDS
MAX_POPULAR_KEYS = 1 << 17

_SAMPLES_PER_SALT_BUCKET = 100
_SALT_BUCKETS_PER_TASK = 16

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, HotKeys]] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each of the most frequent values of a key.

    Hot keys are estimated from a sample. This only affects load balancing, never the results.
    """

    key: str
    pieces: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Find the values of ``key``, including null, that have too many rows for one task.

        Results are cached per DataFrame and key, so repeated joins share a single scan.
        """
        cached = _hot_keys_cache.setdefault(df, {})
        if key not in cached:
            cached[key] = cls._scan(df, key)
        return cached[key]

    @classmethod
    def _scan(cls, df: DataFrame, key: str) -> HotKeys:
        spark = df.sparkSession
        bucket_rows = KEY_ROWS.of(spark)
        bucket_samples = min(bucket_rows, _SAMPLES_PER_SALT_BUCKET)
        sampled = df.selectExpr(f"xxhash64({key}) AS hash").sample(
            bucket_samples / bucket_rows, 0
        )
        frequent = sampled.groupBy("hash").count().filter(f"count > {bucket_samples}")

        # Bucket size grows with the data, so the cluster size bounds the number of buckets. It also
        # bounds the number of keys that need salting, so the limit never drops any of them.
        max_buckets = _SALT_BUCKETS_PER_TASK * max(
            get_task_slots(spark), _get_shuffle_partitions(df)
        )
        top_keys = frequent.orderBy(F.desc("count")).limit(max_buckets).collect()
        bucket_size = max(
            bucket_samples, sum(count for _, count in top_keys) // max_buckets
        )
        return cls(
            key,
            {
                key_hash: ceil_div(count, bucket_size)
                for key_hash, count in top_keys
                if count > bucket_size
            },
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count ``_pieces`` (1 for non-hot keys) via a small broadcast join."""
        hot_keys = create_literal_frame(
            df.sparkSession, self.pieces.items(), "_hash bigint, _pieces int"
        )
        joined = df.join(
            F.broadcast(hot_keys), F.expr(f"xxhash64({self.key}) = _hash"), "left"
        )
        return joined.drop("_hash").fillna(1, ["_pieces"])


def fits_broadcast(df: DataFrame, n_partitions: int = 1) -> bool:
    """Check whether Spark's size estimate divided by ``n_partitions`` fits the broadcast limit."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold * n_partitions
    )


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` if it may be large, as Spark sizes aggregates and filters by their input."""
    return df if fits_broadcast(df) else stage(df)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a row of ``keys`` and rows that definitely do not.

    This prefilters a large table before a shuffle. The broadcast Bloom filter has at most
    ``BLOOM_FILTER_WORDS`` rows. It is skipped if ``df`` is small or the keys would saturate it.
    """
    if not set(keys.dtypes) <= set(df.dtypes):
        raise ValueError(
            f"the keys {keys.dtypes} are not among the columns {df.dtypes}"
        )
    key_cols = ", ".join(keys.columns)
    if fits_broadcast(df) or _exceeds_bloom_capacity(keys):
        return df, df.filter("false")
    word_index = f"pmod(xxhash64({key_cols}), {BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key_cols}), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    all_bits_set = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return tuple(
        df.join(F.broadcast(bloom_filter), all_bits_set, how)
        for how in ("semi", "anti")
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that may match ``keys`` according to :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(df, keys)[0]


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` to the distinct ``keys``. Exact, and optimized for a selective key set."""
    candidates = df if fits_broadcast(keys) else apply_bloom_filter(df, keys)
    return skew_join(candidates, keys, keys.columns[0], "semi", like=df)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
    long_lists: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that is unique on ``key`` (inner, left, semi or anti).

    Spark broadcasts a side that is small enough. Otherwise hot keys are salted across several
    tasks, and their lookup rows are replicated to each salt bucket. If ``df`` is expensive to
    compute, pass its upstream DataFrame as ``like`` to detect hot keys there instead.

    Set ``long_lists`` to avoid broadcasting when ``lookup`` holds long arrays, whose in-memory
    size Spark greatly underestimates.
    """
    columns = _get_join_output_columns(df, lookup, key, how)
    like = df if like is None else like
    if not long_lists and (
        fits_broadcast(lookup) or (how == "inner" and fits_broadcast(like))
    ):
        return df.join(lookup, key, how).select(columns)
    strategy = "merge" if long_lists else _choose_join_strategy(df, lookup)
    if not (hot_keys := HotKeys.find(like, key)).pieces:
        return df.join(lookup.hint(strategy), key, how).select(columns)
    # The partition id spreads duplicate rows too, and unlike a random salt it is stable on retry.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), "_pieces").cast(
        "int"
    )
    salted = hot_keys.mark(df).withColumn("_salt", salt)
    replicated = hot_keys.mark(lookup).withColumn(
        "_salt", F.expr("explode(sequence(0, _pieces - 1))")
    )
    return salted.join(replicated.hint(strategy), [key, "_salt"], how).select(columns)


def join_popular_keys(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`skew_join`, for data dominated by a few keys, such as plays of popular tracks.

    If ``lookup`` is large, its rows for up to ``MAX_POPULAR_KEYS`` frequent keys are broadcast, and
    only the ``df`` rows with other keys are shuffled. The choice of keys never affects the result.
    """
    like = df if like is None else like
    if fits_broadcast(lookup) or fits_broadcast(like):
        return skew_join(df, lookup, key, how, like)
    key_hash = f"xxhash64(try_cast({key} AS {dict(df.dtypes)[key]}))"
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / KEY_ROWS.of(df.sparkSession))
    key_counts = (
        like.selectExpr(f"{key_hash} AS _popular")
        .sample(fraction, 0)
        .groupBy("_popular")
        .count()
    )
    threshold = key_counts.selectExpr(
        f"greatest(1, sum(count) / {MAX_POPULAR_KEYS})"
    ).scalar()
    popular_keys = F.broadcast(
        stage(key_counts.filter(F.col("count") > threshold).drop("count"))
    )

    def filter_by_popularity(input_df: DataFrame, join_type: str) -> DataFrame:
        return input_df.join(popular_keys, F.expr(f"{key_hash} = _popular"), join_type)

    head = filter_by_popularity(df, "semi").join(
        F.broadcast(filter_by_popularity(lookup, "semi")), key, how
    )
    tail = skew_join(filter_by_popularity(df, "anti"), lookup, key, how, like)
    return head.select(tail.columns).union(tail)


def join_and_aggregate(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    like: DataFrame,
) -> DataFrame:
    """Inner join as in :func:`skew_join`, then compute ``agg_exprs`` grouped by ``group_cols``.

    Each group must belong to a single join key, so that both steps share one shuffle. Lookup rows
    for the few hot keys in ``like`` are broadcast, so those keys are pre-aggregated map-side.
    """
    if fits_broadcast(lookup) or fits_broadcast(like):
        return (
            skew_join(df, lookup, key, like=like).groupBy(*group_cols).agg(*agg_exprs)
        )
    is_hot = F.xxhash64(key).isin([*HotKeys.find(like, key).pieces])
    head = df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key)
    tail = df.filter(~is_hot).repartition(_get_shuffle_partitions(df), key)
    tail = tail.join(lookup.hint(_choose_join_strategy(df, lookup)), key)
    tail_aggregates = tail.groupBy(key, *group_cols).agg(*agg_exprs).drop(key)
    return tail_aggregates.union(head.groupBy(*group_cols).agg(*agg_exprs))


def collect_distinct_values(
    df: DataFrame, column: str, output_col: str, like: DataFrame
) -> DataFrame:
    """Collect the distinct values of ``column`` into ``output_col``, grouped by all other columns.

    If the first grouping column has hot keys in ``like``, their values are deduplicated in disjoint
    buckets, so that no single task has to merge the overlapping sets from all upstream tasks.
    """
    keys = df.drop(column).columns
    if fits_broadcast(like) or not (hot_keys := HotKeys.find(like, keys[0])).pieces:
        return df.groupBy(keys).agg(F.expr(f"collect_set({column}) AS {output_col}"))
    buckets = hot_keys.mark(df).groupBy(
        *keys, F.expr(f"pmod(xxhash64({column}), _pieces)")
    )
    buckets = buckets.agg(F.expr(f"collect_set({column}) AS {output_col}"))
    return buckets.groupBy(keys).agg(
        F.expr(f"flatten(collect_list({output_col})) AS {output_col}")
    )


def _exceeds_bloom_capacity(keys: DataFrame) -> bool:
    if fits_broadcast(keys):
        return False
    return (
        keys.agg(F.approx_count_distinct(F.xxhash64("*"))).first()[0] > MOST_FILTER_KEYS
    )


def _choose_join_strategy(df: DataFrame, lookup: DataFrame) -> str:
    # A shuffle hash join avoids the sort when each lookup partition fits in memory.
    return (
        "shuffle_hash"
        if fits_broadcast(lookup, _get_shuffle_partitions(df))
        else "merge"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_join_output_columns(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> list[str]:
    if how in ("semi", "anti"):
        return df.columns
    if how in ("inner", "left"):
        return df.columns + [name for name in lookup.columns if name != key]
    raise ValueError(f"a lookup is inner, left, semi or anti, not {how}")
