"""A salted join that keeps partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.skew import fits_broadcast


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a staged ``lookup`` table that has at most one row per ``key``.

    Spark broadcasts ``lookup`` if it is within the session's threshold. Otherwise every key is
    salted with a hash of ``salt_columns`` to spread its rows across shuffle partitions, and each
    lookup row is replicated only for the salts that occur with its key. Hot keys do not need to be
    listed in advance, so any number of them is supported.

    Salting reads ``df`` twice. If that is expensive, pass a cheaper DataFrame with the same ``key``
    and ``salt_columns`` values as ``like``.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, key, how)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(n_salts)).cast("int").alias("_salt")
    salted_keys = (df if like is None else like).select(key, salt).distinct()
    salted_lookup = salted_keys.join(lookup, key)
    return df.select("*", salt).join(salted_lookup, [key, "_salt"], how).drop("_salt")
