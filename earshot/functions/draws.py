"""Hash-based random sampling that is deterministic across task retries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def hash_uniform(seed: int, salt: str, *columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1). Different salts give independent values."""
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)
    return F.shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def to_exact_fraction(fraction: float) -> Fraction:
    """Recover the exact decimal fraction from a float, so that 0.29 of 100 is 29 and not 28."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**9)
