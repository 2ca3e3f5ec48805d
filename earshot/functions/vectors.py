"""Column expressions for vectors stored as float arrays. Arguments are column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers let lines of any length match without recursion or backtracking.
_NUMBER_PATTERN = r" *+-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+ *+"
_VECTOR_PATTERN = rf"\A *+\[{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\] *+\z"


def dot(left_col: str, right_col: str, dims: int) -> Column:
    """Compute the dot product in double precision, unrolled so that Spark can use codegen."""
    return F.expr(
        " + ".join(f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(dims))
    )


def norm(vector_col: str) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.expr(
        f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x))"
    )


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-empty and has no null, NaN or infinite elements."""
    # NaN sorts above infinity, and array_contains returns null for no match in an array with nulls.
    return F.expr(
        f"coalesce(array_max({vector_col}) < float('inf')"
        f" AND NOT array_contains({vector_col}, float('-inf')), false)"
    )


def is_valid_vector(vector_col: str, dims: int) -> Column:
    """Return whether the vector consists of exactly ``dims`` finite numbers."""
    return is_finite(vector_col) & F.expr(f"size({vector_col}) = {dims}")


def format_vector(vector_col: str) -> Column:
    """Format the vector as a string like ``[0.25, 6.1E-5]``, with enough digits to round-trip."""
    return F.expr(f"string({vector_col})")


def parse_numbers(text_col: str) -> Column:
    """Parse a bracketed, comma-separated list of decimals into floats, or null if malformed."""
    values = F.expr(f"try_cast(split(btrim({text_col}, ' []'), ',') AS array<float>)")
    return F.when(F.col(text_col).rlike(_VECTOR_PATTERN), values)


def array_literal(values: Iterable[float], element_type: str) -> str:
    """Build SQL for a numeric array of any length that Spark constant-folds into one literal."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
