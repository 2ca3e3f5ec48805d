"""Column expressions for prediction and ranking metrics. Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_number(value_col: str) -> Column:
    """Return whether a value is not null, NaN or infinite."""
    return F.expr(f"coalesce(abs({value_col}) < double('inf'), false)")


def predicted_count(score_col: str) -> Column:
    """Convert a score to a play count by rounding its absolute value half up."""
    # rint rounds half to even, which needs correcting, but is much cheaper than decimal rounding.
    rounded = f"rint(abs({score_col}))"
    return F.expr(f"{rounded} + if(abs({score_col}) - {rounded} = 0.5D, 1, 0)")


def rmse(prediction_col: str, label_col: str = "count") -> Column:
    """Aggregate the root mean square error over rows with a non-null prediction."""
    return F.expr(f"sqrt(avg(pow({prediction_col} - {label_col}, 2)))")


def hit_positions(ranked_col: str, relevant_col: str) -> Column:
    """Return the sorted 1-based positions at which each relevant track first appears."""
    hits = f"array_intersect({ranked_col}, {relevant_col})"
    return F.expr(
        f"sort_array(transform({hits}, hit -> int(array_position({ranked_col}, hit))))"
    )


def hits_at_k(positions_col: str, k: int | str) -> Column:
    """Count the hits in the top ``k`` positions."""
    return F.expr(f"size(filter({positions_col}, position -> position <= {k}))")


def average_precision(positions_col: str, n_relevant_col: str) -> Column:
    """Sum the precision at each ascending hit position and divide by ``n_relevant_col``."""
    precisions = (
        f"transform({positions_col}, (position, earlier) -> (earlier + 1) / position)"
    )
    return F.expr(
        f"aggregate({precisions}, 0D, (total, x) -> total + x) / {n_relevant_col}"
    )


def score_recall(scores_col: str, threshold_col: str) -> Column:
    """Return the fraction of scores at or above the threshold, or null for an empty list.

    Scores must be in descending order. With the lowest exact score as the threshold, a vector that
    ties with an exact result counts as a hit.
    """
    steps = ", ".join(str(1 << bit) for bit in reversed(range(30)))
    bisect = f"(n, step) -> if(get({scores_col}, n + step - 1) >= {threshold_col}, n + step, n)"
    return F.expr(
        f"try_divide(aggregate(array({steps}), 0, {bisect}), size({scores_col}))"
    )
