"""Model configurations, hyperparameter grids and shared job defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for a matrix factorization model.

    Setting ``alpha`` selects the non-negative implicit-feedback model, where an observed pair has
    confidence ``1 + alpha * count``. ``None`` selects the explicit model, which predicts play counts.
    """

    rank: int
    reg_param: float
    alpha: float | None
    iterations: int

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.reg_param > 0:
            raise ValueError(f"rank, reg_param and iterations must be positive: {self}")
        if self.implicit and not self.alpha >= 0:
            raise ValueError(f"alpha must not be negative: {self}")

    @property
    def implicit(self) -> bool:
        return self.alpha is not None

    @property
    def model(self) -> str:
        return "implicit" if self.implicit else "explicit"

    @property
    def name(self) -> str:
        """The hyperparameters formatted as a directory name."""
        return f"rank{self.rank}_reg{self.reg_param}_alpha{self.alpha}_iter{self.iterations}"


SEED = 42
LIST_LENGTH = 500
NUM_SUGGESTIONS = 10
USER_FRACTION = 0.3
TUNING_USER_FRACTION = 0.4

# Production model configurations.
IMPLICIT_CONFIG = ModelConfig(rank=20, reg_param=0.1, alpha=10.0, iterations=10)
EXPLICIT_CONFIG = ModelConfig(rank=10, reg_param=0.4, alpha=None, iterations=5)

# Hyperparameter values for grid search.
IMPLICIT_RANKS = (10, 15, 20)
WIDE_IMPLICIT_RANKS = (10, 15, 20, 30)
IMPLICIT_REG_PARAMS = (0.1, 0.5, 1.0)
IMPLICIT_ALPHAS = (1.0, 5.0, 10.0)
EXPLICIT_RANKS = (8, 10, 12, 16, 20)
EXPLICIT_REG_PARAMS = (0.2, 0.25, 0.3, 0.4)

# Default forest size and search benchmark parameters.
NUM_TREES = 10
BENCHMARK_QUERY_COUNTS = (
    1,
    10,
    100,
    1000,
    5000,
    10000,
    15000,
    20000,
    25000,
    50000,
    75000,
)
BENCHMARK_TREE_COUNTS = (5, 10, 15, 20, 25, 30)
NUM_BENCHMARK_QUERIES = 10000


def build_implicit_grid(
    ranks: Sequence[int] = IMPLICIT_RANKS,
    reg_params: Sequence[float] = IMPLICIT_REG_PARAMS,
    alphas: Sequence[float] = IMPLICIT_ALPHAS,
) -> list[ModelConfig]:
    """Return all distinct parameter combinations, sorted by rank, regularization and alpha."""
    return [
        ModelConfig(rank, float(reg_param), float(alpha), IMPLICIT_CONFIG.iterations)
        for rank, reg_param, alpha in sorted(set(product(ranks, reg_params, alphas)))
    ]


def build_explicit_grid(
    ranks: Sequence[int] = EXPLICIT_RANKS,
    reg_params: Sequence[float] = EXPLICIT_REG_PARAMS,
) -> list[ModelConfig]:
    """Return all distinct parameter combinations, sorted by regularization and rank."""
    return [
        ModelConfig(rank, float(reg_param), None, EXPLICIT_CONFIG.iterations)
        for reg_param, rank in sorted(set(product(reg_params, ranks)))
    ]
