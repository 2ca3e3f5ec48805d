"""Training of matrix factorization models on plays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.draws import hash_uniform
from earshot.operators.alternating import PairBlocks
from earshot.operators.dictionaries import Dictionaries
from earshot.operators.frames import create_literal_frame
from earshot.operators.models import FactorModel
from earshot.operators.plays import KINDS, PAIR_KEY
from earshot.operators.sampling import split_rows, split_sizes
from earshot.session import map_concurrently, run_concurrently
from earshot.settings import ModelConfig
from earshot.sources.staging import stage


@dataclass(frozen=True)
class TrainingSet:
    """Valid plays, index-encoded and aggregated per user-track pair once for reuse across fits.

    Fitted models identify users and tracks by index, which makes them cheaper to evaluate. Use
    :meth:`labelled` to restore the original ids.
    """

    dictionaries: Dictionaries
    pairs: DataFrame
    n_rows: int
    n_pairs: int
    n_users: int
    n_tracks: int

    @classmethod
    def of(
        cls, plays: DataFrame, dictionaries: Dictionaries | None = None
    ) -> TrainingSet:
        """Encode plays with ``dictionaries``, which must cover them, or fit new ones if omitted.

        The plays are read several times, so stage them if they are expensive to compute.
        """
        dictionaries = dictionaries or Dictionaries.fit(plays)
        pairs = stage(dictionaries.pair_totals(plays.select(*PAIR_KEY, "count")))
        size_exprs = (f"max(idx + 1) FILTER (WHERE kind = '{kind}')" for kind in KINDS)
        (n_rows, n_pairs), (n_users, n_tracks) = run_concurrently(
            plays.sparkSession,
            pairs.selectExpr("sum(n_rows)", "count(*)").fillna(0).first,
            dictionaries.entries().selectExpr(*size_exprs).fillna(0).first,
        )
        return cls(dictionaries, pairs, n_rows, n_pairs, n_users, n_tracks)

    def fit(self, setting: ModelConfig, seed: int) -> FactorModel:
        """Fit a model by alternating least squares (ALS) with random initialization."""
        with self.fitter(seed) as fit:
            return fit(setting)

    def fit_each(self, configs: Iterable[ModelConfig], seed: int) -> list[FactorModel]:
        """Fit a few configs concurrently, partitioning the pairs once for all of them."""
        with self.fitter(seed) as fit:
            return map_concurrently(self.pairs.sparkSession, fit, configs)

    @contextmanager
    def fitter(
        self, seed: int, parallelism: int = 1
    ) -> Iterator[Callable[[ModelConfig], FactorModel]]:
        """Yield a fit function, with pairs partitioned once for ``parallelism`` concurrent fits.

        Track vectors are initialized from a hash of the seed and track index, and every step is
        solved exactly, so the model is reproducible from the data and seed under any partitioning.
        """
        if not self.n_pairs:
            empty = create_literal_frame(
                self.pairs.sparkSession, [], "id bigint, vector array<float>"
            )
            yield partial(FactorModel, empty, empty)
        else:
            with PairBlocks.deal(self.pairs, parallelism).cached() as blocks:
                yield partial(self._fit, blocks, seed)

    def labelled(self, model: FactorModel) -> FactorModel:
        """Return the model with its indices mapped back to the original ids."""

        def restore_ids(kind: str) -> DataFrame:
            labels = self.dictionaries.side(kind).toDF("label", "id")
            return (
                model.side(kind).join(labels, "id").selectExpr("label AS id", "vector")
            )

        return FactorModel(*map(restore_ids, KINDS), model.setting)

    def numbered_tracks(self, tracks: DataFrame) -> DataFrame:
        """Replace track vector ids with indices, dropping tracks missing from the dictionary."""
        known_tracks = tracks.join(
            self.dictionaries.side("track"), F.expr("id = track_id")
        )
        return known_tracks.selectExpr("track_idx AS id", "vector")

    def _fit(self, blocks: PairBlocks, seed: int, setting: ModelConfig) -> FactorModel:
        initial_values = [
            hash_uniform(seed, f"start {i}", "id") / setting.rank**0.5
            for i in range(setting.rank)
        ]
        tracks = self.dictionaries.side("track").selectExpr("track_idx AS id")
        factors = blocks.last_sweep(
            tracks.withColumn("vector", F.array(initial_values)), setting
        )
        vectors = (
            df.selectExpr("id", "CAST(vector AS array<float>) AS vector")
            for df in factors
        )
        return FactorModel(*vectors, setting)


@dataclass(frozen=True)
class Holdout:
    """A random train/validation/test split of one plays dataset."""

    training: TrainingSet
    held_out: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(cls, plays: DataFrame, seed: int) -> Holdout:
        """Split plays 60/20/20, with users and tracks indexed over the full dataset."""
        plays = split_rows(plays, seed).select("split", *PAIR_KEY, "count")
        training, sizes = run_concurrently(
            plays.sparkSession,
            lambda: TrainingSet.of(
                plays.filter("split = 'train'"), Dictionaries.fit(plays)
            ),
            lambda: split_sizes(plays),
        )
        return cls(training, plays.filter("split != 'train'"), sizes)

    def share(self, split: str) -> DataFrame:
        """Return the plays in the ``validation`` or ``test`` split."""
        return self.held_out.filter(F.col("split") == split).drop("split")
