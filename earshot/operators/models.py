"""Matrix factorization models that score a user-track pair by the dot product of its vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.measures import predicted_count
from earshot.functions.vectors import dot, is_valid_vector
from earshot.operators.exact_search import exact_search
from earshot.operators.frames import union_with_label
from earshot.operators.plays import (
    KINDS,
    PAIR_KEY,
    distinct_ids,
    join_user_and_track_tables,
)
from earshot.operators.skew import filter_by_keys, skew_join, stage_if_large
from earshot.session import map_concurrently
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG, ModelConfig
from earshot.sources.outputs import Output
from earshot.sources.tables import DataLocation, read_tables


@dataclass(frozen=True)
class FactorModel:
    """User and track factors (``id``, ``vector``) and the config they were trained with."""

    users: DataFrame
    tracks: DataFrame
    setting: ModelConfig

    @classmethod
    def stored_implicit(
        cls, spark: SparkSession, location: DataLocation, dims: int
    ) -> FactorModel:
        """Load the implicit model from ``features`` in ``user_factors`` and ``track_factors``."""
        users, tracks = _load_factors(spark, location, "features", dims)
        return cls(users, tracks, replace(IMPLICIT_CONFIG, rank=dims))

    @classmethod
    def stored_explicit(
        cls, spark: SparkSession, location: DataLocation, dims: int
    ) -> FactorModel:
        """Load the explicit model from the ``count_features`` column of the factor tables."""
        users, tracks = _load_factors(spark, location, "count_features", dims)
        return cls(users, tracks, replace(EXPLICIT_CONFIG, rank=dims))

    @classmethod
    def load(cls, output: Output) -> FactorModel:
        """Load a model written to ``output`` by :meth:`save`."""
        if not (config := output.noted("setting")):
            raise FileNotFoundError(f"{output.folder} holds no complete model")
        return cls(output.read("users"), output.read("tracks"), ModelConfig(**config))

    def save(self, output: Output) -> FactorModel:
        """Write the vectors and config, overwriting any existing model. Return the saved model."""

        def write_factors(kind: str) -> DataFrame:
            vectors = self.side(kind).selectExpr(
                "id", "CAST(vector AS array<float>) AS vector"
            )
            return output.table(f"{kind}s", vectors)

        # An empty config marks the model incomplete, so an interrupted save cannot mix two models.
        output.note("setting", {})
        users, tracks = map_concurrently(output.spark, write_factors, KINDS)
        output.note("setting", asdict(self.setting))
        return FactorModel(users, tracks, self.setting)

    def side(self, kind: str) -> DataFrame:
        """Return the user or track vectors, depending on ``kind``."""
        return {"user": self.users, "track": self.tracks}[kind]

    def entries(self) -> DataFrame:
        """Return all vectors in one DataFrame with columns ``kind``, ``label`` and ``features``."""
        all_vectors = union_with_label(
            "kind", {kind: self.side(kind) for kind in KINDS}
        )
        return all_vectors.toDF("kind", "label", "features")

    def on_known_tracks(self, plays: DataFrame) -> DataFrame:
        """Filter plays to the tracks that have a vector in the model."""
        return filter_by_tracks(plays, self.tracks)

    def predict(
        self, plays: DataFrame, cold: Literal["null", "drop"] = "null"
    ) -> DataFrame:
        """Add ``score`` and the predicted play count, ``prediction``, to each row.

        Cold-start rows, whose user or track has no vector, get nulls or are dropped per ``cold``.
        """
        users = self.users.toDF("user_id", "user_vector")
        tracks = self.tracks.toDF("track_id", "track_vector")
        joined = join_user_and_track_tables(
            plays, users, tracks, {"null": "left", "drop": "inner"}[cold]
        )
        score = dot("user_vector", "track_vector", self.setting.rank)
        scored = joined.select(*plays.columns, score.alias("score"))
        return scored.withColumn("prediction", predicted_count("score"))

    def recommend(
        self, k: int, audience: DataFrame | None = None, heard: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` tracks per user, in the output schema of :func:`exact_search`.

        If ``audience`` is given, only its users are included. Pairs in ``heard`` are excluded.
        """
        users = (
            self.users
            if audience is None
            else filter_user_vectors(self.users, audience)
        )
        exclusions = None if heard is None else build_exclusions(heard, audience)
        return exact_search(users, self.tracks, k, exclusions)


def select_valid_vectors(
    factors: DataFrame, kind: str, column: str, dims: int
) -> DataFrame:
    """Select ``id`` and ``vector`` from the rows of a factor table that have a valid vector."""
    valid_factors = factors.filter(is_valid_vector(column, dims))
    return valid_factors.selectExpr(f"{kind}_id AS id", f"{column} AS vector")


def user_ids(plays: DataFrame) -> DataFrame:
    """Return the distinct users in ``plays`` as an ``id`` column."""
    return distinct_ids(plays, "user").toDF("id")


def filter_user_vectors(vectors: DataFrame, plays: DataFrame) -> DataFrame:
    """Filter user vectors to the users that appear in ``plays``."""
    return vectors.join(user_ids(plays), "id", "semi")


def filter_by_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Filter plays to the tracks that have a vector in ``tracks``."""
    return skew_join(plays, tracks.selectExpr("id AS track_id"), "track_id", "semi")


def build_exclusions(heard: DataFrame, audience: DataFrame | None = None) -> DataFrame:
    """Convert played pairs to search exclusions, limited to the users in ``audience`` if given."""
    if audience is not None:
        heard = stage_if_large(
            filter_by_keys(
                heard.select(*PAIR_KEY), stage_if_large(distinct_ids(audience, "user"))
            )
        )
    return heard.selectExpr("user_id AS id", "track_id AS neighbor")


def export_users(
    users: DataFrame, test_ids: DataFrame, output: Output
) -> dict[str, DataFrame]:
    """Write all user vectors and the subset in ``test_ids`` as text files, and return both."""
    exports = {"all_users": users, "test_users": users.join(test_ids, "id", "semi")}
    map_concurrently(
        output.spark, lambda name: output.vector_file(name, exports[name]), exports
    )
    return exports


def _load_factors(
    spark: SparkSession, location: DataLocation, column: str, dims: int
) -> list[DataFrame]:
    tables = read_tables(spark, location, "user_factors", "track_factors")
    return [
        select_valid_vectors(table, kind, column, dims)
        for table, kind in zip(tables, KINDS)
    ]
