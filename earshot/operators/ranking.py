"""Ranking metrics for track recommendations, evaluated against held-out plays.

Recommendations have one row per ``user_id`` with an array of ``tracks`` in rank order. A user's
ground truth is the set of distinct tracks in their held-out plays. Each ground-truth track is
matched to its first position in the array, so arrays are never exploded, a duplicate recommendation
counts as one hit, and the values collected per user stay bounded. A model's recommendations are far
larger than the ground truth, so the ground truth is attached to the search queries and only the
hits are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.measures import average_precision, hit_positions, hits_at_k
from earshot.operators.exact_search import ExactIndex
from earshot.operators.frames import top_n_rows, fill_missing_groups
from earshot.operators.models import FactorModel, user_ids, filter_user_vectors
from earshot.operators.plays import PAIR_KEY, distinct_pairs
from earshot.operators.skew import (
    collect_distinct_values,
    skew_join,
    apply_bloom_filter,
)
from earshot.operators.training import TrainingSet
from earshot.session import KEY_ROWS
from earshot.settings import LIST_LENGTH
from earshot.sources.staging import stage
from earshot.sources.tables import HELD_OUT_SPLITS


@dataclass(frozen=True)
class RankingEvaluator:
    """Evaluator that prepares a held-out split once for all models fitted to one training set.

    Only plays whose user and track are known to the training set are evaluated.
    """

    truth: DataFrame
    pieces: DataFrame
    users: DataFrame
    n_pieces: int
    n_users: int
    n_tracks: int

    @classmethod
    def of(cls, held_out: DataFrame, training: TrainingSet) -> RankingEvaluator:
        """Build an evaluator, encoding the held-out plays with the training set's dictionaries."""
        ground_truth = stage(distinct_pairs(training.dictionaries.renumber(held_out)))
        chunks = _chunk_ground_truth(ground_truth)
        counts = chunks.selectExpr("count(*)", "count(DISTINCT user_id)").first()
        return cls(ground_truth, chunks, user_ids(chunks), *counts, training.n_tracks)

    def measure(self, model: FactorModel, k: int = LIST_LENGTH) -> dict[str, Any]:
        """Compute :func:`average_metrics` for the model's top ``k``, including played tracks."""
        index = ExactIndex.build(model.tracks, self.n_tracks)
        results = index.search(_build_queries(self.pieces, model), k, self.n_pieces)
        return self._summary(_evaluate_chunks(results, k), k)

    def measure_chart(
        self, top_tracks: DataFrame, k: int = LIST_LENGTH
    ) -> dict[str, Any]:
        """Compute :func:`average_metrics` for an index-encoded :func:`get_top_tracks` baseline."""
        return self._summary(
            _evaluate_positions(
                skew_join(self.truth, top_tracks, "track_id", "left"), k
            ),
            k,
        )

    @staticmethod
    def _summary(user_metrics: DataFrame, k: int) -> dict[str, Any]:
        return average_metrics(user_metrics, k).first().asDict()


def extract_served_tracks(served: DataFrame) -> DataFrame:
    """Extract served track ids. Null entries keep their position; a null array becomes empty."""
    return served.selectExpr(
        "user_id", "coalesce(recommendations.track_id, array()) AS tracks"
    )


def build_ground_truth(held_out: DataFrame, known_tracks: DataFrame) -> DataFrame:
    """Return each user's ``id`` and sorted ``true_tracks``, limited to ``known_tracks``."""
    plays = skew_join(
        held_out.select(*PAIR_KEY),
        known_tracks.select("track_id"),
        "track_id",
        "semi",
        held_out,
    )
    user_tracks = collect_distinct_values(plays, "track_id", "tracks", like=held_out)
    return user_tracks.selectExpr("user_id AS id", "sort_array(tracks) AS true_tracks")


def get_top_tracks(track_stats: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tracks by ``listeners`` with ``pos``, breaking ties by ``track_id``."""
    return top_n_rows(track_stats, [F.desc("listeners"), "track_id"], k).drop(
        "listeners"
    )


def join_list_positions(
    plays: DataFrame, recs: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner join plays to recommendations, adding list length ``n_listed`` and track rank ``pos``.

    ``pos`` is 1-based, or null if the track is not recommended. See :func:`skew_join` for ``like``.
    """
    return skew_join(plays, recs, "user_id", like=like, long_lists=True).selectExpr(
        *plays.columns,
        "bigint(size(tracks)) AS n_listed",
        "nullif(int(array_position(tracks, track_id)), 0) AS pos",
    )


def evaluate_recommendations(
    recs: DataFrame, held_out: DataFrame, k: int, *group_cols: str
) -> DataFrame:
    """Compute ``n_true``, ``hit_positions`` and metrics per user in both ``recs`` and ``held_out``.

    Each group defined by ``group_cols``, such as ``split``, is evaluated separately.
    """
    return _evaluate_positions(
        join_list_positions(distinct_pairs(held_out, *group_cols), recs, like=held_out),
        k,
    )


def evaluate_top_tracks(
    top_tracks: DataFrame, held_out: DataFrame, k: int, *group_cols: str
) -> DataFrame:
    """Like :func:`evaluate_recommendations`, with one :func:`get_top_tracks` list for all users."""
    ground_truth = distinct_pairs(held_out, *group_cols)
    return _evaluate_positions(
        skew_join(ground_truth, top_tracks, "track_id", "left", like=held_out), k
    )


def evaluate_model(
    model: FactorModel, held_out: DataFrame, k: int, *group_cols: str
) -> DataFrame:
    """Like :func:`evaluate_recommendations`, for the model's top ``k``. Ignores unknown tracks."""
    chunks = _chunk_ground_truth(
        stage(distinct_pairs(model.on_known_tracks(held_out), *group_cols))
    )
    results = ExactIndex.build(model.tracks).search(
        _build_queries(chunks, model), k, chunks.count()
    )
    return _evaluate_chunks(results, k, *group_cols)


def with_ranking_metrics(hits: DataFrame, k: int) -> DataFrame:
    """Add ``precision_at_<k>`` and ``average_precision``, from ``hit_positions`` and ``n_true``.

    Precision divides by ``k`` even if the list is shorter. Average precision has no cutoff.
    """
    return hits.withColumns(
        {
            f"precision_at_{k}": hits_at_k("hit_positions", k) / k,
            "average_precision": average_precision("hit_positions", "n_true"),
        }
    )


def average_metrics(user_metrics: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Compute ``n_users``, mean ``precision_at_<k>`` and ``mean_ap``, grouped by ``group_cols``."""
    return user_metrics.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_users"),
        F.expr(f"avg(precision_at_{k}) AS precision_at_{k}"),
        F.expr("avg(average_precision) AS mean_ap"),
    )


def average_metrics_by_split(user_metrics: DataFrame, k: int) -> DataFrame:
    """Compute :func:`average_metrics` per held-out split, with null metrics for an empty split."""
    return fill_missing_groups(
        average_metrics(user_metrics, k, "split"), ["n_users"], split=HELD_OUT_SPLITS
    )


def remove_played_tracks(recs: DataFrame, plays: DataFrame) -> DataFrame:
    """Remove nulls, duplicates and played tracks. ``n_heard`` counts the played tracks removed."""
    candidates = apply_bloom_filter(plays.select(*PAIR_KEY), recs.select("user_id"))
    matched = join_list_positions(candidates, recs, like=plays).filter(
        "pos IS NOT NULL"
    )
    played = collect_distinct_values(
        matched.select(*PAIR_KEY), "track_id", "heard", like=plays
    )
    return recs.join(played.hint("merge"), "user_id", "left").selectExpr(
        "user_id",
        "array_except(array_compact(tracks), coalesce(heard, array())) AS tracks",
        "bigint(coalesce(array_size(heard), 0)) AS n_heard",
    )


def _evaluate_positions(positions: DataFrame, k: int) -> DataFrame:
    hits = positions.groupBy(positions.drop("track_id", "pos").columns).agg(
        F.expr("count(*) AS n_true"),
        F.expr("sort_array(collect_list(pos)) AS hit_positions"),
    )
    return with_ranking_metrics(hits, k)


def _chunk_ground_truth(ground_truth: DataFrame) -> DataFrame:
    """Chunk staged distinct pairs into bounded per-user ``true_tracks`` arrays, keyed by ``id``."""
    max_rows = KEY_ROWS.of(ground_truth.sparkSession)
    hot_users = ground_truth.groupBy("user_id").count().filter(f"count > {max_rows}")
    hot_users = stage(
        hot_users.selectExpr("user_id", f"ceil(count / {max_rows}) AS pieces")
    )
    salt = F.expr("pmod(xxhash64(track_id), pieces) AS piece")
    keys = ground_truth.drop("track_id").columns
    grouped = skew_join(ground_truth, hot_users, "user_id", "left").groupBy(*keys, salt)
    chunks = grouped.agg(F.expr("collect_list(track_id) AS true_tracks"))
    return stage(
        chunks.withColumn("id", F.to_json(F.struct(*keys, "piece"))).drop("piece")
    )


def _build_queries(chunks: DataFrame, model: FactorModel) -> DataFrame:
    vectors = filter_user_vectors(model.users, chunks).toDF("user_id", "vector")
    # Force a sort-merge join: Spark underestimates arrays and would broadcast oversized chunks.
    return chunks.join(vectors.hint("merge"), "user_id")


def _evaluate_chunks(results: DataFrame, k: int, *group_cols: str) -> DataFrame:
    chunk_hits = results.withColumn("hits", hit_positions("neighbors", "true_tracks"))
    hits = chunk_hits.groupBy(*group_cols, "user_id").agg(
        F.expr("sum(size(true_tracks)) AS n_true"),
        F.expr("sort_array(flatten(collect_list(hits))) AS hit_positions"),
    )
    return with_ranking_metrics(hits, k)
