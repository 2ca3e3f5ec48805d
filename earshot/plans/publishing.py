"""Jobs that train and publish the models used for serving, monitoring and refits."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import average_precision, hit_positions
from earshot.operators.exact_search import exact_search
from earshot.operators.frames import union_with_label
from earshot.operators.models import FactorModel
from earshot.operators.plays import KINDS, usable
from earshot.operators.ranking import build_ground_truth
from earshot.operators.training import TrainingSet
from earshot.session import map_concurrently
from earshot.settings import (
    EXPLICIT_CONFIG,
    IMPLICIT_CONFIG,
    LIST_LENGTH,
    SEED,
    ModelConfig,
)
from earshot.sources.files import list_complete_tables
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_table, read_tables


def publish_factor_tables(
    spark: SparkSession,
    data: DataLocation,
    *,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit the implicit and explicit models on the full training split and write their factors.

    ``user_factors.parquet`` and ``track_factors.parquet`` contain each id, its index and its
    vector from each model. Returns the union of both tables.
    """
    output = Output.of(spark, "publish_factor_tables", data, output_dir)
    training = TrainingSet.of(usable(read_table(spark, data, "plays_train")))
    models = training.fit_each((IMPLICIT_CONFIG, EXPLICIT_CONFIG), seed)

    def write_factor_table(kind: str) -> DataFrame:
        factors = training.dictionaries.side(kind).toDF(f"{kind}_id", "id")
        for model, vector_col in zip(models, ("features", "count_features")):
            factors = factors.join(model.side(kind).toDF("id", vector_col), "id")
        saved_factors = output.table(f"{kind}_factors.parquet", factors)
        return saved_factors.withColumnRenamed(f"{kind}_id", "label")

    tables = dict(zip(KINDS, map_concurrently(spark, write_factor_table, KINDS)))
    settings = {model.setting.model: asdict(model.setting) for model in models}
    output.report(n_users=training.n_users, n_tracks=training.n_tracks, **settings)
    return union_with_label("kind", tables)


def retrain_and_promote(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    k: int = LIST_LENGTH,
    stored_dims: int = IMPLICIT_CONFIG.rank,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Retrain the implicit model with the feed added, and promote it if it beats the stored one.

    Both models are evaluated on the validation users they have in common. A better candidate is
    saved to a new version directory under ``models`` and then recorded in ``promoted``; the latest
    promoted version is current. Writes and returns ``comparison``, and reports each model's mean
    average precision and the promotion decision.
    """
    output = Output.of(spark, "retrain_and_promote", data, output_dir)
    tables = read_tables(spark, data, "plays_train", "play_feed", "plays_validation")
    train, feed, validation = map(usable, tables)
    events = stage(feed.drop("played_at").distinct().drop("event_id"))
    training = TrainingSet.of(train.unionByName(events))
    candidate_model = training.labelled(training.fit(setting, seed))
    ground_truth = stage(
        build_ground_truth(validation, training.dictionaries.side("track"))
    )
    stored_model = FactorModel.stored_implicit(spark, data, stored_dims)
    comparison = output.table(
        "comparison", _compare_models(ground_truth, candidate_model, stored_model, k)
    )
    summary = comparison.filter("stored_ap IS NOT NULL").selectExpr(
        "count(*) AS n_shared_users",
        "avg(new_ap) AS new_map",
        "avg(stored_ap) AS stored_map",
        "coalesce(sum(new_ap - stored_ap) > 0, false) AS promoted",
    )
    decision = summary.first().asDict()
    versions = list_complete_tables(spark, output.path("promoted"))
    if decision["promoted"]:
        versions.append(f"{int(max(versions, default=0)) + 1:06d}")
        candidate_model.save(output.child(f"models/{versions[-1]}"))
        output.table(f"promoted/{versions[-1]}", summary)
    current_location = output.path(f"models/{versions[-1]}") if versions else "stored"
    output.report(**asdict(setting), **decision, current=current_location)
    return comparison.withColumn("promoted", F.lit(decision["promoted"]))


def _compare_models(
    ground_truth: DataFrame,
    candidate_model: FactorModel,
    stored_model: FactorModel,
    k: int,
) -> DataFrame:
    """Return the candidate's recommendations and both models' average precision for each user.

    The stored model's average precision is joined in before the candidate search, to avoid
    shuffling the recommendation lists.
    """

    def evaluate(model: FactorModel, users: DataFrame) -> DataFrame:
        results = exact_search(stage(users.join(model.users, "id")), model.tracks, k)
        hits = results.withColumn("hits", hit_positions("neighbors", "true_tracks"))
        return hits.withColumn("ap", average_precision("hits", "size(true_tracks)"))

    stored_ap = (
        evaluate(stored_model, ground_truth)
        .groupBy("id")
        .agg(F.expr("collect_list(ap) AS before"))
    )
    return evaluate(
        candidate_model, ground_truth.join(stored_ap, "id", "left")
    ).selectExpr(
        "id AS user_id",
        "neighbors AS recommended",
        "ap AS new_ap",
        "explode_outer(before) AS stored_ap",
    )
