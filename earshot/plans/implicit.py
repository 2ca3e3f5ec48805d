"""Training and inference jobs for the implicit-feedback model, which ranks tracks by preference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import hit_positions
from earshot.functions.vectors import format_vector
from earshot.operators.exact_search import ExactIndex
from earshot.operators.forest import Forest, with_score_thresholds, with_recall
from earshot.operators.frames import create_literal_frame
from earshot.operators.models import export_users, user_ids
from earshot.operators.plays import usable
from earshot.operators.ranking import (
    RankingEvaluator,
    evaluate_model,
    average_metrics,
    build_ground_truth,
    with_ranking_metrics,
)
from earshot.operators.sampling import UserSampler, sample_users
from earshot.operators.training import TrainingSet
from earshot.session import map_concurrently, run_concurrently
from earshot.settings import (
    IMPLICIT_CONFIG,
    LIST_LENGTH,
    SEED,
    NUM_TREES,
    USER_FRACTION,
    ModelConfig,
)
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage, staging_scope
from earshot.sources.tables import PLAY_TABLES, DataLocation, read_tables
from earshot.sources.vector_files import parse_valid_vectors


def implicit_model_run(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    user_fraction: float = USER_FRACTION,
    k: int = LIST_LENGTH,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on a sample of users and evaluate the top-``k`` recommendations for each test user.

    Writes and returns ``test_lists``. Also saves the ``model`` and exports the user vectors to
    ``all_users.csv`` and ``test_users.csv``. Reports mean precision and mean average precision.
    """
    output = Output.of(spark, "implicit_model_run", data, output_dir)
    train, validation, test = map(usable, read_tables(spark, data, *PLAY_TABLES))
    training = TrainingSet.of(
        stage(sample_users(train, validation, user_fraction, seed))
    )

    fitted_model, (ground_truth, n_test_users) = run_concurrently(
        spark,
        lambda: training.fit(setting, seed),
        lambda: _build_test_ground_truth(test, training),
    )
    model = training.labelled(fitted_model).save(output.child("model"))

    def evaluate_recommendations() -> DataFrame:
        index = ExactIndex.build(model.tracks, training.n_tracks)
        hits = index.search(
            ground_truth.join(model.users, "id"), k, n_test_users
        ).select(
            F.expr("id AS user_id"),
            F.expr("neighbors AS recommended"),
            "true_tracks",
            hit_positions("neighbors", "true_tracks").alias("hit_positions"),
            F.expr("size(true_tracks) AS n_true"),
        )
        return output.table(
            "test_lists", with_ranking_metrics(hits, k).drop("hit_positions", "n_true")
        )

    results, _ = run_concurrently(
        spark,
        evaluate_recommendations,
        lambda: export_users(model.users, ground_truth, output),
    )
    output.report(**asdict(setting), **average_metrics(results, k).first().asDict())
    return results


def implicit_factors(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    k: int = LIST_LENGTH,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on the full training split, save the ``model``, and report its validation metrics."""
    output = Output.of(spark, "implicit_factors", data, output_dir)
    train, validation = map(
        usable, read_tables(spark, data, "plays_train", "plays_validation")
    )
    training = TrainingSet.of(train)
    model = training.labelled(training.fit(setting, seed)).save(output.child("model"))
    metrics = average_metrics(evaluate_model(model, validation, k), k).first()
    output.report(**asdict(setting), **metrics.asDict())
    return model.entries()


def implicit_recommend_unheard(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    k: int = LIST_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit on the full training split and recommend ``k`` unplayed tracks to each test user."""
    train, test = map(usable, read_tables(spark, data, "plays_train", "plays_test"))
    training = TrainingSet.of(train)
    model = training.labelled(training.fit(setting, seed))
    return model.recommend(k, audience=test, heard=train).selectExpr(
        "id AS user_id", "neighbors AS tracks", "bigint(size(neighbors)) AS n_tracks"
    )


def implicit_sample_size_curve(
    spark: SparkSession,
    data: DataLocation,
    *,
    user_percents: Sequence[int] = (10, 30, 40, 100),
    setting: ModelConfig = IMPLICIT_CONFIG,
    k: int = LIST_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Compute a learning curve of validation metrics by percentage of users sampled for training.

    Samples are nested so that the curve reflects sample size rather than sampling noise.
    """
    train, validation = map(
        usable, read_tables(spark, data, "plays_train", "plays_validation")
    )
    sampler = UserSampler.of(train, validation, seed)

    def evaluate_sample_size(percent: int) -> tuple:
        with staging_scope():
            training = TrainingSet.of(stage(sampler.sample(percent / 100)))
            model, evaluator = run_concurrently(
                spark,
                lambda: training.fit(setting, seed),
                lambda: RankingEvaluator.of(validation, training),
            )
            return percent, training.n_users, *evaluator.measure(model, k).values()

    schema = (
        "user_percent int, n_train_users bigint, "
        f"n_users bigint, precision_at_{k} double, mean_ap double"
    )
    return create_literal_frame(
        spark, map_concurrently(spark, evaluate_sample_size, user_percents), schema
    )


def train_then_search(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    user_fraction: float = USER_FRACTION,
    k: int = LIST_LENGTH,
    n_trees: int = NUM_TREES,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on a user sample, then find each user's ``k`` nearest test users with a forest index.

    Writes the vectors to ``query_lines`` and ``corpus_lines``, using the user index as the line
    number, and reads them back for the search. Also writes ``forest`` and ``neighbors``, and
    reports the mean recall against exact search.
    """
    output = Output.of(spark, "train_then_search", data, output_dir)
    train, validation, test = map(usable, read_tables(spark, data, *PLAY_TABLES))
    training = TrainingSet.of(
        stage(sample_users(train, validation, user_fraction, seed))
    )
    model, test_users = run_concurrently(
        spark,
        lambda: training.fit(setting, seed),
        lambda: stage(user_ids(training.dictionaries.renumber(test))),
    )

    def round_trip_vectors(table_name: str, vectors: DataFrame) -> DataFrame:
        lines = vectors.select(
            F.expr("id AS line_no"), format_vector("vector").alias("features")
        )
        return parse_valid_vectors(output.table(table_name, lines), setting.rank)

    queries, corpus = run_concurrently(
        spark,
        lambda: round_trip_vectors("query_lines", model.users),
        lambda: round_trip_vectors("corpus_lines", model.users.join(test_users, "id")),
    )
    forest, queries_with_thresholds = run_concurrently(
        spark,
        lambda: Forest.build(corpus, output.child("forest"), n_trees, seed),
        lambda: stage(
            with_score_thresholds(
                ExactIndex.build(corpus).search(queries, k, training.n_users)
            )
        ),
    )
    users = queries_with_thresholds.join(
        training.dictionaries.side("user").toDF("user_id", "id"), "id"
    )
    users = users.join(test_users.selectExpr("id", "true AS tested"), "id", "left")
    results = with_recall(forest.search(users, k, training.n_users)).selectExpr(
        "user_id",
        "id AS user_idx",
        "vector AS features",
        "tested IS TRUE AS in_corpus",
        "neighbors",
        "recall",
    )
    results = output.table("neighbors", results)
    output.report(
        **asdict(setting), mean_recall=results.selectExpr("avg(recall)").first()[0]
    )
    return results.drop("recall")


def _build_test_ground_truth(
    test: DataFrame, training: TrainingSet
) -> tuple[DataFrame, int]:
    """Return each test user's ``id`` and ``true_tracks`` seen in training, plus the user count."""
    ground_truth = stage(build_ground_truth(test, training.dictionaries.side("track")))
    return ground_truth, ground_truth.count()
