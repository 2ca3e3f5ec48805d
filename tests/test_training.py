"""Test that training is deterministic given the data and seed, with quality on par with Spark ML."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from earshot.functions.measures import rmse
from earshot.operators.models import FactorModel
from earshot.operators.plays import usable
from earshot.operators.ranking import RankingEvaluator
from earshot.operators.training import TrainingSet
from earshot.session import map_concurrently
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG
from earshot.sources.tables import read_table, read_tables


@pytest.mark.parametrize(
    "setting", [IMPLICIT_CONFIG, EXPLICIT_CONFIG], ids=["implicit", "explicit"]
)
def test_model_depends_on_seed_not_block_partitioning(spark, cramped, messy, setting):
    def fit_factors(case):
        session, seed, concurrency = case
        training_set = TrainingSet.of(usable(read_table(session, messy, "plays_train")))
        with training_set.fitter(seed, concurrency) as fit:
            model = fit(replace(setting, rank=4, iterations=2))
        return np.array([row.features for row in sorted(model.entries().collect())])

    cases = [(spark, 1, 1), (cramped, 1, 1), (cramped, 1, 3), (spark, 2, 1)]
    baseline, partitioned, concurrent, reseeded = map_concurrently(
        spark, fit_factors, cases
    )
    assert partitioned == pytest.approx(baseline, abs=1e-5)
    assert concurrent == pytest.approx(baseline, abs=1e-5)
    assert reseeded != pytest.approx(baseline, abs=1e-2)


def test_both_models_are_comparable_to_spark_ml_on_held_out_plays(spark, samples):
    train_df, test_df = map(
        usable, read_tables(spark, samples / "sf0.01", "plays_train", "plays_test")
    )
    training_set = TrainingSet.of(train_df)
    evaluator = RankingEvaluator.of(test_df, training_set)
    encode_ids = training_set.dictionaries.renumber

    def fit_model_and_baseline(setting):
        als_model = ALS(
            rank=setting.rank,
            regParam=setting.reg_param,
            alpha=setting.alpha or 0.0,
            maxIter=setting.iterations,
            implicitPrefs=setting.implicit,
            nonnegative=setting.implicit,
            numUserBlocks=1,
            numItemBlocks=1,
            userCol="user_id",
            itemCol="track_id",
            ratingCol="count",
            seed=1,
        ).fit(training_set.pairs if setting.implicit else encode_ids(train_df))
        factor_dfs = als_model.userFactors, als_model.itemFactors
        vector_dfs = (
            df.selectExpr("bigint(id) AS id", "features AS vector") for df in factor_dfs
        )
        return training_set.fit(setting, 1), FactorModel(*vector_dfs, setting)

    implicit_models, explicit_models = map_concurrently(
        spark, fit_model_and_baseline, [IMPLICIT_CONFIG, EXPLICIT_CONFIG]
    )
    metric, baseline_metric = (
        evaluator.measure(model)["mean_ap"] for model in implicit_models
    )
    assert metric > 0.85 * baseline_metric
    prediction_dfs = (model.predict(encode_ids(test_df)) for model in explicit_models)
    metric, baseline_metric = (
        df.agg(rmse("score")).first()[0] for df in prediction_dfs
    )
    assert metric < 1.05 * baseline_metric
