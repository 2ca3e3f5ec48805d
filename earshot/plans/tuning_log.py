"""Reports on the hyperparameter tuning log, using the latest successful run per configuration."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import is_finite_number
from earshot.operators.frames import create_literal_frame
from earshot.settings import (
    IMPLICIT_ALPHAS,
    IMPLICIT_RANKS,
    IMPLICIT_REG_PARAMS,
    WIDE_IMPLICIT_RANKS,
    build_explicit_grid,
    build_implicit_grid,
)
from earshot.sources.tables import DataLocation, read_table

_PARAMETERS = ("rank", "reg_param", "alpha")
_IMPLICIT_METRICS = ("mean_ap", "precision_at_500")


def tuning_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot both implicit model metrics by alpha, for each rank and ``reg_param`` in the grid."""
    keys = ["measure", "rank", "reg_param"]
    alpha_columns = [
        F.expr(f"max(value) FILTER (WHERE alpha = {alpha}D) AS alpha_{alpha:g}")
        for alpha in IMPLICIT_ALPHAS
    ]
    pivoted_df = (
        _get_latest_metrics(read_table(spark, data, "tuning_runs"))
        .groupBy(keys)
        .agg(*alpha_columns)
    )
    grid_rows = product(_IMPLICIT_METRICS, IMPLICIT_RANKS, IMPLICIT_REG_PARAMS)
    grid_df = create_literal_frame(
        spark, grid_rows, "measure string, rank int, reg_param double"
    )
    return grid_df.join(pivoted_df, keys, "left")


def best_settings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select the best logged configuration for each metric, breaking ties by grid order."""
    sort_key = """if(measure = 'rmse',
                  array(value, reg_param, rank),
                  array(0D - value, rank, reg_param, alpha))"""
    best_run_expr = f"min_by(struct(run_id, rank, reg_param, alpha, value AS best_value), {sort_key})"
    runs_by_metric = _get_latest_metrics(
        read_table(spark, data, "tuning_runs")
    ).groupBy("measure")
    return runs_by_metric.agg(F.expr(f"{best_run_expr} AS winner")).select(
        "measure", "winner.*"
    )


def pending_settings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List configurations in either grid that have no successful run, with their failure counts."""
    grid_rows = [
        (config.model, position, config.rank, config.reg_param, config.alpha)
        for grid in (build_implicit_grid(WIDE_IMPLICIT_RANKS), build_explicit_grid())
        for position, config in enumerate(grid, start=1)
    ]
    schema = "model string, grid_pos int, rank int, reg_param double, alpha double"
    grid = create_literal_frame(spark, grid_rows, schema)

    has_implicit_metrics = is_finite_number("mean_ap") & is_finite_number(
        "precision_at_500"
    )
    is_successful = F.when(
        F.col("model") == "implicit", has_implicit_metrics
    ).otherwise(is_finite_number("rmse"))
    runs_df = _nullify_unused_alpha(read_table(spark, data, "tuning_runs"))
    attempts_df = runs_df.groupBy(F.struct("model", *_PARAMETERS).alias("setting")).agg(
        F.bool_or(is_successful).alias("finished"), F.expr("count(*) AS n_runs")
    )
    status_df = grid.join(
        attempts_df, F.struct("model", *_PARAMETERS) == F.col("setting"), "left"
    )
    pending_df = status_df.filter("finished IS NOT TRUE")
    return pending_df.selectExpr(*grid.columns, "coalesce(n_runs, 0) AS n_failed")


def _nullify_unused_alpha(runs_df: DataFrame) -> DataFrame:
    return runs_df.withColumn("alpha", F.expr("if(model = 'explicit', NULL, alpha)"))


def _get_latest_metrics(runs_df: DataFrame) -> DataFrame:
    """Return the latest finite ``value`` and its ``run_id`` for each metric and configuration."""
    metrics_df = _nullify_unused_alpha(runs_df).unpivot(
        ["run_id", "model", *_PARAMETERS],
        [*_IMPLICIT_METRICS, "rmse"],
        "measure",
        "value",
    )
    valid_df = metrics_df.filter(
        F.expr(
            "model = if(measure = 'rmse', 'explicit', 'implicit') AND rank IS NOT NULL"
        )
        & is_finite_number("reg_param")
        & (is_finite_number("alpha") | F.expr("model = 'explicit'"))
        & is_finite_number("value")
    )
    return valid_df.groupBy("measure", *_PARAMETERS).agg(
        F.expr("max(run_id) AS run_id"), F.expr("max_by(value, run_id) AS value")
    )
