"""Jobs that sample or split a play file. Results are deterministic for the same files and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.sampling import (
    UserSampler,
    covering_sample,
    sample_rows,
    split_rows,
    split_sizes,
    stratified_sample,
)
from earshot.settings import SEED, USER_FRACTION
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import (
    DataLocation,
    read_table,
    read_plays_with_lineage,
    resolve_table_path,
)


def stratified_sample_run(
    spark: SparkSession,
    data: DataLocation,
    *,
    fraction: float = 0.01,
    single_plays_only: bool = True,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Select half of the users and sample each of their rows with probability ``fraction``.

    With ``single_plays_only``, only rows with a count of at most 1 are eligible. The output table
    is named after the input file and the percentage, e.g. ``plays_train_1``.
    """
    plays = read_plays_with_lineage(spark, data)
    if single_plays_only:
        plays = plays.filter("count <= 1")
    sample = stratified_sample(plays, fraction, seed).drop("place")
    output = Output.of(spark, "stratified_sample_run", data, output_dir)
    return output.table(_build_sample_name(data, fraction), sample)


def random_row_sample(
    spark: SparkSession,
    data: DataLocation,
    *,
    fraction: float = 0.01,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Sample rows with probability ``fraction``, write them, and report summary statistics."""
    output = Output.of(spark, "random_row_sample", data, output_dir)
    sample = sample_rows(read_plays_with_lineage(spark, data), fraction, seed).drop(
        "place"
    )
    sample = output.table(_build_sample_name(data, fraction, "random"), sample)
    profile = sample.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT user_id) AS n_users",
        "min(count) AS min_count",
        "max(count) AS max_count",
    )
    output.report(**profile.first().asDict())
    return sample


def covering_user_sample(
    spark: SparkSession,
    data: DataLocation,
    *,
    fraction: float = 0.01,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Sample and write ``fraction`` of each user's repeat plays, with at least one row per user."""
    plays = read_plays_with_lineage(spark, data).filter(
        "user_id IS NOT NULL AND count > 1"
    )
    sample = covering_sample(plays, fraction, seed).drop("place")
    output = Output.of(spark, "covering_user_sample", data, output_dir)
    return output.table(_build_sample_name(data, fraction, "covering"), sample)


def sample_by_user(
    spark: SparkSession,
    data: DataLocation,
    *,
    user_fraction: float = USER_FRACTION,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Return full play histories for all validation users and ``user_fraction`` of the rest."""
    train = read_plays_with_lineage(spark, data).drop("place")
    sampler = UserSampler.of(train, read_table(spark, data, "plays_validation"), seed)
    output = Output.of(spark, "sample_by_user", data, output_dir)
    candidate_pool = sampler.others
    output.report(
        n_candidates=candidate_pool.tickets.size,
        n_drawn=candidate_pool.n_drawn(user_fraction),
    )
    return sampler.sample(user_fraction)


def random_split(
    spark: SparkSession,
    data: DataLocation,
    *,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Split a play file 60/20/20 into training, validation and test sets and report their sizes."""
    plays = split_rows(read_plays_with_lineage(spark, data), seed).drop("place")
    Output.of(spark, "random_split", data, output_dir).report(**split_sizes(plays))
    return plays


def _build_sample_name(data: DataLocation, fraction: float, *method: str) -> str:
    source_name = (
        resolve_table_path(data, "plays_train")
        .rpartition("/")[2]
        .removesuffix(".parquet")
    )
    return "_".join([source_name, *method, f"{100 * fraction:g}"])
