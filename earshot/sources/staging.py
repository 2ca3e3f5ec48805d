"""Staging of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.files import resolve_hadoop_path, scan

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[StagingScope | None] = ContextVar(
    "staging_scope", default=None
)


@dataclass(frozen=True)
class StagingScope:
    """Tracks the DataFrames staged within a :func:`staging_scope` block."""

    outer: StagingScope | None
    staged: set[DataFrame] = field(default_factory=set)

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude ``df`` from this scope's cleanup and transfer it to the outer scope, if any."""
        self.staged.remove(df)
        if self.outer is not None:
            self.outer.staged.add(df)
        return df


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="earshot-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/earshot/scratch/{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and return a scan of the written table.

    This truncates the lineage, keeps rows stable across reuse, and gives Spark accurate size stats.
    """
    spark = read_session or df.sparkSession
    path = create_scratch_dir(spark)
    df.write.mode("append").parquet(path)
    staged_df = scan(spark, path, schema=df.schema)
    _staged_paths[staged_df] = path
    if (scope := _active_scope.get()) is not None:
        scope.staged.add(staged_df)
    return staged_df


def delete_staged(*dfs: DataFrame) -> None:
    """Eagerly delete the files backing DataFrames from :func:`stage`. Others are ignored."""
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staging_scope() -> Iterator[StagingScope]:
    """Track DataFrames staged inside the block and delete their files on exit."""
    scope = StagingScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        delete_staged(*scope.staged)
