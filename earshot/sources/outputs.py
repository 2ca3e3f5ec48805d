"""Job outputs: named tables, vector files and a report, stored under one directory."""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.vectors import format_vector
from earshot.sources import files
from earshot.sources.staging import get_checkpoint_dir
from earshot.sources.tables import TABLE_COLUMNS, DataLocation, resolve_table_path

log = logging.getLogger("earshot")

OutputDir = str | os.PathLike | None

# Always overwrite the whole table and write a _SUCCESS marker, regardless of session defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Output:
    """A job's output directory. Writes overwrite only the named entry, never the whole directory."""

    spark: SparkSession
    folder: str
    job: str = "job"
    inputs: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, job: str, data: DataLocation, output_dir: OutputDir
    ) -> Output:
        """Create an output at ``output_dir``, or by default at a unique checkpoint subdirectory."""
        if output_dir is None:
            return cls(
                spark, f"{get_checkpoint_dir(spark)}/earshot/{job}/{uuid4().hex}", job
            )
        tables = data if isinstance(data, Mapping) else TABLE_COLUMNS
        input_paths = tuple(
            files.qualify_path(spark, resolve_table_path(data, table))
            for table in tables
        )
        return cls(
            spark, files.qualify_path(spark, os.fspath(output_dir)), job, input_paths
        )

    def path(self, name: str) -> str:
        """Return the output path for ``name``, raising ``ValueError`` if it overlaps an input."""
        path = f"{self.folder}/{name}"
        for input_path in self.inputs:
            if f"{input_path}/".startswith(f"{path}/") or path.startswith(
                f"{input_path}/"
            ):
                raise ValueError(f"writing {path} would change the input {input_path}")
        return path

    def child(self, name: str) -> Output:
        """Return an output for the subdirectory ``name``."""
        return replace(self, folder=self.path(name))

    def fingerprint(
        self, data: DataLocation, tables: Sequence[str], *options: object
    ) -> str:
        """Return a short hash of ``options`` and the file metadata of the input ``tables``."""
        file_fingerprints = [
            files.get_file_fingerprint(self.spark, resolve_table_path(data, table))
            for table in tables
        ]
        return hashlib.sha256(repr((file_fingerprints, options)).encode()).hexdigest()[
            :16
        ]

    def progress(
        self, data: DataLocation, tables: Sequence[str], *options: object
    ) -> Output:
        """Return the output for resumable job state, keyed by the inputs and options."""
        return self.child(
            f"progress/{self.job}-{self.fingerprint(data, tables, *options)}"
        )

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
        path = self.path(name)
        df.write.options(**_WRITE_OPTIONS).parquet(path, "overwrite", partition_by)
        written_df = files.scan(self.spark, path, schema=df.schema)
        return written_df.select(df.columns) if partition_by else written_df

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` was fully written."""
        return files.is_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return files.scan(self.spark, self.path(name))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table ``name`` if it is already complete, otherwise build and write it."""
        return self.read(name) if self.has(name) else self.table(name, build())

    def vector_file(self, name: str, vectors_df: DataFrame) -> None:
        """Write the ``vector`` column as CSV, with a ``features`` header and one vector per line."""
        lines_df = vectors_df.select(format_vector("vector").alias("features"))
        lines_df.write.csv(self.path(f"{name}.csv"), mode="overwrite", header=True)

    def note(self, name: str, record: dict[str, Any]) -> None:
        """Write a small metadata record to ``<name>.json``."""
        files.write_json(self.spark, self.path(f"{name}.json"), record)

    def noted(self, name: str) -> dict[str, Any] | None:
        """Read the record written by :meth:`note`, if any."""
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def report(self, **metrics: Any) -> None:
        """Log the job's summary metrics and write them to ``<job>.json``."""
        log.info("%s: %s (output in %s)", self.job, metrics, self.folder)
        self.note(self.job, metrics)
