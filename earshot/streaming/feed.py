"""Streaming table sources and micro-batch execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import map_concurrently
from earshot.sources.files import glob_literal
from earshot.sources.outputs import Output
from earshot.sources.staging import stage, staging_scope
from earshot.sources.tables import (
    DataLocation,
    read_validated_parquet,
    get_declared_schema,
    resolve_table_path,
)
from earshot.sources.versions import VersionedTable

# Use RocksDB so state can exceed the heap, checkpoint only each batch's changes, and skip row counts.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Row ID column for each table that supports streaming reads.
_ROW_ID_COLUMNS = {"play_feed": "event_id", "query_lines": "line_no"}

_query_start_lock = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming table source that reads the available data, or runs indefinitely with ``follow``.

    The query fails if a file is missing a declared column, a column has the wrong type, or a row
    has a null ID. Nothing from the failing batch is committed.
    """

    source: DataFrame
    table: str
    output: Output
    follow: str | None

    @classmethod
    def open(
        cls,
        output: Output,
        data: DataLocation,
        table: str,
        files_per_batch: int | None,
        follow: str | None,
    ) -> Feed:
        """Open ``table`` as a stream from a single file or a directory of incoming files."""
        parent_dir, separator, name = resolve_table_path(data, table).rpartition("/")
        reader = output.spark.readStream.schema(get_declared_schema(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark only accepts a single file as a streaming source if its name is a glob pattern.
        source = reader.parquet(
            f"{glob_literal(parent_dir)}{separator}{{{glob_literal(name)}}}"
        )
        return cls(source, table, output, follow)

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame with the declared schema, failing on null row IDs."""
        id_column = _ROW_ID_COLUMNS[self.table]
        null_id_error = F.raise_error(
            f"this is not a {self.table} table: a row has no {id_column}"
        )
        return self.source.withColumn(id_column, F.coalesce(id_column, null_id_error))

    def into(
        self,
        table: VersionedTable,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Commit ``transform(batch_df)`` to ``table`` for each micro-batch and return its contents."""
        self.run(
            stream_df,
            lambda batch_df, batch_id: table.commit(batch_id, transform(batch_df)),
        )
        return table.read()

    def run(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch of ``stream_df``.

        ``stream_df`` must be derived from this feed's rows. After a restart, Spark replays the
        unfinished batch with the same rows and batch ID.
        """
        spark = self.output.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Staging updates the state exactly once, however often the handler reads the batch, and
            # moves the rows to the main session, where joins use adaptive query execution.
            with staging_scope():
                staged_df = stage(batch_df, spark)
                files = [
                    file for (file,) in staged_df.select("_file").dropna().collect()
                ]
                map_concurrently(
                    spark,
                    lambda file: read_validated_parquet(spark, file, self.table),
                    files,
                )
                batch_handler(staged_df.filter("_file IS NULL").drop("_file"), batch_id)

        # Spark reads a missing column as nulls, and the stream may filter out all such rows. Emit
        # one marker row per file so that its schema is still validated.
        file_path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file"
        file_markers_df = self.source.filter("_metadata.row_index = 0").selectExpr(
            file_path_expr
        )
        writer = stream_df.unionByName(
            file_markers_df, allowMissingColumns=True
        ).writeStream
        trigger = (
            {"processingTime": self.follow} if self.follow else {"availableNow": True}
        )
        writer = (
            writer.outputMode("update").foreachBatch(process_batch).trigger(**trigger)
        )
        checkpoint_path = self.output.path(f"{self.output.job}_checkpoint")
        with _use_state_store_defaults(spark):
            query = writer.start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, without a watermark because duplicates can be arbitrarily late."""
    return events_df.dropDuplicates(["event_id"])


def deduplicate_skewed_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream that is dominated by a few distinct rows.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side first. The current timestamp is constant within a batch and preserved on replay.
    """
    timestamped_df = stream_df.withColumn("_seen", F.current_timestamp())
    first_seen_df = timestamped_df.groupBy(stream_df.columns).agg(
        F.min("_seen").alias("_first_seen")
    )
    return first_seen_df.filter(F.col("_first_seen") == F.current_timestamp()).drop(
        "_first_seen"
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_rows = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_rows.to_batches()
