"""Streaming and incremental jobs produce the same table regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.jobs import get_reference_sql
from earshot.operators.frames import create_literal_frame
from earshot.plans import deliveries
from earshot.session import map_concurrently
from earshot.sources.outputs import Output
from earshot.sources.tables import TABLE_COLUMNS, resolve_table_path
from earshot.sources.versions import VersionedTable
from earshot.streaming import monitors, serving
from earshot.streaming.parts import (
    USER_BUCKET_COLUMN,
    BatchUsers,
    cluster_by_user_bucket,
)
from tests import made_up
from tests.helpers import assert_same_table, get_physical_plan, run_sql

STREAMING_JOBS = [
    monitors.stream_play_totals,
    monitors.stream_daily_profile,
    monitors.stream_prediction_error,
    monitors.stream_list_hits,
    serving.stream_refresh_suggestions,
    serving.stream_vector_search,
]


class StreamSimulator:
    """Serve the messy tables, delivering the feed and queries in random order as three files each."""

    def __init__(self, messy, folder):
        self.folders = {
            table: folder / f"{table} [new]" for table in ("play_feed", "query_lines")
        }
        self.data = {
            table: resolve_table_path(messy, table) for table in TABLE_COLUMNS
        } | self.folders

    def deliver(self, part):
        for table, folder in self.folders.items():
            rows = random.Random(1).sample(
                made_up.TABLES[table], len(made_up.TABLES[table])
            )
            staging_path = made_up.write_table(
                folder / ".arriving", table, rows[part::3]
            )
            Path(staging_path).rename(folder / f"{part}.parquet")


@contextmanager
def stopping_after(table_commit):
    """Inject a failure after each successful commit that matches the ``table_commit`` predicate."""
    original_commit = VersionedTable.commit

    def commit_then_fail(table, version, changes):
        original_commit(table, version, changes)
        if table_commit(Path(table.home.folder).name, version):
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        yield


def without_a_column(rows):
    return rows.drop_columns(rows.column_names[1])


def with_a_mistyped_column(rows):
    return rows.set_column(
        0, rows.column_names[0], pa.array(range(len(rows)), pa.int32())
    )


@pytest.mark.parametrize("spoil", [without_a_column, with_a_mistyped_column])
def test_streams_reject_later_file_with_invalid_schema(
    spark, messy, tmp_path, output, spoil
):
    simulator = StreamSimulator(messy, tmp_path)
    simulator.deliver(0)
    for folder in simulator.folders.values():
        os.utime(folder / "0.parquet", (time.time() - 60,) * 2)
        pq.write_table(
            spoil(pq.read_table(folder / "0.parquet")), folder / "1 +%.parquet"
        )

    def assert_schema_error(job):
        with pytest.raises(
            StreamingQueryException, match=r"1 \+%.parquet is not a \w+ table"
        ):
            job(spark, simulator.data, files_per_batch=1, output_dir=output.folder)

    map_concurrently(spark, assert_schema_error, STREAMING_JOBS)
    glob_output = Path(output.folder).glob
    assert {version.name for version in glob_output("*/*-changes")} == {
        "0000000000-changes"
    }
    assert [batch.name for batch in glob_output("*/commits/[0-9]")] == ["0"] * len(
        STREAMING_JOBS
    )


def test_stream_rejects_null_event_id(spark, tmp_path):
    data = made_up.write_tables(tmp_path, play_feed=[(None, "u", "t", 1, None)])
    with pytest.raises(StreamingQueryException, match="a row has no event_id"):
        monitors.stream_play_totals(spark, data)


def test_small_batch_prunes_scan_of_clustered_table(spark):
    table = cluster_by_user_bucket(
        spark.range(600_000).selectExpr("string(id DIV 3) AS user_id"), "user_id"
    )
    batch_df = create_literal_frame(spark, [("7",), ("12345",)], "user_id string")
    filtered_df = BatchUsers.of(batch_df).pick(table, "user_id")
    row_counts = Counter(row.user_id for row in filtered_df.collect())
    assert row_counts["7"] == row_counts["12345"] == 3
    assert f"PushedFilters: [In({USER_BUCKET_COLUMN}" in get_physical_plan(filtered_df)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 60_000


def test_stream_in_follow_mode_ingests_new_files(spark, messy, tmp_path):
    simulator = StreamSimulator(messy, tmp_path)
    job = monitors.stream_play_totals
    simulator.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, simulator.data, follow="100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for part in (1, 2):
                query.processAllAvailable()
                simulator.deliver(part)
            # Wait twice: the first call may return based on a file listing taken before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_table(future.result().toArrow(), run_sql(get_reference_sql(job), messy))


def test_merge_deduplicates_events_across_overlapping_deliveries(
    spark, messy, tmp_path, output
):
    simulator = StreamSimulator(messy, tmp_path)

    def merge():
        return deliveries.merge_feed_into_totals(
            spark, simulator.data, output_dir=output.folder
        )

    simulator.deliver(0)
    merge()
    simulator.deliver(1)
    with stopping_after(lambda table, _: table == "events"), pytest.raises(
        InterruptedError
    ):
        merge()
    simulator.deliver(2)
    expected = run_sql(get_reference_sql(deliveries.merge_feed_into_totals), messy)
    assert_same_table(merge().toArrow(), expected)
    assert_same_table(merge().toArrow(), expected)


def test_extending_dictionaries_preserves_existing_indices(
    spark, messy, tmp_path, output
):
    simulator = StreamSimulator(messy, tmp_path)

    def extend():
        dictionaries_df = deliveries.extend_dictionaries(
            spark, simulator.data, output_dir=output.folder
        )
        return sorted(dictionaries_df.collect())

    simulator.deliver(0)
    initial_rows = extend()
    assert extend() == initial_rows
    late_events = [(1, "latecomer", "t001", None, None)]
    made_up.write_table(
        simulator.folders["play_feed"] / "late.parquet", "play_feed", late_events
    )
    next_index = max(row.idx for row in initial_rows if row.kind == "user") + 1
    assert extend() == sorted([*initial_rows, ("user", "latecomer", next_index, True)])


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_versioned_table_ignores_duplicate_commits_and_incomplete_writes(
    request, session, output
):
    spark = request.getfixturevalue(session)
    table_output = Output(spark, output.folder)
    table = VersionedTable(
        table_output, "key int, n bigint", ["key"], {"n": "sum(n)"}, snapshot_every=2
    )

    def commit_increment(version, amount):
        table.commit(
            version,
            create_literal_frame(spark, [(None, amount), (version, 1)], table.schema),
        )

    def has_expected_rows(total, n_versions):
        expected = [(None, total), *((version, 1) for version in range(n_versions))]
        return Counter(table.read().collect()) == Counter(expected)

    assert (table.latest(), table.read().collect()) == (-1, [])
    for version in (0, 1, 1, 2, 0, 3):
        commit_increment(version, 10**version)
    assert has_expected_rows(1111, 4)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    max(Path(output.folder).glob("*/_SUCCESS")).unlink()
    assert table.latest() == 2 and has_expected_rows(111, 3)
    commit_increment(3, 5000)
    assert has_expected_rows(5111, 4)


def test_appended_versions_are_compacted_and_support_incremental_reads(spark, output):
    table = VersionedTable(output, "n bigint", snapshot_every=3)
    for version in range(12):
        table.commit(version, create_literal_frame(spark, [(version,)], table.schema))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert sorted(row.n for row in table.read().collect()) == list(range(12))
    assert sorted(row.n for row in table.appended_after(2).collect()) == list(
        range(3, 12)
    )
