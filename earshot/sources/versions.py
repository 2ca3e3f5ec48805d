"""A versioned Parquet table updated through incremental, numbered commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import create_literal_frame
from earshot.operators.skew import split_by_bloom_filter
from earshot.sources.files import list_complete_tables, scan
from earshot.sources.outputs import Output


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one subdirectory per version, visible once fully written.

    Each version stores only its delta, so upsert cost scales with batch size rather than table size.
    Reads return one row per key in ``keys``, combining the other columns with the aggregates in
    ``merge``, which must support re-aggregating their own output. Every ``snapshot_every`` versions,
    a full snapshot is written as the base for later reads. Without keys, the table is append-only.
    Recent versions are then compacted periodically, so reads scan few directories and each row is
    rewritten only a logarithmic number of times. If ``sorted_by`` is set, rows are sorted by that
    column on write to enable data skipping when filtering on it.

    Commits are atomic, even if interrupted. Concurrent writers are not supported.
    """

    home: Output
    schema: str
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    snapshot_every: int = 16
    sorted_by: str | None = None

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return _get_latest_version(self._current())

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Commit ``changes_df`` as ``version``. Versions at or below the latest are a no-op."""
        active_dirs = self._current()
        if version <= _get_latest_version(active_dirs):
            return
        needs_compaction = len(active_dirs) >= self.snapshot_every
        if self.keys and needs_compaction:
            snapshot_df = self._applied(
                active_dirs[0], self._scan(active_dirs[1:]).unionByName(changes_df)
            )
            self._write(f"{version:010d}-snapshot", snapshot_df)
        elif self.keys:
            self._write(f"{version:010d}-changes", self._merged(changes_df))
        else:
            dirs_to_compact = (
                _select_folders_to_compact(active_dirs, version)
                if needs_compaction
                else []
            )
            versioned_df = changes_df.withColumn(
                "_version", F.lit(version).cast("bigint")
            )
            suffix = (
                f"since-{_parse_first_version(dirs_to_compact[0])}"
                if dirs_to_compact
                else "changes"
            )
            self._write(
                f"{version:010d}-{suffix}",
                self._scan_numbered(dirs_to_compact).unionByName(versioned_df),
            )

    def read(self) -> DataFrame:
        """Read the table as of its latest version."""
        active_dirs = self._current()
        if self.keys and len(active_dirs) > 1:
            return self._applied(active_dirs[0], self._scan(active_dirs[1:]))
        return self._scan(active_dirs)

    def unmerged(self) -> DataFrame:
        """Read committed rows without merging, for callers that tolerate duplicate keys."""
        return self._scan(self._current())

    def appended_after(self, version: int) -> DataFrame:
        """Read the rows added to an append-only table after ``version``."""
        appended_df = self._scan_numbered(
            [
                dir_name
                for dir_name in self._current()
                if _parse_version(dir_name) > version
            ]
        )
        return appended_df.filter(F.col("_version") > version).drop("_version")

    def _write(self, dir_name: str, df: DataFrame) -> None:
        self.home.table(dir_name, df.orderBy(self.sorted_by) if self.sorted_by else df)

    def _applied(self, base_dir: str, changes_df: DataFrame) -> DataFrame:
        """Merge changes into a base version, using a Bloom filter to avoid shuffling unaffected rows."""
        candidates_df, unaffected_df = split_by_bloom_filter(
            self._scan([base_dir]), changes_df.select(*self.keys)
        )
        return unaffected_df.unionByName(
            self._merged(candidates_df.unionByName(changes_df))
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        agg_exprs = [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in self.merge.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs) if agg_exprs else df.distinct()

    def _current(self) -> list[str]:
        active_dirs: list[str] = []
        for dir_name in reversed(
            list_complete_tables(self.home.spark, self.home.folder)
        ):
            if not active_dirs or _parse_version(dir_name) < _parse_first_version(
                active_dirs[0]
            ):
                active_dirs.insert(0, dir_name)
        return active_dirs

    def _scan(self, dir_names: list[str], schema_suffix: str = "") -> DataFrame:
        schema = self.schema + schema_suffix
        if not dir_names:
            return create_literal_frame(self.home.spark, [], schema)
        return scan(self.home.spark, *map(self.home.path, dir_names), schema=schema)

    def _scan_numbered(self, dir_names: list[str]) -> DataFrame:
        return self._scan(dir_names, ", _version bigint")


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


def _parse_first_version(dir_name: str) -> int:
    """Return the earliest version contained in a directory."""
    suffix = dir_name.rpartition("-")[2]
    return int({"changes": _parse_version(dir_name), "snapshot": 0}.get(suffix, suffix))


def _select_folders_to_compact(dir_names: list[str], version: int) -> list[str]:
    """Select trailing directories while each spans no more versions than all newer ones combined."""
    start = len(dir_names)
    while (
        start
        and 2 * _parse_version(dir_names[start - 1])
        - _parse_first_version(dir_names[start - 1])
        < version
    ):
        start -= 1
    return dir_names[start:]


def _get_latest_version(dir_names: list[str]) -> int:
    return _parse_version(dir_names[-1]) if dir_names else -1
