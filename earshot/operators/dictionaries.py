"""Dense integer indices for user and track ids, stored as tables to scale to any cardinality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import union_with_label
from earshot.operators.numbering import number_rows
from earshot.operators.plays import (
    KINDS,
    PAIR_KEY,
    TOTAL_AGGREGATES,
    join_user_and_track_tables,
)
from earshot.operators.skew import skew_join, join_popular_keys, join_and_aggregate
from earshot.session import map_concurrently


class UnseenIdError(ValueError):
    """Raised when strict encoding encounters an id that is null or not in the dictionary."""


@dataclass(frozen=True)
class Dictionaries:
    """User and track lookup tables that map between each ``label`` and its index ``idx``."""

    by_kind: dict[str, DataFrame]

    @classmethod
    def fit(cls, plays: DataFrame) -> Dictionaries:
        """Index ids from 0 by descending row count (``n_rows``), breaking ties by label."""

        def fit_kind(kind: str) -> DataFrame:
            return _index_labels(_label_counts(plays, kind))

        return cls(
            dict(zip(KINDS, map_concurrently(plays.sparkSession, fit_kind, KINDS)))
        )

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Dictionaries:
        """Rebuild the dictionaries from the output of :meth:`entries`."""
        return cls(
            {kind: entries.filter(f"kind = '{kind}'").drop("kind") for kind in KINDS}
        )

    def entries(self) -> DataFrame:
        """Union both dictionaries into one table with a ``kind`` discriminator column."""
        return union_with_label("kind", self.by_kind)

    def side(self, kind: str) -> DataFrame:
        """Return one dictionary with columns ``<kind>_id`` and ``<kind>_idx``."""
        return self.by_kind[kind].selectExpr(
            f"label AS {kind}_id", f"idx AS {kind}_idx"
        )

    def only(self, kind: str, labels: DataFrame) -> Dictionaries:
        """Return a copy with the ``kind`` dictionary filtered to ``labels``."""
        filtered = self.by_kind[kind].join(labels.toDF("label"), "label", "semi")
        return Dictionaries(self.by_kind | {kind: filtered})

    def encode(self, plays: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``user_idx`` and ``track_idx``.

        Rows with a null or unseen id are dropped, or raise :class:`UnseenIdError` if ``strict``.
        """
        how = "left" if strict else "inner"
        columns = [*plays.columns, "user_idx", "track_idx"]
        # Join tracks first, so track labels are not shuffled if the caller only selects indices.
        with_tracks = join_popular_keys(plays, self.side("track"), "track_id", how)
        plays = skew_join(
            with_tracks, self.side("user"), "user_id", how, like=plays
        ).select(columns)
        if strict and (
            row := plays.filter("user_idx IS NULL OR track_idx IS NULL").first()
        ):
            kind = "user" if row.user_idx is None else "track"
            raise UnseenIdError(
                f"{kind}_id {row[f'{kind}_id']!r} is not in the {kind} dictionary"
            )
        return plays

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``user_id`` and ``track_id`` by looking up ``user_idx`` and ``track_idx``."""
        reverse_lookups = (
            self.side(kind).select(f"{kind}_idx", f"{kind}_id") for kind in KINDS
        )
        return join_user_and_track_tables(df, *reverse_lookups)

    def renumber(self, plays: DataFrame) -> DataFrame:
        """Replace ``user_id`` and ``track_id`` with their indices, dropping rows with unseen ids."""
        index_columns = {f"{kind}_id": F.col(f"{kind}_idx") for kind in KINDS}
        return self.encode(plays).withColumns(index_columns).select(plays.columns)

    def pair_totals(self, plays: DataFrame) -> DataFrame:
        """Compute :func:`~earshot.operators.plays.pair_totals` for the :meth:`renumber` output."""
        with_tracks = join_popular_keys(plays, self.side("track"), "track_id").drop(
            "track_id"
        )
        index_columns = ("user_idx", "track_idx")
        aggregates = [*map(F.expr, TOTAL_AGGREGATES)]
        pairs = join_and_aggregate(
            with_tracks,
            self.side("user"),
            "user_id",
            index_columns,
            aggregates,
            like=plays,
        )
        return pairs.withColumnsRenamed(dict(zip(index_columns, PAIR_KEY)))

    def additions(self, events: DataFrame) -> Dictionaries:
        """Return entries for unseen ids in ``events``, indexed after the current maximum.

        Ids are ordered by descending distinct event count, with ties broken by label.
        """

        def index_new_ids(kind: str) -> DataFrame:
            existing = self.by_kind[kind]
            event_counts = _label_counts(
                events.select("event_id", f"{kind}_id").distinct(), kind
            )
            new_entries = _index_labels(event_counts.join(existing, "label", "anti"))
            (offset,) = existing.selectExpr("coalesce(max(idx) + 1, 0)").first()
            return new_entries.selectExpr("label", f"idx + {offset} AS idx")

        return Dictionaries(
            dict(
                zip(KINDS, map_concurrently(events.sparkSession, index_new_ids, KINDS))
            )
        )


def _label_counts(plays: DataFrame, kind: str) -> DataFrame:
    labels = plays.selectExpr(f"{kind}_id AS label").filter("label IS NOT NULL")
    return labels.groupBy("label").agg(F.expr("count(*) AS n_rows"))


def _index_labels(counts: DataFrame) -> DataFrame:
    numbered = number_rows(counts, [F.desc("n_rows"), "label"], "idx")
    return numbered.rows.select("label", "idx", "n_rows")
