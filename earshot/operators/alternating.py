"""Alternating least squares (ALS) steps for user and track vectors, as DataFrame jobs.

Unlike Spark ML's ALS, this implementation produces the same model on any cluster, supports warm
starts, can solve a single side, reports the loss, accepts pre-aggregated pairs, and splits a
heavily skewed user or track across tasks.

Users are partitioned into blocks once, and each block is stored as compressed chunks (slabs) that
its task decompresses one at a time. In each iteration, every track vector is sent once to each
block that needs it. The task solves its users and immediately computes their contribution to each
track's least-squares problem. This partial is sent to the partition that owns the track, either as
one sum or as the raw user vectors, whichever is smaller. The bytes shuffled per track and block are
therefore bounded regardless of listener count. Each owning partition merges its partials and solves.

A user with too many pairs is split across slabs and solved first, in the same way as a track.
Results are staged every few iterations, which bounds recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.arrays import (
    pack_arrays,
    pack_arrays_to_column,
    rows_to_lists,
    to_matrix,
    unpack_arrays,
)
from earshot.functions.least_squares import (
    Solutions,
    pack_problems,
    solve_least_squares,
    unpack_problems,
)
from earshot.functions.sides import InteractionMatrix, sort_ids_by_weight
from earshot.operators.frames import union_all
from earshot.operators.plays import KINDS, PAIR_KEY
from earshot.operators.skew import skew_join
from earshot.session import ID_RATINGS, ceil_div, get_task_slots, run_concurrently
from earshot.settings import ModelConfig
from earshot.sources.staging import delete_staged, stage

_MIN_BLOCK_PAIRS = 1 << 14
_MAX_BLOCK_PAIRS = 1 << 23
_MOST_BLOCK_VECTORS = 1 << 20
_SLAB_PAIRS = 1 << 19
# A summed problem is roughly the size of this many vectors.
_VECTORS_PER_SUM = 16
_SWEEPS_PER_STAGE = 3

_SLAB_SIDES = ("whole", "divided", "tracks")
_MESSAGE_COLUMNS = ("block", "kind", "content")
# Each output row of a step is either a message to a block or the solution for an id.
_STEP_SCHEMA = (
    "block int, kind string, content binary, "
    "id {}, vector array<double>, error double, penalty double"
)


class Sweep(NamedTuple):
    """``id``, ``vector``, ``error`` and ``penalty`` after solving all users and then all tracks."""

    users: DataFrame
    tracks: DataFrame

    def losses(self) -> tuple[float, float]:
        """Return the total loss and its squared error component."""
        # Tracks are solved last, so their errors reflect the completed iteration.
        loss_terms = self.tracks.select("error", "penalty").union(
            self.users.selectExpr("0D", "penalty")
        )
        error, penalty = loss_terms.selectExpr(
            "greatest(sum(error), 0D)", "sum(penalty)"
        ).first()
        return error + penalty, error


@dataclass(frozen=True)
class PairBlocks:
    """The slabs of each user block, and a routing table of the blocks that need each track."""

    slabs: DataFrame
    readers: DataFrame
    schemas: dict[str, StructType]
    n_blocks: int
    has_divided: bool

    @classmethod
    def deal(cls, pairs: DataFrame, at_once: int = 1) -> PairBlocks:
        """Partition aggregated pairs so that ``at_once`` concurrent fits saturate the cluster."""
        spark = pairs.sparkSession
        user_counts, track_counts = (
            pairs.groupBy(key).agg(F.expr("count(*) AS n")) for key in PAIR_KEY
        )
        (n_users, n_pairs, max_user_pairs), track_histogram = run_concurrently(
            spark,
            user_counts.selectExpr("count(*)", "sum(n)", "max(n)").fillna(0).first,
            track_counts.groupBy(F.expr("floor(log2(n))"))
            .agg(F.count("*"), F.sum("n"))
            .collect,
        )

        def estimate_vectors_per_block(n_blocks: int) -> float:
            bucket_sizes = (
                min(total / n_blocks, n * _VECTORS_PER_SUM)
                for _, n, total in track_histogram
            )
            return n_users / n_blocks + sum(bucket_sizes)

        pairs_per_split = ID_RATINGS.of(spark)
        task_slots = ceil_div(get_task_slots(spark), at_once)
        parallelism = min(
            task_slots, n_pairs // min(pairs_per_split, _MIN_BLOCK_PAIRS) + 1
        )
        n_blocks = parallelism * max(
            1, ceil_div(n_pairs, parallelism * _MAX_BLOCK_PAIRS)
        )
        while estimate_vectors_per_block(n_blocks) > _MOST_BLOCK_VECTORS:
            n_blocks += parallelism
        n_slabs = n_blocks * max(1, ceil_div(n_pairs, n_blocks * _SLAB_PAIRS))

        if has_split_users := max_user_pairs > pairs_per_split:
            skewed_users = user_counts.where(f"n > {pairs_per_split}")
            split_counts = stage(
                skewed_users.selectExpr(
                    "user_id", f"ceil(n / {pairs_per_split}) AS pieces"
                )
            )
            assigned = skew_join(pairs, split_counts, "user_id", "left")
        else:
            assigned = pairs.selectExpr("*", "bigint(NULL) AS pieces")
        salt_expr = "pmod(xxhash64(track_id), coalesce(pieces, 1))"
        block_expr = f"slab % {n_blocks}"
        assigned = assigned.selectExpr(
            "* EXCEPT (pieces)",
            f"int(pmod(hash(user_id) + {salt_expr}, {n_slabs})) AS slab",
            "pieces IS NOT NULL AS divided",
        )
        slabs = (
            assigned.repartitionById(n_slabs, "slab")
            .groupBy("slab")
            .applyInArrow(
                _build_slab_layout,
                "slab int, whole binary, divided binary, tracks binary",
            )
            .selectExpr(f"{block_expr} AS block", *_SLAB_SIDES)
            .repartitionById(n_blocks, "block")
            .sortWithinPartitions("block")
        )
        readers = assigned.selectExpr(
            "track_id AS id", f"{block_expr} AS block"
        ).distinct()
        readers = readers.groupBy("id").agg(F.expr("collect_list(block) AS readers"))
        dtypes = dict(pairs.dtypes)
        schemas = {
            kind: StructType.fromDDL(_STEP_SCHEMA.format(dtypes[f"{kind}_id"]))
            for kind in KINDS
        }
        return cls(slabs, readers, schemas, n_blocks, has_split_users)

    @contextmanager
    def cached(self) -> Iterator[PairBlocks]:
        """Persist the slabs and the routing table for the duration of the context."""
        persisted = self.slabs.persist(), self.readers.persist()
        try:
            yield self
        finally:
            for df in persisted:
                df.unpersist()

    def sweeps(self, start: DataFrame, setting: ModelConfig) -> Iterator[Sweep]:
        """Yield ``setting.iterations`` ALS iterations, initialized from the ``start`` track vectors.

        Each result is only readable until the next one is requested. The final one stays readable.
        """
        users = []
        tracks = self._send(start, "inner", setting)
        for _ in range(setting.iterations):
            delete_staged(*users)
            users, tracks = self._staged_sweep(tracks, setting)
            yield Sweep(_union_solutions(*users), _union_solutions(tracks))

    def last_sweep(self, start: DataFrame, setting: ModelConfig) -> Sweep:
        """Return the final result of :meth:`sweeps` without writing intermediate user vectors."""
        tracks = self._send(start, "inner", setting)
        staged = []
        for iteration in range(1, setting.iterations):
            split_users = self._solve_divided(tracks, setting)
            partials = self._meet(
                partial(_solve_block, keep=False), [tracks, *split_users], setting
            )
            tracks = self._gather("track", partials, setting)
            if split_users or iteration % _SWEEPS_PER_STAGE == 0:
                tracks = stage(tracks)
                delete_staged(*staged, *split_users)
                staged = [tracks]
        users, tracks = self._staged_sweep(tracks, setting, last=True)
        delete_staged(*staged)
        return Sweep(_union_solutions(*users), _union_solutions(tracks))

    def solve_users(self, tracks: DataFrame, setting: ModelConfig) -> DataFrame:
        """Return each user's ``id``, optimal ``vector`` and ``loss`` for fixed track vectors.

        The implicit model treats every track in ``tracks`` that a user did not play as a negative.
        """
        tracks = self._send(tracks, "left", setting)
        split_users = self._solve_divided(tracks, setting)
        unsplit_users = stage(
            self._meet(partial(_solve_block, relay=False), [tracks], setting)
        )
        return _union_solutions(unsplit_users, *split_users).selectExpr(
            "id", "vector", "error + penalty AS loss"
        )

    def _staged_sweep(
        self, tracks: DataFrame, setting: ModelConfig, last: bool = False
    ) -> tuple[list[DataFrame], DataFrame]:
        """Run one iteration and return its staged user and track steps, which replace ``tracks``.

        No block reads the tracks after the ``last`` iteration, so their messages are not written.
        """
        split_users = self._solve_divided(tracks, setting)
        unsplit_users = stage(self._meet(_solve_block, [tracks, *split_users], setting))
        delete_staged(tracks)
        solved = self._gather("track", unsplit_users, setting)
        return [unsplit_users, *split_users], stage(
            solved.where("kind IS NULL") if last else solved
        )

    def _solve_divided(
        self, tracks: DataFrame, setting: ModelConfig
    ) -> list[DataFrame]:
        """Solve and stage the users that are split across slabs, if any."""
        if not self.has_divided:
            return []
        return [
            stage(
                self._gather(
                    "user",
                    self._meet(_compute_split_user_partials, [tracks], setting),
                    setting,
                )
            )
        ]

    def _send(self, tracks: DataFrame, how: str, setting: ModelConfig) -> DataFrame:
        """Pack track vectors into messages for the blocks that need them."""
        routed = tracks.select("id", "vector").join(self.readers, "id", how)
        routed = routed.withColumn("readers", F.expr("coalesce(readers, array())"))
        pack = partial(_pack_factor_messages, self._step("track", setting))
        return routed.where("vector IS NOT NULL").mapInArrow(
            pack, self.schemas["track"]
        )

    def _meet(
        self,
        block_fn: Callable[..., pa.Table],
        steps: list[DataFrame],
        setting: ModelConfig,
    ) -> DataFrame:
        """Cogroup each block's slabs with its incoming messages and apply ``block_fn``."""
        step = self._step("user", setting)
        messages = self._delivered(*steps)
        cogrouped = self.slabs.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, slabs, incoming: block_fn(
                step, key[0].as_py(), slabs, incoming
            ),
            self.schemas["user"],
        )

    def _gather(
        self, kind: str, partials: DataFrame, setting: ModelConfig
    ) -> DataFrame:
        """Solve each id in its owning partition and send its vector to the contributing blocks."""
        step = self._step(kind, setting)
        grouped = self._delivered(partials).groupBy("block")
        return grouped.applyInArrow(
            lambda parcels: _solve_from_partials(step, parcels), self.schemas[kind]
        )

    def _delivered(self, *steps: DataFrame) -> DataFrame:
        messages = union_all(
            step.where("kind IS NOT NULL").select(*_MESSAGE_COLUMNS) for step in steps
        )
        return messages.repartitionById(self.n_blocks, "block")

    def _step(self, kind: str, setting: ModelConfig) -> _SolverStep:
        return _SolverStep(
            kind, setting, self.n_blocks, to_arrow_schema(self.schemas[kind])
        )


def _union_solutions(*steps: DataFrame) -> DataFrame:
    return (
        union_all(steps)
        .where("kind IS NULL")
        .select("id", "vector", "error", "penalty")
    )


class _SolverStep(NamedTuple):
    """Task-side context for solving ids of one ``kind`` and building the output rows."""

    kind: str
    setting: ModelConfig
    n_blocks: int
    schema: pa.Schema

    def solve(
        self, problems: np.ndarray, gram: np.ndarray, ridges: np.ndarray
    ) -> Solutions:
        implicit = self.setting.implicit
        return solve_least_squares(
            problems, gram if implicit else np.zeros_like(gram), ridges, implicit
        )

    def parcel(self, block: int, *arrays: np.ndarray) -> pa.RecordBatch:
        return self._rows(
            block=[block], kind=[self.kind], content=pack_arrays_to_column(arrays)
        )

    def deliveries(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rows: np.ndarray,
        dest_blocks: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield one message per block, containing the ``rows`` of ``vectors`` routed to it.

        Unplayed pairs contribute to the implicit error through the Gram matrix of all vectors
        (Hu, Koren and Volinsky, 2008), so every block also gets these vectors' partial Gram matrix.
        """
        gram = vectors.T @ vectors
        order = np.argsort(dest_blocks, kind="stable")
        boundaries = np.searchsorted(dest_blocks[order], np.arange(1, self.n_blocks))
        for block, block_rows in enumerate(
            map(np.unique, np.split(rows[order], boundaries))
        ):
            yield self.parcel(block, ids[block_rows], vectors[block_rows], gram)

    def solutions(self, ids: np.ndarray, solved: Solutions) -> pa.RecordBatch:
        vectors = rows_to_lists(solved.vectors)
        return self._rows(
            id=ids, vector=vectors, error=solved.errors, penalty=solved.penalties
        )

    def table(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        return pa.Table.from_batches(batches, self.schema)

    def _rows(self, **columns: object) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in self.schema
        }
        return pa.record_batch(null_columns | columns, self.schema)


class _ReceivedFactors:
    """A lookup of the vectors of one kind that a block received, plus the full Gram matrix."""

    def __init__(self, parcels: pa.Table, kind: str, rank: int) -> None:
        messages = zip(parcels["kind"].to_pylist(), parcels["content"])
        payloads = [
            unpack_arrays(content)
            for message_kind, content in messages
            if message_kind == kind
        ]
        empty_payload = np.empty(0, int), np.empty(0), np.empty(0)
        ids, vectors, grams = map(np.concatenate, zip(empty_payload, *payloads))
        self._ids = pd.Index(ids, ids.dtype)
        self._vectors = vectors.reshape(-1, rank)
        self.gram = grams.reshape(-1, rank, rank).sum(axis=0)

    def of(self, ids: np.ndarray) -> np.ndarray:
        rows = self._ids.get_indexer(ids)
        if (rows < 0).any():
            raise ValueError(f"no vector was given for {ids[rows < 0][0]!r}")
        return self._vectors[rows]


class _PartialProblems:
    """One block's contribution to the least-squares problems of ids whose pairs span blocks."""

    def __init__(self, step: _SolverStep, packed: pa.ChunkedArray) -> None:
        """Scan all packed matrices up front to find the ids with enough pairs to pre-aggregate."""
        rank, ids = step.setting.rank, np.empty(0, int)
        if ids_and_sizes := [unpack_arrays(side)[:2] for side in packed]:
            ids, sizes = map(np.concatenate, zip(*ids_and_sizes))
            ids, indices = sort_ids_by_weight(ids, sizes)
            ids = ids[np.bincount(indices, sizes) > rank // 2 + 1]
        self._step = step
        self._summed = pd.Index(ids, ids.dtype)
        self._sums = np.zeros((len(ids), _packed_width(rank)))
        self._loose = [InteractionMatrix.without_pairs(ids, rank)]

    def add(self, side: InteractionMatrix) -> None:
        indices = self._summed.get_indexer(side.ids)
        sum_indices = indices[indices >= 0]
        for rows, problems, ridges in side.select(indices >= 0).problems(
            self._step.setting
        ):
            self._sums[sum_indices[rows]] += pack_problems(problems, ridges)
        self._loose.append(side.select(indices < 0).trimmed())

    def parcels(
        self, block: int, local_gram: np.ndarray, shared_gram: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one message per owning partition, with the pre-aggregated ids first.

        Every message includes ``local_gram``. All blocks have the same ``shared_gram``, so each
        sends it to only one partition to avoid double counting.
        """
        n_partitions = self._step.n_blocks
        partition_ids = [
            pd.util.hash_array(side.ids, categorize=False) % n_partitions
            for side in self._loose
        ]
        for partition in range(n_partitions):
            gram = local_gram + shared_gram if partition == block else local_gram
            sums = self._sums[partition_ids[0] == partition]
            subsets = (
                side.select(dest == partition).trimmed()
                for side, dest in zip(self._loose, partition_ids)
            )
            side = InteractionMatrix.joined([*subsets])
            yield self._step.parcel(partition, np.array([block]), gram, sums, *side)


def _packed_width(rank: int) -> int:
    return (rank + 1) * (rank + 2) // 2 + 1


def _build_slab_layout(pairs: pa.Table) -> pa.Table:
    """Group and compress a slab's pairs by user and by track, with split users indexed last."""
    columns = (*PAIR_KEY, "divided", "squares", "n_rows", "count")
    users, tracks, is_split, squares, n_rows, counts = (
        pairs[name].to_numpy() for name in columns
    )
    ones = np.ones(len(pairs), np.uint8)
    user_ids, user_indices = sort_ids_by_weight(users, ~is_split)
    track_ids, track_indices = sort_ids_by_weight(tracks, ones)
    by_user = InteractionMatrix(
        users, ones, squares, track_indices, n_rows, counts
    ).grouped(user_ids, user_indices)
    by_track = InteractionMatrix(tracks, ones, squares, user_indices, n_rows, counts)
    is_unsplit = np.bincount(user_indices, is_split) == 0
    sides = (
        by_user.select(is_unsplit),
        by_user.select(~is_unsplit),
        by_track.grouped(track_ids, track_indices),
    )
    packed = {
        name: [pack_arrays(side, "zstd")] for name, side in zip(_SLAB_SIDES, sides)
    }
    return pa.table({"slab": pairs["slab"][:1], **packed})


def _unpack_slabs(
    slabs: pa.Table, tracks: _ReceivedFactors
) -> Iterator[tuple[InteractionMatrix, InteractionMatrix, InteractionMatrix]]:
    """Yield each slab's interaction matrices, with track vectors attached to the user matrices."""
    for packed in zip(*(slabs[name] for name in _SLAB_SIDES)):
        unsplit_users, split_users, by_track = (
            InteractionMatrix(*unpack_arrays(side)) for side in packed
        )
        track_vectors = tracks.of(by_track.ids)
        yield unsplit_users._replace(partners=track_vectors), split_users._replace(
            partners=track_vectors
        ), by_track


def _pack_factor_messages(
    step: _SolverStep, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pc.list_parent_indices(batch["readers"])
        dest_blocks = batch["readers"].flatten()
        ids = np.asarray(batch["id"])
        vectors = to_matrix(batch["vector"])
        yield from step.deliveries(
            ids, vectors, rows.to_numpy(), dest_blocks.to_numpy()
        )


def _compute_split_user_partials(
    step: _SolverStep, block: int, slabs: pa.Table, parcels: pa.Table
) -> pa.Table:
    tracks = _ReceivedFactors(parcels, "track", step.setting.rank)
    partials = _PartialProblems(step, slabs["divided"])
    for _, split_users, _ in _unpack_slabs(slabs, tracks):
        partials.add(split_users)
    return step.table(partials.parcels(block, np.zeros_like(tracks.gram), tracks.gram))


def _solve_block(
    step: _SolverStep,
    block: int,
    slabs: pa.Table,
    parcels: pa.Table,
    keep: bool = True,
    relay: bool = True,
) -> pa.Table:
    """Solve a block's users, emitting their vectors if ``keep`` and track partials if ``relay``."""
    setting, rank = step.setting, step.setting.rank
    split_factors, tracks = (_ReceivedFactors(parcels, kind, rank) for kind in KINDS)
    partials = _PartialProblems(step, slabs["tracks"])
    gram = np.zeros((rank, rank))
    results = []
    for unsplit_users, split_users, by_track in _unpack_slabs(slabs, tracks):
        vectors = []
        for rows, problems, ridges in unsplit_users.problems(setting):
            solved = step.solve(problems, tracks.gram, ridges)
            vectors.append(solved.vectors)
            gram += solved.vectors.T @ solved.vectors
            if keep:
                results.append(step.solutions(unsplit_users.ids[rows], solved))
        if relay:
            partials.add(
                by_track._replace(
                    partners=np.vstack([*vectors, split_factors.of(split_users.ids)])
                )
            )
    if relay:
        results += partials.parcels(block, gram, split_factors.gram)
    return step.table(results)


def _solve_from_partials(step: _SolverStep, parcels: pa.Table) -> pa.Table:
    """Solve one partition's ids from the partial sums and unaggregated pairs sent by the blocks."""
    setting, rank = step.setting, step.setting.rank
    payloads = sorted(
        map(unpack_arrays, parcels["content"]), key=lambda arrays: arrays[0][0]
    )
    source_blocks, grams, sums = zip(*(arrays[:3] for arrays in payloads))
    sides = [
        InteractionMatrix(*arrays[3:-1], arrays[-1].reshape(-1, rank))
        for arrays in payloads
    ]
    unaggregated = InteractionMatrix.joined(sides)
    sizes = [len(side.ids) for side in sides]
    if not any(sizes):
        return step.table([])
    ids, id_indices = sort_ids_by_weight(unaggregated.ids, unaggregated.sizes)

    sums = [flat_sums.reshape(-1, _packed_width(rank)) for flat_sums in sums]
    sum_indices = [
        indices[: len(part)]
        for indices, part in zip(np.split(id_indices, np.cumsum(sizes)), sums)
    ]
    summed = pd.Index(np.unique(np.concatenate(sum_indices)), int)
    totals = np.zeros((len(summed), _packed_width(rank)))
    total_indices = summed.get_indexer(np.arange(len(ids)))
    for indices, part in zip(sum_indices, sums):
        totals[total_indices[indices]] += part

    gram = sum(grams).reshape(rank, rank)
    vectors = []
    results = []
    for rows, problems, ridges in unaggregated.grouped(ids, id_indices).problems(
        setting
    ):
        indices = np.flatnonzero(total_indices[rows] >= 0)
        summed_problems, summed_ridges = unpack_problems(
            totals[total_indices[rows][indices]], rank
        )
        problems[indices] += summed_problems
        ridges[indices] += summed_ridges
        solved = step.solve(problems, gram, ridges)
        vectors.append(solved.vectors)
        results.append(step.solutions(ids[rows], solved))
    dest_blocks = np.repeat(np.concatenate(source_blocks), sizes)
    return step.table(
        [*results, *step.deliveries(ids, np.vstack(vectors), id_indices, dest_blocks)]
    )
