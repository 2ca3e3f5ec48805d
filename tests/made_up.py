"""Input tables for the tests. All IDs, plays, vectors and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_PLAY_FIELDS = [
    ("user_id", pa.string()),
    ("track_id", pa.string()),
    ("count", pa.int64()),
]
_SPLIT_SCHEMA = pa.schema([*_PLAY_FIELDS, ("__index_level_0__", pa.int64())])
_VECTOR_FIELDS = [
    ("features", pa.list_(pa.float32())),
    ("count_features", pa.list_(pa.float32())),
]
_LINES_SCHEMA = pa.schema([("line_no", pa.int64()), ("features", pa.string())])
_RECOMMENDATION_TYPE = pa.struct([("track_id", pa.string()), ("rating", pa.float32())])
_RUN_NUMERIC_COLUMNS = ("reg_param", "alpha", "mean_ap", "precision_at_500", "rmse")
SCHEMAS = {
    "plays_train": _SPLIT_SCHEMA,
    "plays_validation": _SPLIT_SCHEMA,
    "plays_test": _SPLIT_SCHEMA,
    "play_feed": pa.schema(
        [("event_id", pa.int64()), *_PLAY_FIELDS, ("played_at", pa.timestamp("us"))]
    ),
    "user_factors": pa.schema(
        [("id", pa.int64()), ("user_id", pa.string()), *_VECTOR_FIELDS]
    ),
    "track_factors": pa.schema(
        [("id", pa.int64()), ("track_id", pa.string()), *_VECTOR_FIELDS]
    ),
    "query_lines": _LINES_SCHEMA,
    "corpus_lines": _LINES_SCHEMA,
    "served_lists": pa.schema(
        [("user_id", pa.string()), ("recommendations", pa.list_(_RECOMMENDATION_TYPE))]
    ),
    "tuning_runs": pa.schema(
        [("run_id", pa.int64()), ("model", pa.string()), ("rank", pa.int32())]
        + [(name, pa.float64()) for name in _RUN_NUMERIC_COLUMNS]
    ),
}

NUM_GENRES = 4
USERS = [f"u{i:03d}" for i in range(120)]
TRACKS = [f"t{i:03d}" for i in range(560)]
PLAYED_TRACKS = TRACKS[:64]
SHARED_ID = "shared"

# IDs that are empty, padded, uppercase, quoted or in two Unicode normalization forms, plus a
# pair that sorts in opposite orders by UTF-16 code unit and by code point.
EDGE_CASE_IDS = [
    "",
    " u001",
    "U001",
    'it\'s "x"',
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_IDS += ["\N{HALFWIDTH WHITE CIRCLE}", "\N{MUSICAL NOTE}" * 900]
MALFORMED_LINES = [
    None,
    "",
    "[]",
    "features",
    "[0.5, 0.25",
    "[1.0][2.0]",
    "[1.0,, 2.0]",
    "[1.0, 2.0]",
    str([0.5] * 3000),
    *(
        f"[{value}{', 0.5' * 19}]"
        for value in ("NaN", "Infinity", "null", "1e39", "0x1p3", "1f", ".5")
    ),
    f"{[0.5] * 20}\n",
]


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> str:
    """Write rows of ``table`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table]), path)
    return str(path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables to ``folder`` in the layout the jobs expect."""
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def get_valid_plays(table: str) -> list[tuple[str, str, int]]:
    """Return a split's (user, track, count) rows that have no nulls and a positive count."""
    plays = (row[:3] for row in TABLES[table])
    return [play for play in plays if None not in play and play[2] >= 1]


def get_valid_vectors(entity_type: str, column: str) -> dict[str, list[float]]:
    """Return the finite vectors of the expected dimension, keyed by user or track ID."""
    column_index, dims = {"features": (2, 20), "count_features": (3, 10)}[column]
    vectors = {
        row[1]: row[column_index] or [] for row in TABLES[f"{entity_type}_factors"]
    }
    return {
        entity_id: vector
        for entity_id, vector in vectors.items()
        if len(vector) == dims and None not in vector and all(map(isfinite, vector))
    }


def _generate_splits(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate splits with one genre per user and counts of user activity times track popularity."""
    train, validation, test = [], [], []
    for user_index, user in enumerate(USERS):
        tracks = rng.sample(
            range(user_index % NUM_GENRES, len(PLAYED_TRACKS), NUM_GENRES), 14
        )
        plays = [
            (user, TRACKS[track], (1 + user_index % 3) * (1 + track % 5))
            for track in tracks
        ]
        held_out = validation if user_index < 56 else test
        train += plays[:11]
        held_out += plays[10 if user_index % 9 == 0 else 11 :]
    for split, size in ((train, 660), (validation, 80), (test, 90)):
        repeated_tracks = rng.choices(range(len(PLAYED_TRACKS)), k=size)
        split += [
            (SHARED_ID, TRACKS[track], 1 + track % 5) for track in repeated_tracks
        ]
        split += [
            (None, "t001", 2),
            ("u001", None, 2),
            (None, None, None),
            ("u002", "t002", None),
        ]
        split += [("u003", "t003", 0), ("u003", "t007", -4), ("mute", "silence", 0)] * 2
        split += [(user_id, rng.choice(PLAYED_TRACKS), 1) for user_id in EDGE_CASE_IDS]
        split += [(rng.choice(USERS), track_id, 2) for track_id in EDGE_CASE_IDS]
    validation += [
        ("stranger", "t001", 1),
        ("u004", "unheard of", 1),
        ("stranger", "rare", 9667),
    ]
    test += [("stranger", "t002", 3), ("u070", "rare", 1), ("u070", "rare", 1)]
    splits = {"plays_train": train, "plays_validation": validation, "plays_test": test}
    return {
        name: [(*play, 2**33 + (len(plays) - i) // 2) for i, play in enumerate(plays)]
        for name, plays in splits.items()
    }


def _generate_feed(rng: random.Random) -> list[tuple]:
    users = (
        USERS[50:70]
        + ["new1", "new2", "new3", None]
        + EDGE_CASE_IDS
        + [SHARED_ID, "new shared"] * 10
    )
    tracks = TRACKS[:150] + ["fresh", None] + EDGE_CASE_IDS
    timestamps = [
        datetime(2020, 2, 28, 23, 59, 59, 999_999) + timedelta(hours=9 * n)
        for n in range(9)
    ]
    events = [
        (
            2**35 + i,
            rng.choice(users),
            rng.choice(tracks),
            rng.choice([1, 1, 1, 1, 2, 3, 40, 0, -1, None]),
            rng.choice([*timestamps, None]),
        )
        for i in range(600)
    ]
    return events + rng.choices(events, k=40) + events[:1] * 300


def _generate_vector(rng: random.Random, dims: int, lower_bound: int) -> list[float]:
    """Generate multiples of 1/16, so dot products are exact in any summation order and often tie."""
    scale = rng.choice([1, 1, 1, 2, 4])
    return [rng.randint(lower_bound, 4) * scale / 16 for _ in range(dims)]


def _factors(rng: random.Random, entity_ids: list[str]) -> list[tuple]:
    def generate_column(dims: int, lower_bound: int) -> list[list[float] | None]:
        vectors = [_generate_vector(rng, dims, lower_bound) for _ in entity_ids]
        invalid_vectors = [[value, *vectors[0][1:]] for value in (nan, inf, -inf, None)]
        edge_cases = [
            None,
            [],
            vectors[0][1:],
            *invalid_vectors,
            [0.0] * dims,
            *[vectors[1]] * 4,
        ]
        vectors[52 : 52 + len(edge_cases)] = edge_cases
        return vectors

    numeric_ids = rng.sample(range(2 * len(entity_ids)), len(entity_ids))
    return list(
        zip(numeric_ids, entity_ids, generate_column(20, 0), generate_column(10, -4))
    )


def _generate_vector_lines(rng: random.Random, n_vectors: int) -> list[tuple]:
    format_variants = [
        f"[{'1,' * 19}1]",
        f" [ {'2.5E-1 , ' * 19}-5e+0 ] ",
        str([0.0] * 20),
    ] * 2
    lines = (
        MALFORMED_LINES
        + [str(_generate_vector(rng, 20, -1)) for _ in range(n_vectors)]
        + format_variants
    )
    return rng.sample([(3 * i, line) for i, line in enumerate(lines)], len(lines))


def _generate_served_lists(rng: random.Random) -> list[tuple]:
    candidate_tracks = [*TRACKS, *PLAYED_TRACKS, "rare", None, *EDGE_CASE_IDS]

    def generate_recommendations(length: int) -> list[tuple | None]:
        recommendations = [
            (rng.choice(candidate_tracks), rng.choice([0.5, nan, None]))
            for _ in range(length)
        ]
        return [*recommendations[:3], None, *recommendations[3:]]

    users = [*USERS[40:80], "stranger", "nobody", *EDGE_CASE_IDS]
    rows = [
        (user, generate_recommendations(rng.choice([10, 60, 499, 800])))
        for user in users
    ]
    return [
        *rows,
        (SHARED_ID, generate_recommendations(800)),
        ("u100", None),
        ("u101", []),
    ]


def _generate_tuning_runs(rng: random.Random) -> list[tuple]:
    def generate_metric() -> float | None:
        return rng.choice([0.125, 0.25, 0.25, 0.5, 0.5, None, nan, inf])

    return [
        (
            run_id,
            rng.choice(["implicit", "implicit", "explicit", "Implicit"]),
            rng.choice([8, 10, 10, 15, 20, 20, 64, None]),
            rng.choice([0.1, 0.1, 0.2, 0.4, 0.5, 1.0, nan, None]),
            rng.choice([1.0, 5.0, 10.0, 10.0, inf, None]),
            generate_metric(),
            generate_metric(),
            generate_metric(),
        )
        for run_id in rng.sample(range(1000), 400)
    ]


def _generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return _generate_splits(rng) | {
        "play_feed": _generate_feed(rng),
        "user_factors": _factors(
            rng, [*USERS[:110], SHARED_ID, "idle", *EDGE_CASE_IDS[::2]]
        ),
        "track_factors": _factors(rng, [*TRACKS[1:], *EDGE_CASE_IDS]),
        "query_lines": _generate_vector_lines(rng, 20),
        "corpus_lines": _generate_vector_lines(rng, 700),
        "served_lists": _generate_served_lists(rng),
        "tuning_runs": _generate_tuning_runs(rng),
    }


TABLES = _generate_tables()
