"""What a search over several blocks writes down on its way."""

from __future__ import annotations

import re

import numpy as np
import pytest

from earshot.operators import waves
from earshot.operators.exact_search import exact_search
from earshot.operators.forest import Forest
from earshot.session import BLOCK_ROWS
from earshot.sources.outputs import Output
from earshot.sources.staging import stage
from tests.helpers import brute_force_top_k, get_physical_plan, make_vector_df

K = 50
LARGE_K = 150


@pytest.fixture(scope="module")
def staged(spark):
    """The plan and the number of list entries of each table that an exact search stages."""
    session = spark.newSession()
    tables = []
    random = np.random.default_rng(1)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(BLOCK_ROWS.setting, 100)
    corpus = {
        key: random.integers(5, 10, 4) * (100 if key < 100 else 1) for key in range(200)
    }
    queries = dict(enumerate(random.integers(1, 9, (20, 4)))) | {-1: -np.ones(4)}

    def noting(frame):
        table = stage(frame)
        n_entries = sum(
            len(row.asDict().get("neighbors", ())) for row in table.collect()
        )
        tables.append((get_physical_plan(frame).partition("\n\n")[0], n_entries))
        return table

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(waves, "stage", noting)
        found = exact_search(
            make_vector_df(session, queries), make_vector_df(session, corpus), K
        )
    assert {
        row.id: list(zip(row.neighbors, row.scores)) for row in found.collect()
    } == {key: brute_force_top_k(query, corpus, K) for key, query in queries.items()}
    return tables


def test_only_results_from_outside_the_home_block_are_written(staged):
    assert sum(n_entries for _, n_entries in staged) <= K


def test_no_task_needs_two_python_workers(staged):
    chained = re.compile(r"ArrowEvalPython((?!Exchange).)*MapInArrow", re.DOTALL)
    assert not any(chained.search(plan) for plan, _ in staged)


@pytest.fixture(scope="module")
def scattered(spark):
    """A session, queries and a corpus of equally long vectors whose lists span its eight blocks."""
    session = spark.newSession()
    random = np.random.default_rng(2)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(BLOCK_ROWS.setting, 400)
    points = random.standard_normal((3060, 12))
    points = np.round(999 * points / np.linalg.norm(points, axis=1, keepdims=True))
    return session, dict(enumerate(points[:60])), dict(enumerate(points[60:]))


@pytest.fixture
def moved(monkeypatch):
    """The number of list entries in each frame that is staged, merged or taken to a home."""
    sizes = []

    def noting(step):
        def noted(frame, *arguments):
            if "neighbors" in frame.columns:
                sizes.append(sum(len(row.neighbors or ()) for row in frame.collect()))
            return step(frame, *arguments)

        return noted

    for name in ("stage", "merge_lists", "bringing_lists"):
        monkeypatch.setattr(waves, name, noting(getattr(waves, name)))
    return sizes


def test_scattered_exact_results_are_moved_about_once(scattered, moved):
    session, queries, corpus = scattered
    found = exact_search(
        make_vector_df(session, queries), make_vector_df(session, corpus), LARGE_K
    )
    assert sorted(
        (row.id, list(zip(row.neighbors, row.scores))) for row in found.collect()
    ) == [
        (key, brute_force_top_k(query, corpus, LARGE_K))
        for key, query in queries.items()
    ]
    assert sum(moved) < 1.25 * LARGE_K * len(queries)


def test_scattered_forest_results_are_moved_about_once(scattered, moved, output):
    session, queries, corpus = scattered
    forest = Forest.build(
        make_vector_df(session, corpus), Output(session, output.folder)
    )
    found = forest.search(make_vector_df(session, queries), LARGE_K).collect()
    assert sorted(row.id for row in found) == sorted(queries)
    for row in found:
        best = set(brute_force_top_k(queries[row.id], corpus, LARGE_K))
        assert len(set(row.neighbors)) == len(row.neighbors) == LARGE_K
        assert len(best & set(zip(row.neighbors, row.scores))) >= 0.9 * LARGE_K
    assert sum(moved) < 1.25 * LARGE_K * len(queries)


def test_a_query_that_needs_only_its_home_is_written_once(scattered, monkeypatch):
    session, queries, corpus = scattered
    corpus = {key: vector * (100 if key < 400 else 1) for key, vector in corpus.items()}
    written = []

    def noting(frame):
        table = stage(frame)
        written.extend(row.id for row in table.collect())
        return table

    monkeypatch.setattr(waves, "stage", noting)
    found = exact_search(
        make_vector_df(session, queries), make_vector_df(session, corpus), K
    )
    assert {
        row.id: list(zip(row.neighbors, row.scores)) for row in found.collect()
    } == {key: brute_force_top_k(query, corpus, K) for key, query in queries.items()}
    assert sorted(written) == sorted(queries)
