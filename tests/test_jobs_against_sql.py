"""Tests that jobs with reference SQL match it on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.jobs import all_jobs, get_reference_sql
from tests.helpers import assert_same_table, get_physical_plan, run_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def outcomes(request, spark, cramped, messy, empty, samples):
    """Run the selected test cases concurrently, since each spends most of its time waiting."""
    scenarios = {
        "messy": (spark, messy),
        "cramped": (cramped, messy),
        "empty": (spark, empty),
        "sample": (spark, str(samples / "sf0.001")),
    }

    def run_case(name, inputs):
        session, data = scenarios[inputs]
        result_df = JOBS[name](session, data)
        return (
            get_physical_plan(result_df),
            result_df.toArrow(),
            run_sql(get_reference_sql(JOBS[name]), data),
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["messy", "cramped", "empty", "sample"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name, inputs):
    plan, actual, expected = outcomes.pop((name, inputs)).result()
    assert_same_table(actual, expected)
    assert actual.num_rows or inputs == "empty"
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
