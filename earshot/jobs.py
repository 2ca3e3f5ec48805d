"""Job discovery by name, and lookup of each job's reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from earshot.plans import (
    baselines,
    deliveries,
    explicit,
    exploration,
    implicit,
    neighbors,
    preparation,
    publishing,
    refits,
    samples,
    search,
    search_benchmarks,
    served,
    stored_models,
    tuning,
    tuning_log,
)
from earshot.streaming import monitors, serving

Job = Callable[..., DataFrame]

_MODULES = (
    exploration,
    preparation,
    samples,
    implicit,
    explicit,
    tuning,
    tuning_log,
    baselines,
    publishing,
    stored_models,
    neighbors,
    served,
    refits,
    deliveries,
    search,
    search_benchmarks,
    monitors,
    serving,
)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to ``job`` with default options, if there is one.

    The query references input tables by name and is stored in the ``sql`` folder next to the job.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
