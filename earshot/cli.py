"""Command-line interface: ``python -m earshot <job> ...``, with a flag for each job option."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from earshot.jobs import Job, all_jobs
from earshot.session import create_local_session
from earshot.settings import ModelConfig
from earshot.sources.tables import TABLE_COLUMNS, resolve_table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (input_paths := _resolve_input_paths(args)):
        parser.error("give --data, or the path of each table that the job reads")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)

    if args.cores:
        spark = create_local_session(args.cores)
    else:
        spark = SparkSession.builder.appName(f"earshot {args.job}").getOrCreate()
    job = all_jobs()[args.job]
    result_df = job(spark, input_paths, **_resolve_options(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earshot")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for option, type_hint, default in _get_job_options(job):
            _add_option(subparser, option, type_hint, default)

        input_group = subparser.add_argument_group("input")
        input_group.add_argument(
            "--data", metavar="FOLDER", help="where each <table>.parquet lies"
        )
        for table in TABLE_COLUMNS:
            input_group.add_argument(_to_flag(table), metavar="PATH")
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        run_group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        run_group.add_argument(
            "--save", metavar="PATH", help="write the result as a new table"
        )
    return parser


def _get_job_options(job: Job) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each of the job's keyword-only options."""
    hints = get_type_hints(job)
    return [
        (name, hints[name], default)
        for name, default in (job.__kwdefaults__ or {}).items()
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    if type_hint is ModelConfig:
        for field, value in _setting_fields(default).items():
            _add_option(parser, field, type(value), value)
        return
    if isinstance(type_hint, UnionType):
        type_hint = get_args(type_hint)[0]
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(type_hint) is Sequence:
        kwargs = {"type": get_args(type_hint)[0], "nargs": "+", "metavar": "N"}
    else:
        kwargs = {"type": type_hint}
    parser.add_argument(
        _to_flag(name), default=default, help="default: %(default)s", **kwargs
    )


def _resolve_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    values = vars(args)
    return {
        name: (
            replace(
                default, **{field: values[field] for field in _setting_fields(default)}
            )
            if type_hint is ModelConfig
            else values[name]
        )
        for name, type_hint, default in _get_job_options(job)
    }


def _resolve_input_paths(args: argparse.Namespace) -> dict[str, str]:
    overrides = {
        table: path for table in TABLE_COLUMNS if (path := getattr(args, table))
    }
    if not args.data:
        return overrides
    return {
        table: resolve_table_path(args.data, table) for table in TABLE_COLUMNS
    } | overrides


def _setting_fields(config: ModelConfig) -> dict[str, Any]:
    return {
        field: value for field, value in asdict(config).items() if value is not None
    }


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
