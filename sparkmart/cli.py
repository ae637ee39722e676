"""List, describe and run the warehouse jobs, and look at the tables that they build."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from enum import EnumType
from itertools import groupby
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from sparkmart.plans.builds.development import preview
from sparkmart.plans.catalog import Job, discover_jobs
from sparkmart.plans.schedule import Schedule
from sparkmart.session import get_session
from sparkmart.sinks.warehouse import Warehouse

_INJECTED_PARAMS = ("spark", "source_dir", "warehouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if any result row matches ``--fail-on``."""
    parser, jobs = _build_parser(), discover_jobs()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list(jobs))
        return 0
    if options.command == "show":
        warehouse = Warehouse(
            get_session(options.local), options.warehouse, options.schema
        )
        preview(warehouse.read(options.table), options.rows)
        return 0
    if options.job not in jobs:
        parser.error(f"there is no job {options.job}; see 'list'")
    job = jobs[options.job]
    if options.command == "describe":
        print(_format_job_help(job))
        return 0
    try:
        job_kwargs = _parse_job_kwargs(job, options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    spark = get_session(options.local)
    if options.warehouse:
        job_kwargs["warehouse"] = Warehouse(spark, options.warehouse, options.schema)
    result_df = job(spark, options.source, **job_kwargs)
    preview(result_df, options.rows)
    return int(bool(options.fail_on) and not result_df.where(options.fail_on).isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    subparsers.add_parser(
        "describe", help="explain a job and its parameters"
    ).add_argument("job")

    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg(
        "--schema",
        default="analytics",
        help="schema of the tables that name none of their own",
    )
    add_arg("--rows", type=int, default=20, help="how many rows to print")
    add_arg("--local", type=int, metavar="CORES", help="run on this machine")

    add_arg = subparsers.add_parser(
        "show", parents=[common_parser], help="print a stored table"
    ).add_argument
    add_arg("table", help="its name, or schema.name")
    add_arg("--warehouse", required=True, metavar="DIR", help="folder of the tables")

    add_arg = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job"
    ).add_argument
    add_arg("job")
    add_arg(
        "--source",
        required=True,
        metavar="DIR",
        help="folder of raw tables, or catalog:SCHEMA",
    )
    add_arg(
        "--warehouse",
        metavar="DIR",
        help="folder for tables; without it, a new scratch folder",
    )
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="as text or as JSON",
    )
    add_arg(
        "--until",
        type=datetime.fromisoformat,
        help="take only loads before this UTC time",
    )
    add_arg(
        "--full-refresh",
        action="store_true",
        help="rebuild an incremental table from scratch",
    )
    add_arg(
        "--fail-on",
        metavar="SQL",
        help="exit with 1 if a result row satisfies this condition",
    )
    return parser


def _format_job_list(jobs: Mapping[str, Job]) -> str:
    width, lines = max(map(len, jobs)), []
    for package, names in groupby(
        jobs, lambda name: jobs[name].__module__.split(".")[-2]
    ):
        lines.append(f"{package}:")
        lines += [
            f"  {name:{width}}  {jobs[name].__doc__.splitlines()[0]}" for name in names
        ]
    return "\n".join(lines)


def _format_job_help(job: Job) -> str:
    params = [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in _INJECTED_PARAMS
    ]
    param_lines = [f"  {p.name}: {p.annotation} = {p.default}" for p in params]
    return "\n".join(
        [
            inspect.getdoc(job),
            *(["", "Parameters:", *param_lines] if param_lines else []),
        ]
    )


def _parse_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Parse and validate the job's keyword arguments before a SparkSession is started."""
    hints, job_kwargs = get_type_hints(job), {}
    for assignment in options.set:
        name, _, text = assignment.partition("=")
        if name not in hints or name in (*_INJECTED_PARAMS, "return"):
            raise ValueError(f"{job.__name__} has no parameter {name}")
        job_kwargs[name] = _coerce_value(_parse_value(text, hints[name]), hints[name])
    if "schedule" in hints and (options.until or options.full_refresh):
        job_kwargs["schedule"] = Schedule([options.until], options.full_refresh)
    elif options.until:
        raise ValueError(f"{job.__name__} does not take --until")
    elif options.full_refresh:
        if "full_refresh" not in hints:
            raise ValueError(f"{job.__name__} does not take --full-refresh")
        job_kwargs["full_refresh"] = True
    if options.warehouse and "warehouse" not in hints:
        raise ValueError(f"{job.__name__} writes no table")
    return job_kwargs


def _parse_value(text: str, hint: Any) -> Any:
    try:
        return text if hint in (str, str | None) else json.loads(text)
    except json.JSONDecodeError:
        return text


def _coerce_value(value: Any, hint: Any) -> Any:
    """Coerce a parsed JSON value to the annotated type."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if hint is Any or (value is None and NoneType in type_args):
        return value
    if origin is UnionType:
        return _coerce_value(value, type_args[0])
    if origin is Mapping and isinstance(value, dict):
        return {key: _coerce_value(item, type_args[1]) for key, item in value.items()}
    if origin not in (None, Mapping) and isinstance(value, list):
        return [_coerce_value(item, type_args[0]) for item in value]
    if is_dataclass(hint) and isinstance(value, dict):
        field_hints = get_type_hints(hint)
        return hint(
            **{
                name: _coerce_value(item, field_hints.get(name, Any))
                for name, item in value.items()
            }
        )
    if isinstance(hint, EnumType):
        return hint(value)
    if hint in (date, datetime):
        return hint.fromisoformat(value)
    if origin is None and isinstance(value, (int, float) if hint is float else hint):
        return value
    raise ValueError(f"cannot read {value!r} as {getattr(hint, '__name__', hint)}")
