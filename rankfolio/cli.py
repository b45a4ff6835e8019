"""Command-line interface for listing and running jobs."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any

from rankfolio.jobs import JOBS
from rankfolio.session import build_session


def _parse_value(raw_value: str, current: Any) -> Any:
    """Parse an override based on the current value's type: date, string, or otherwise a Python literal."""
    if isinstance(current, date):
        return date.fromisoformat(raw_value)
    if isinstance(current, tuple) and current and isinstance(current[0], date):
        return tuple(map(date.fromisoformat, raw_value.split(",")))
    if isinstance(current, str):
        return raw_value
    try:
        return ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        return raw_value


def _replace_nested_field(current: Any, path: Sequence[str], raw_value: str) -> Any:
    """Replace the field at ``path`` in nested settings. For a tuple of settings, replace it in every element."""
    if not path:
        return _parse_value(raw_value, current)
    if isinstance(current, tuple):
        return tuple(_replace_nested_field(item, path, raw_value) for item in current)
    if not is_dataclass(current) or path[0] not in {
        field.name for field in fields(current)
    }:
        raise ValueError(f"there is no setting {path[0]!r} in {current!r}")
    return replace(
        current,
        **{
            path[0]: _replace_nested_field(
                getattr(current, path[0]), path[1:], raw_value
            )
        },
    )


def get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def build_job_arguments(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    """Apply overrides such as ``settings.signal.lookback=6`` to a job's defaults."""
    arguments = get_job_defaults(job)
    for override in overrides:
        key, separator, raw_value = override.partition("=")
        name, *path = key.split(".")
        if not separator or name not in arguments:
            raise ValueError(
                f"cannot apply {override!r}; the job's parameters are: {', '.join(arguments) or 'none'}"
            )
        arguments[name] = _replace_nested_field(arguments[name], path, raw_value)
    return arguments


def _describe(job: Callable) -> str:
    return f"{job.__name__}({', '.join(get_job_defaults(job))})\n    {inspect.getdoc(job).splitlines()[0]}\n"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankfolio", description="Equity portfolio research on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and its parameters")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the source tables")
    overrides_help = "such as store_dir=... or settings.frequency=weekly"
    run_parser.add_argument(
        "assignments", nargs="*", metavar="name=value", help=overrides_help
    )
    run_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("".join(map(_describe, JOBS.values())), end="")
        return

    job = JOBS[args.job]
    try:
        job_kwargs = build_job_arguments(job, args.assignments)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
