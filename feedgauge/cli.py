"""Command-line interface: ``python -m feedgauge <job> <data_dir> [options]``.

A job's keyword-only parameters become its options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args

from feedgauge.functions.calendar import Period
from feedgauge.jobs import AREAS, Job
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.operators.bands import AlertRule
from feedgauge.session import build_session
from feedgauge.sources.sinks import replace_table

Areas = Mapping[str, Mapping[str, Job]]

# Metavars that show the expected format of non-numeric option values.
_FORMS = {
    str: "NAME",
    date: "YYYY-MM-DD",
    datetime: "YYYY-MM-DDTHH:MM",
    Period: "FIRST_DAY..LAST_DAY",
    ExperimentGroups: "CONTROL,TEST",
    AlertRule: "WIDTH,HISTORY",
}


def main(argv: Sequence[str] | None = None, areas: Areas = AREAS) -> None:
    """Run the selected job from ``areas``, and optionally save and print its result."""
    args = build_parser(datetime.now(timezone.utc), areas).parse_args(argv)
    job = _get_jobs_by_name(areas)[args.job]
    options = {param.name: getattr(args, param.name) for param in _get_job_options(job)}
    result = job(build_session(args.master), args.data_dir, **options)
    if args.result_dir is not None:
        result = replace_table(result, args.result_dir, f"{args.job}_result")
    if args.show:
        result.show(args.show, truncate=80)


def build_parser(now: datetime, areas: Areas = AREAS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. The run date or time of scheduled jobs defaults to ``now``."""
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{area}:",
                *[
                    f"  {name:<33} {_get_job_summary(job)}"
                    for name, job in jobs.items()
                ],
            ]
        )
        for area, jobs in areas.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="feedgauge", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="one of the jobs below"
    )
    time_defaults = {"run_time": now, "run_date": now.date(), "start": now.date()}
    for name, job in _get_jobs_by_name(areas).items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the input tables, or catalog:<namespace>",
        )
        for param in _get_job_options(job):
            _add_option(subparser, param, time_defaults.get(param.name, param.default))
        subparser.add_argument(
            "--result-dir",
            help=f"store the returned rows here, as the Parquet table {name}_result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_jobs_by_name(areas: Areas) -> dict[str, Job]:
    return {name: job for jobs in areas.values() for name, job in jobs.items()}


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job, eval_str=True).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, default: Any
) -> None:
    flag = "--" + param.name.replace("_", "-")
    kind, *_ = get_args(param.annotation) or [param.annotation]
    if param.name == "out_dir":
        parser.add_argument(
            flag,
            required=True,
            help="the folder for the job's tables; use the same one every time",
        )
    elif kind is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = "optional" if default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_get_argument_converter(kind),
            default=default,
            metavar=_FORMS.get(kind, "N"),
            help=help_text,
        )


def _get_argument_converter(kind: type) -> Callable[[str], Any]:
    parse = getattr(kind, "parse", None) or getattr(kind, "fromisoformat", kind)

    def convert(text: str) -> Any:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert
