"""Command-line interface: ``skyledger <job> <data_dir> [options]``. A job's keyword parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from skyledger import plans, streaming
from skyledger.catalogue import Job, discover_jobs, import_submodules
from skyledger.plans.dashboard import SECTIONS, analysis_on_request
from skyledger.session import build_session
from skyledger.settings import get_default_settings

DEFAULT_SHOW_ROWS = 20
_CELL_WIDTH = 40


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job, show its first rows and return the exit status. ``jobs`` defaults to the flight jobs."""
    settings = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, master, show_rows, export = map(
        settings.pop, ("job", "data_dir", "master", "show", "export")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = job(build_session(master), data_dir, **settings)
    except (FileNotFoundError, ValueError) as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 1
    if export is not None:
        file_format, path = export
        result.write.format(file_format).option("header", True).save(path)
    if show_rows:
        result.show(show_rows, truncate=_CELL_WIDTH)
    return 0


def available_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(*import_submodules(plans), *import_submodules(streaming))


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Airline flight analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or available_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        command.add_argument(
            "--show",
            type=int,
            default=DEFAULT_SHOW_ROWS,
            metavar="ROWS",
            help="how many rows to print",
        )
        command.add_argument(
            "--export",
            nargs=2,
            metavar=("FORMAT", "PATH"),
            help="also write the result to a new folder, say as csv",
        )
        sources = [job, *SECTIONS.values()] if job is analysis_on_request else [job]
        options = {
            flag: option
            for source in sources
            for flag, option in _get_job_options(source).items()
        }
        for flag, option in options.items():
            command.add_argument(flag, default=argparse.SUPPRESS, **option)
    return parser


def _get_job_options(function: Callable[..., Any]) -> dict[str, dict[str, Any]]:
    hints, options = get_type_hints(function), {}
    for name, default in get_default_settings(function).items():
        is_list = get_origin(hints[name]) in (Sequence, Collection)
        options["--" + name.replace("_", "-")] = {
            # X is the first type argument of both Sequence[X] and Optional[X].
            "type": next(iter(get_args(hints[name])), hints[name]),
            "nargs": "*" if is_list else None,
            "help": f"default: {' '.join(map(str, default)) if is_list else default}",
        }
    return options
