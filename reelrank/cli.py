"""Command-line interface: ``python -m reelrank JOB --data-dir FOLDER [options]``.

Every public function in the job modules is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from reelrank.plans import (
    catalog,
    curation,
    end_to_end,
    exploration,
    factors,
    loading,
    publishing,
    recommendations,
    scoring,
    similarity,
    streams,
    tastes,
    training,
    upkeep,
    validation,
)
from reelrank.session import build_session
from reelrank.sources.output import write_table

_MODULES = (
    end_to_end,
    loading,
    curation,
    exploration,
    catalog,
    tastes,
    validation,
    training,
    scoring,
    factors,
    recommendations,
    similarity,
    upkeep,
    publishing,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the functions in ``modules`` whose required parameters are exactly ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def _get_required_params(job: Callable) -> list[str]:
    return [
        name
        for name, p in inspect.signature(job).parameters.items()
        if p.default is p.empty
    ]


JOBS = discover_jobs(*_MODULES)


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    program: str = "reelrank",
    description: str = "Ratings analytics and recommendations on Spark.",
) -> None:
    """Run one job, then save or show its result."""
    args = vars(_build_parser(jobs, program, description).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)

    job = jobs[args["job"]]
    options = {
        name: (
            replace(
                default,
                **{
                    field: _normalize_arg_value(args[field])
                    for field in asdict(default)
                },
            )
            if is_dataclass(default)
            else _normalize_arg_value(args[name])
        )
        for name, default in _get_param_defaults(job).items()
    }
    result = job(build_session(), args["data_dir"], **options)
    if args["save"]:
        write_table(result, args["save"], args["format"])
    else:
        result.show(args["show"], truncate=False)


def _build_parser(
    jobs: Jobs, program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        for option, default in _get_param_defaults(job).items():
            for field, value in (
                asdict(default) if is_dataclass(default) else {option: default}
            ).items():
                _add_option(command, field, value)
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def _get_param_defaults(job: Callable) -> dict[str, object]:
    return {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "out_dir":
        command.add_argument(
            flag,
            help="the folder for written tables; give the same one again to resume",
        )
    elif default is None:
        command.add_argument(flag)
    elif isinstance(default, tuple):
        command.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    else:
        command.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _normalize_arg_value(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value
