"""The command line: ``python -m grainhouse JOB SOURCE [--output-dir DIR] [options]``.

A job's options are its keyword parameters. The fields of a settings object become options of their
own, such as ``--reporting-zone`` and ``--seed``.
"""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from grainhouse.errors import GrainhouseError
from grainhouse.jobs import JOBS
from grainhouse.quality.checks import Tolerance
from grainhouse.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on an input or data quality error."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    try:
        result = job(
            build_session(f"grainhouse {job.__name__}"),
            options["source"],
            **_build_job_kwargs(job, options),
        )
    except GrainhouseError as error:
        print(f"{job.__name__} stopped: {error}", file=sys.stderr)
        return 1
    if options["save_as"]:
        result.write.parquet(options["save_as"])
    else:
        result.show(options["rows"], truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grainhouse", description="Build, check and monitor the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="folder of extracts, or of a built warehouse"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder instead"
        )
        for parameter in _optional_parameters(job):
            param_type = _unwrap_optional(parameter.annotation)
            if dataclasses.is_dataclass(param_type):
                for field in dataclasses.fields(param_type):
                    _add_option(
                        subparser,
                        field.name,
                        _unwrap_optional(field.type),
                        field.default,
                    )
            else:
                _add_option(subparser, parameter.name, param_type, parameter.default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(kind) is Mapping:
        kwargs = {"type": _tolerances, "metavar": "CHECK=WARN_ABOVE:ERROR_ABOVE,..."}
    elif get_origin(kind) is Sequence:
        (item_type,) = get_args(kind)
        kwargs = {"type": _PARSERS.get(item_type, item_type), "nargs": "*"}
    else:
        kwargs = {"type": _PARSERS.get(kind, kind)}
    option = f"--{name.replace('_', '-')}"
    parser.add_argument(
        option, default=argparse.SUPPRESS, help=f"default: {default}", **kwargs
    )


def _build_job_kwargs(
    job: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    """Build the job's keyword arguments from the options supplied on the command line."""
    kwargs = {}
    for parameter in _optional_parameters(job):
        param_type = _unwrap_optional(parameter.annotation)
        if dataclasses.is_dataclass(param_type):
            if overrides := {
                f.name: options[f.name]
                for f in dataclasses.fields(param_type)
                if f.name in options
            }:
                kwargs[parameter.name] = param_type(**overrides)
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _optional_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not inspect.Parameter.empty
    ]


def _unwrap_optional(annotation: type) -> type:
    if isinstance(annotation, UnionType):
        return next(member for member in get_args(annotation) if member is not NoneType)
    return annotation


def _tolerances(text: str) -> dict[str, Tolerance]:
    entries = (entry.split("=") for entry in text.split(","))
    return {
        check: Tolerance(*map(int, thresholds.split(":")))
        for check, thresholds in entries
    }
