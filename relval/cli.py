"""Command-line interface: ``python -m relval JOB FOLDER [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from relval.plans import (
    backtests,
    dependence,
    ingestion,
    loads,
    monitoring,
    profiles,
    refresh,
    research,
    screening,
    serving,
    structure,
    trading,
    upkeep,
)
from relval.plans.settings import SettingsError
from relval.session import build_session
from relval.streaming import monitors, pairs, prices, returns

STORE_MODULES = (loads, ingestion, refresh, profiles, serving, upkeep)
REPORT_MODULES = (
    screening,
    dependence,
    trading,
    backtests,
    research,
    structure,
    monitoring,
)
STREAM_MODULES = (prices, pairs, returns, monitors)
MODULES = (*STORE_MODULES, *REPORT_MODULES, *STREAM_MODULES)
# Help text for each kind of input directory that a job can take.
FOLDER_HELP = {
    "source_dir": "the folder with the source tables",
    "store_dir": "the folder of a loaded store",
}


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES, folder: str = "source_dir"
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark`` and the one named by ``folder``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", folder]
    }


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the fields of a settings dataclass, or a job's parameters after the session and input directory."""
    return list(inspect.signature(function).parameters.values())[
        0 if is_dataclass(function) else 2 :
    ]


def _build_kwargs(function: Callable, options: dict) -> dict:
    """Build keyword arguments for ``function`` from parsed options, instantiating settings dataclasses recursively."""
    return {
        parameter.name: (
            param_type(**_build_kwargs(param_type, options))
            if is_dataclass(param_type := parameter.annotation)
            else options[parameter.name]
        )
        for parameter in _get_parameters(function)
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    param_type = (get_args(annotation) or (annotation,))[0]
    if is_dataclass(param_type):
        for setting in _get_parameters(param_type):
            _add_option(parser, setting)
        return
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type={date: date.fromisoformat, datetime: _parse_timestamp}.get(
            param_type, param_type
        ),
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=required,
        default=parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "relval", description="Run a job on the tables of a folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for folder, help_text in FOLDER_HELP.items():
        for name, function in discover_jobs(modules, folder).items():
            description = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.set_defaults(function=function)
            subparser.add_argument("folder", metavar=folder, help=help_text)
            subparser.add_argument(
                "--output",
                help="a new folder for the result as Parquet; else some rows are shown",
            )
            for parameter in _get_parameters(function):
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = options["function"]
    output_path = options["output"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("relval").setLevel(logging.INFO)
    try:
        kwargs = _build_kwargs(job, options)
        result_df = job(build_session(), options["folder"], **kwargs)
    except SettingsError as exc:
        parser.error(str(exc))
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
