"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from pathlib import Path

from riskloom.jobs import JOBS
from riskloom.operators.encoding import MAX_LEVELS_CONFIG_KEY
from riskloom.plans.features.profiles import PROFILES, Profile
from riskloom.session import build_session
from riskloom.sources.workspace import write_table

_PARSERS = {
    "int": int,
    "float": float,
    "bool": lambda text: bool(json.loads(text.lower())),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Required job parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-risk jobs on Apache Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        for parameter in _job_parameters(job):
            _add_parameter(command, parameter)
        command.add_argument(
            "--result", metavar="PATH", help="store the result there as Parquet"
        )
        command.add_argument(
            "--max-levels", help="the most category levels to make columns for"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    max_levels = arguments.pop("max_levels")
    spark = build_session(
        overrides={MAX_LEVELS_CONFIG_KEY: max_levels} if max_levels else None
    )
    result = job(spark, **arguments)
    if result_path:
        write_table(result, result_path)
    else:
        result.show(truncate=40)


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        command.add_argument(parameter.name)
        return
    options = {"help": "default: %(default)s"}
    if isinstance(default, Profile):
        options = {
            "type": _get_profile,
            "help": f"{' or '.join(PROFILES)}; default: {default.name}",
        }
    elif is_dataclass(default):
        options = {
            "type": lambda text: _apply_overrides(default, text),
            "metavar": "NAME=VALUE,... | FILE.json",
            "help": "changes to %(default)s",
        }
    elif isinstance(default, tuple):
        options |= {"type": type(default[0]), "nargs": "+"}
    elif default is not None:
        options["type"] = type(default)
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=default, **options
    )


def _get_profile(name: str) -> Profile:
    if name not in PROFILES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(PROFILES)}")
    return PROFILES[name]


def _apply_overrides(default, text: str):
    """Copy ``default``, applying overrides from a local JSON file or ``name=value`` pairs."""
    try:
        if text.endswith(".json"):
            return replace(
                default, **json.loads(Path(text).read_text(encoding="utf-8"))
            )
        parsers = {
            field.name: _PARSERS.get(field.type, str) for field in fields(default)
        }
        pairs = (pair.split("=", 1) for pair in text.split(","))
        return replace(
            default, **{name: parsers.get(name, str)(value) for name, value in pairs}
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
