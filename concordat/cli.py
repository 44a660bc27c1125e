"""Command-line interface: `python -m concordat COMMAND --input FOLDER --output FOLDER`.

Every public function in the job packages that takes `(spark, inputs, ...)` is a command. Its
docstring becomes the help text, and its remaining parameters become the options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import concordat
from concordat.session import build_session
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Snapshot
from concordat.translation.service import Translator, keep_german
from concordat.vocabulary import Rules, rules, using_rules

Command = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "audits",
    "extracts",
    "identity",
    "learning",
    "links",
    "offices",
    "persons",
    "plans",
    "profiling",
    "sources",
    "streaming",
    "translation",
)
_INPUTS = ("inputs", "inbox")
_OUTPUTS = ("output_dir", "store_dir", "state_dir")
_OPTION_TYPES = {
    "int": int,
    "int | None": int,
    "float": float,
    "str | None": str,
    "Inputs | None": str,
}


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"concordat.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def commands() -> dict[str, Command]:
    """Discover all commands and return them keyed by name."""
    registry = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if not name.startswith("_") and leading_params in [
                ["spark", source] for source in _INPUTS
            ]:
                registry[name] = function
    return dict(sorted(registry.items()))


def _read_prompts(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.add_argument(
        "--input", required=True, help="folder of input tables or export files"
    )
    parser.add_argument(
        "--output", required=True, help="folder for files, tables or stream state"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD; default: today"
    )
    parser.add_argument(
        "--rules", type=Rules.from_file, help="JSON file of rule lists to change"
    )
    parser.add_argument(
        "--allow-stale", action="store_true", help="take office files of any date"
    )
    for name, parameter in inspect.signature(command).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if annotation == "bool" and name != "allow_stale":
            parser.add_argument(flag, action="store_true")
        elif annotation in ("Translator", "Sequence[Translator]"):
            parser.add_argument(
                "--translator",
                type=pkgutil.resolve_name,
                default=getattr(parameter.default, "translate", None),
                required=annotation != "Translator",
                metavar="MODULE:FUNCTION",
            )
            parser.add_argument("--calls-per-minute", type=int)
            parser.add_argument("--model", help="name of the translator's model")
            parser.add_argument(
                "--prompts", type=_read_prompts, help="JSON file: prompt by kind"
            )
        elif annotation in _OPTION_TYPES and name not in _OUTPUTS:
            parser.add_argument(
                flag, type=_OPTION_TYPES[annotation], default=parameter.default
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or report."""
    parser = argparse.ArgumentParser(prog="concordat", description=concordat.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands().items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command, publishing its result if it does not write its own output."""
    command, arg_values = args.command, vars(args)
    translator = Translator(
        arg_values.get("translator") or keep_german,
        arg_values.get("calls_per_minute"),
        model=arg_values.get("model"),
        prompts=arg_values.get("prompts") or {},
    )
    all_options = arg_values | dict.fromkeys(_OUTPUTS, args.output)
    all_options |= {"translator": translator, "translators": [translator]}
    all_options["drafts_dir"] = arg_values.get("drafts_dir") or f"{args.output}/drafts"
    command_params = inspect.signature(command).parameters
    options = {
        name: value for name, value in all_options.items() if name in command_params
    }
    tables = Snapshot(spark, args.input).for_run(args.run_date, args.allow_stale)
    with using_rules(args.rules or rules()):
        result = command(
            spark, tables if "inputs" in command_params else args.input, **options
        )
    if any(name in command_params for name in _OUTPUTS):
        return result
    with Delivery(spark, command.__name__, args.output, args.run_date) as publisher:
        publisher.result(result)
    return publisher.rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("concordat").setLevel(logging.INFO)
    run(build_session(), args).show(truncate=80)
