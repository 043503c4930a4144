"""Command-line interface: ``python -m aislecast JOB --data DIR --output DIR [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from aislecast.jobs import discover_jobs
from aislecast.session import build_session
from aislecast.sources.workspace import Workspace


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="aislecast", description="Retail demand forecasting jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument(
                "--data",
                dest="data_dir",
                required=True,
                help="folder of the input tables",
            )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for the job's outputs",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it does not write its own output, store its result under the job name."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    job = discover_jobs()[name]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aislecast").setLevel(logging.INFO)
    spark = build_session(f"aislecast {name}")
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, **options)
    else:
        Workspace(spark, options.pop("output_dir")).store(name, job(spark, **options))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_argument_parser(parameter.annotation),
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {parameter.default}",
    )


def _get_argument_parser(hint) -> Callable[[str], object]:
    """Return a parser for one value of the given type hint. Tuples are colon-separated, e.g. ``5:30000001``."""
    if get_origin(hint) in (Sequence, UnionType):
        return _get_argument_parser(get_args(hint)[0])
    if get_origin(hint) is tuple:
        return lambda text: tuple(
            parse(value)
            for parse, value in zip(get_args(hint), text.split(":"), strict=True)
        )
    return date.fromisoformat if hint is date else hint
