"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from footfall.cli import analysis, streams, upkeep
from footfall.cli.settings import Settings
from footfall.sources.table import TableError

COMMANDS = {**streams.commands, **upkeep.commands, **analysis.commands}

_MAX_DISPLAY_ROWS = 100


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def _output_result(result: object, args: Settings) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, str):
        print(result)
    elif result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, showing or writing DataFrames and printing job results as JSON."""
    args = _build_parser().parse_args(argv, Settings())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        _output_result(COMMANDS[args.command].run(args), args)
    except (AnalysisException, TableError, ValueError) as error:
        print(f"footfall {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
