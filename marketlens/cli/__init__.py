"""Command-line interface: `python -m marketlens <command> --lake <folder> ...`."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from marketlens.cli import jobs, questions
from marketlens.session import build_session, local_settings
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake


def _load_options_file(path: str) -> dict[str, str]:
    return {
        name: str(value)
        for name, value in tomllib.loads(Path(path).read_text(encoding="utf-8")).items()
    }


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--lake", required=True, help="root folder of the lake")
    common_parser.add_argument(
        "--raw",
        help="folder of the raw inputs (default: the lake, with its landed files)",
    )
    common_parser.add_argument(
        "--serving",
        help="folder or JDBC URL of the serving tables (default: in the lake)",
    )
    common_parser.add_argument(
        "--jdbc-options",
        type=_load_options_file,
        metavar="FILE",
        help="TOML file with user, password, ...",
    )
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine, tuned for that"
    )

    parser = argparse.ArgumentParser(
        prog="marketlens", description="Property-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, *questions.COMMANDS):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, parents=[common_parser], help=help_text, description=help_text
        )
        for flags, options in command.arguments:
            subparser.add_argument(*flags, **options)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    settings = local_settings(args.local) if args.local else {}
    spark = SparkSession.getActiveSession() or build_session(
        f"marketlens {args.command}", settings
    )
    lake = Lake(spark, args.lake, args.serving, args.jdbc_options)
    return args.run(args, RawSource(spark, args.raw or args.lake), lake) or 0
