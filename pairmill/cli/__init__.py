"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import pairmill
from pairmill.cli import jobs, streams
from pairmill.workspace import temporary_stages

_MAX_DISPLAY_ROWS = 100


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the selected command's handler as `run`."""
    parser = ArgumentParser(prog="pairmill", description=pairmill.__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="also serve Spark's web page"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *options) in {**jobs.COMMANDS, **streams.COMMANDS}.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary table, if it has one.

    Master, memory and shuffle settings come from `spark-submit` or its defaults.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(pairmill.__name__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"pairmill {args.command}")
    spark = builder.config("spark.ui.enabled", args.web_ui).getOrCreate()
    with temporary_stages():
        summary_df = args.run(spark, args)
        if summary_df is not None:
            summary_df.show(_MAX_DISPLAY_ROWS, truncate=False)
