"""Run a built-in corpus query against a directory of tables and write the result."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pairmill.llm.queries import ALL_QUERIES
from pairmill.workspace import temporary_stages


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query. Master, memory and shuffle settings come from `spark-submit` or its defaults."""
    parser = ArgumentParser(prog="pairmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the Parquet tables")
        subparser.add_argument("out_dir", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pairmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(args.query.__name__).config(
        "spark.ui.enabled", False
    )
    with temporary_stages():
        args.query(builder.getOrCreate(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
