"""Run one corpus query over a folder of tables, and publish its result."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from abasto.errors import AbastoError
from abasto.llm import queries
from abasto.session import build_session
from abasto.sources.outputs import VersionedOutput

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query; on an ``AbastoError``, print a one-line message and return 1."""
    parser = ArgumentParser("abasto.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("data", help="a folder of tables")
        subparser.add_argument(
            "output", help="the folder that the result is published to"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        VersionedOutput(spark, args.output).replace(
            args.query, QUERIES[args.query](spark, args.data)
        )
    except AbastoError as error:
        print(f"abasto.llm: {error}", file=sys.stderr)
        return 1
    return 0
