"""Run a corpus query on a data folder, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import queries
from footfall.session import build_session
from footfall.storage import files

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, failing fast if the output path already exists."""
    parser = argparse.ArgumentParser(prog="footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with files.publishing(spark, args.output) as staging_path:
        QUERIES[args.query](spark, args.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
