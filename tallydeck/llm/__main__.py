"""Run one corpus query from the command line. The master and all other Spark settings come from spark-submit."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallydeck.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    query_help = "\n".join(
        f"{name:24}{function.__doc__}" for name, function in QUERIES.items()
    )
    parser = ArgumentParser(
        prog="tallydeck.llm",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="PATH",
        help="the folder with one NAME.parquet per table",
    )
    parser.add_argument(
        "--save", required=True, metavar="PATH", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallydeck.llm").getOrCreate()
    QUERIES[args.name](spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
