"""Apply one corpus operator to a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridtide.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser("python -m gridtide.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "--tables", metavar="FOLDER", required=True, help="the input tables"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", required=True, help="a new result folder"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.query).getOrCreate()
    getattr(queries, args.query)(spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
