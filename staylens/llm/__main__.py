"""Run one text query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staylens.llm.queries import QUERIES
from staylens.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named on the command line, creating a Spark session if none is given."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m staylens.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"staylens {args.name}", args.master)
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
