"""Run a predefined corpus query: ``python -m answerpace.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from answerpace.llm import queries
from answerpace.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.boilerplate_free_texts,
    queries.exact_duplicates,
    queries.near_duplicate_texts,
    queries.near_duplicate_vectors,
    queries.license_matches,
    queries.secret_findings,
    queries.byte_pair_digests,
    queries.packed_sequences,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its result, reusing the active session if any."""
    parser = argparse.ArgumentParser(prog="python -m answerpace.llm")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the tables as <table>.parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"answerpace {args.name}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
