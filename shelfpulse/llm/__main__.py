"""Runs one corpus query and writes its result: ``python -m shelfpulse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfpulse.llm import queries
from shelfpulse.session import build_session

_QUERIES = (
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.benchmark_decontamination,
    queries.language_id,
    queries.quality_classifier,
    queries.quality_rules,
    queries.license_scan,
    queries.byte_pair_encoding,
    queries.embedding_whitening,
    queries.filter_interactions,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfpulse.llm", description="Reports on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
