"""Run a corpus query over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbline.llm import queries
from kerbline.session import build_session
from kerbline.sources.scratch import scratch_scope

QUERIES = [
    queries.document_quality,
    queries.near_duplicate_components,
    queries.repeated_spans,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.token_counts,
    queries.packed_pieces,
    queries.token_file_index,
    queries.hilbert_shards,
    queries.warc_index,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m kerbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(
            SparkSession.getActiveSession() or build_session(), args.data
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
