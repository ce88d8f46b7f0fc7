"""Runs one corpus query over the stored tables and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from spindrift.llm import queries
from spindrift.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.license_findings,
    queries.quality_scores,
    queries.texts_without_repeated_lines,
    queries.repeated_substrings,
    queries.similar_documents,
    queries.embedding_duplicates,
    queries.nearest_vectors,
    queries.source_mixture,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m spindrift.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the tables"
        )
        subparser.add_argument(
            "--save", required=True, metavar="PATH", help="a new Parquet table"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"spindrift {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
