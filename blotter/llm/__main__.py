"""Command-line interface for the predefined queries: ``python -m blotter.llm <query> --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from blotter.llm import queries
from blotter.session import build_session
from blotter.sources.parquet import write_parquet

_QUERIES = (
    queries.quality_verdicts,
    queries.line_dedup,
    queries.license_scan,
    queries.simhash_components,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.sentencepiece_round_trip,
    queries.packed_sequences,
    queries.stored_tokens,
    queries.importance_sample,
    queries.nearest_neighbors,
    queries.compressed_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="blotter.llm", description="Prepare documents as training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        sub = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        sub.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of Parquet tables"
        )
        sub.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="the Parquet table to replace",
        )
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    print(
        f"Wrote {write_parquet(args.query(build_session(), args.data), args.output)} rows to {args.output}"
    )


if __name__ == "__main__":
    main()
