"""Run one of the predefined ``queries`` and write its result to Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from flightpulse.llm import queries
from flightpulse.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.token_counts,
    queries.similar_documents,
    queries.nearest_embeddings,
    queries.piece_round_trip,
    queries.toxicity_scores,
    queries.document_languages,
    queries.benchmark_leaks,
    queries.document_licenses,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m flightpulse.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="name", metavar="RUN", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(run=query)
        subparser.add_argument("folder", help="the folder of NAME.parquet tables")
        subparser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.run(build_session(args.name), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
