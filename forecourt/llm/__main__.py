"""Command-line entry point: ``python -m forecourt.llm QUERY SOURCE OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from forecourt import build_session
from forecourt.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.license_labels,
    queries.rule_quality,
    queries.classifier_quality,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.shard_placement,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "forecourt.llm", description="Run a query over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        description = inspect.getdoc(query)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=description
        )
        subparser.add_argument(
            "source", help="folder or URI that holds the source tables"
        )
        subparser.add_argument(
            "output", help="new folder or URI for the result, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
