"""Command-line entry point: ``python -m costloom.llm QUERY FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from costloom.llm import queries
from costloom.session import build_session

COMMANDS = [
    queries.page_texts,
    queries.document_languages,
    queries.document_toxicity,
    queries.document_licenses,
    queries.exact_duplicate_groups,
    queries.near_duplicate_classes,
    queries.texts_without_repeats,
    queries.embedding_components,
    queries.token_round_trips,
    queries.packed_documents,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("costloom.llm", description="Corpus preparation.")
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "folder", help="folder with a <table>.parquet for each input table"
        )
        command.add_argument(
            "output", help="save the result as Parquet in this new folder"
        )
        command.add_argument("--local-cores", type=int, help="run on this machine")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.local_cores), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
