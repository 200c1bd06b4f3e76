"""Apply a corpus operator to the tables of a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from martwright.llm import queries
from martwright.session import get_session

COMMANDS = {
    "grade": queries.quality_verdicts,
    "identify": queries.document_languages,
    "group-texts": queries.near_duplicate_documents,
    "extract": queries.page_articles,
    "scan": queries.document_secrets,
    "shard": queries.document_shards,
    "group-vectors": queries.near_duplicate_embeddings,
    "score": queries.quality_scores,
    "pack": queries.packed_pieces,
    "mix": queries.source_schedule,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "folder",
            help="holds documents.parquet, or the other tables that the command reads",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
