"""Run one of the corpus reports on a folder of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from starloom import scratch_scope, session_builder, write_table
from starloom.llm import queries

REPORTS = (
    queries.personal_data,
    queries.chat_formatting,
    queries.line_dedup,
    queries.bpe_round_trip,
    queries.sequence_packing,
    queries.nearest_neighbours,
    queries.quality_rules,
    queries.substring_dedup,
    queries.secret_scan,
    queries.simhash_near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "corpus", help="the folder of the corpus's Parquet tables"
        )
        subparser.add_argument(
            "--output", help="write the result here instead of showing it"
        )
    args = parser.parse_args(argv)
    with scratch_scope():
        result = args.report(session_builder(args.name).getOrCreate(), args.corpus)
        if args.output:
            write_table(result, args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
