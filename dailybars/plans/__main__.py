"""CLI entry point: ``python -m dailybars.plans QUERY HISTORY`` runs a predefined query."""

import argparse
from collections.abc import Sequence

from dailybars.plans.catalog import QUERIES
from dailybars.session import build_session
from dailybars.sources.files import FORMATS, replace_files


def main(argv: Sequence[str] | None = None) -> None:
    query_summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="dailybars.plans",
        description="Run a ready-made query on a captured history.",
        epilog="\n".join(["queries:", *query_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("history", help="the folder of the Parquet tables")
    parser.add_argument(
        "--output", help="write the result to this folder instead of showing it"
    )
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    args = parser.parse_args(argv)

    result = QUERIES[args.query](build_session(), args.history)
    if args.output:
        replace_files(result, args.output, args.format)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
