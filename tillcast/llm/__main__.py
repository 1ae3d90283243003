"""CLI for the corpus queries: `python -m tillcast.llm QUERY --data-dir FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillcast.llm import queries
from tillcast.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and query is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillcast.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds documents, benchmark and pages as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    options = parser.parse_args(argv)
    QUERIES[options.query](
        build_session(options.master), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
