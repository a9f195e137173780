"""``python -m eddyline.llm QUERY DATA_DIR OUTPUT``: write the result of a corpus query as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from eddyline.llm import queries
from eddyline.llm.scratch import WIDE_ROW_CONF
from eddyline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: fn
        for name, fn in functions
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m eddyline.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in registry.items():
        query_parser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%")
        )
        query_parser.add_argument(
            "data_dir", help="the folder with one Parquet table per input"
        )
        query_parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    registry[options.query](
        build_session(settings=WIDE_ROW_CONF), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
