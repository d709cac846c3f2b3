"""Corpus CLI. Run `python -m lapsewatch.llm <query> <data_dir>`, or pass the same arguments via `spark-submit`."""

import argparse
import inspect
from collections.abc import Sequence

from lapsewatch.llm import queries
from lapsewatch.session import get_session
from lapsewatch.sources.scratch import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lapsewatch.llm",
        description="Apply a corpus operator to a folder of Parquet tables.",
        epilog="\n".join(
            f"{name:28}{function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    spark = get_session(
        f"lapsewatch {args.query}", dict(setting.split("=", 1) for setting in args.conf)
    )
    result_df = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
