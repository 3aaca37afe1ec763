"""`python -m rimeway.llm NAME --inputs FOLDER --output FOLDER` runs one of the corpus queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rimeway.llm.queries import get_corpus_queries
from rimeway.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_corpus_queries()
    parser = argparse.ArgumentParser(
        "rimeway.llm",
        epilog="\n".join(
            f"{name:20} {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--inputs", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    queries[args.name](create_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
