"""Run one query over a data folder and write its result as Parquet.

Usage: ``python -m revlens QUERY DATA_DIR OUTPUT`` (or ``spark-submit revlens/__main__.py ...``).
QUERY is the name of a query function in ``revlens.plans.store_queries``,
``landed_queries``, ``jobs`` or ``streams``.
"""

from __future__ import annotations

import argparse
import inspect

from revlens.plans import jobs, landed_queries, store_queries, streams
from revlens.session import build_session

MODULES = (store_queries, landed_queries, jobs, streams)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    find_query(args.query)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
