"""Command line: run one job over a folder of raw tables and write its result.

    python -m tidemark.cli JOB TABLES_DIR OUTPUT [--master local[*]]

Every job of ``tidemark.plans`` is available under its function name; the
result is written to OUTPUT as parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["appointments", "baskets", "connections", "films", "ratings", "samples", "segments", "streams", "terrain"]


def jobs() -> dict:
    """Public functions of the plan modules taking ``(spark, tables_dir)``."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tidemark.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[fname] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="e.g. local[*]; omit under spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tidemark.session import local_session

    spark = local_session() if args.master else SparkSession.builder.getOrCreate()
    jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
