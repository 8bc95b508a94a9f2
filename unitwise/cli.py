"""Command line: run one analysis over a folder of input tables and write its result.

    spark-submit --py-files unitwise.zip unitwise/__main__.py project_share_of_electives \\
        --tables /data/registrar --out /data/reports/share

or, locally, ``python -m unitwise <analysis> --tables DIR --out DIR``. ``--list`` prints
the analyses. The result is written once (the target folder must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import unitwise.plans
from unitwise.session import build_session, size_shuffle_partitions

Runner = Callable[[SparkSession, str], DataFrame]


def analyses() -> dict[str, Runner]:
    """Every analysis by name: the ``run_<name>`` functions of the plans modules."""
    out: dict[str, Runner] = {}
    for info in sorted(pkgutil.iter_modules(unitwise.plans.__path__), key=lambda m: m.name):
        mod = importlib.import_module(f"unitwise.plans.{info.name}")
        for attr in sorted(dir(mod)):
            if attr.startswith("run_") and callable(getattr(mod, attr)):
                out[attr[4:]] = getattr(mod, attr)
    return out


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the analysis and write its result; returns the exit status."""
    registry = analyses()
    parser = argparse.ArgumentParser(prog="unitwise", description="Run one analysis of academic records on Spark.")
    parser.add_argument("analysis", nargs="?", help="analysis name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the analyses and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(registry))
        return 0
    if args.analysis not in registry or not args.tables or not args.out:
        parser.error("give a known analysis, --tables and --out")
    spark = build_session(args.master)
    size_shuffle_partitions(spark, args.tables)
    result = registry[args.analysis](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True).option("nullValue", "NA")
    writer.format(args.format).save(args.out)
    return 0
