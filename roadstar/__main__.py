"""Load accident files into a warehouse, report from it, or run one job over input tables.

    python -m roadstar load CSV_FOLDER WAREHOUSE [--table NAME]
    python -m roadstar sync CSV_FOLDER WAREHOUSE
    python -m roadstar report REPORT WAREHOUSE [--output PATH]
    python -m roadstar JOB INPUT_FOLDER OUTPUT_PATH

``load`` appends the folder's files to the staging table NAME and to the star,
both kept under the folder WAREHOUSE, and prints what became of each file.
``sync`` makes a warehouse of its own hold exactly what a downloaded folder holds:
revised files replace their old rows.  Load such a warehouse by ``sync`` alone.
``report`` runs a function of :mod:`roadstar.plans.reports`, such as
``top_highways``, over that star.  JOB is the name of a function of
:mod:`roadstar.plans.jobs`; its result is written as Parquet.  ``--list`` prints
the names of reports and jobs.  On a cluster, submit this file with the package
zipped into ``--py-files``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadstar.plans import downloads, jobs, raw_loads, reports, warehouse
from roadstar.schemas import FILE_STAGING_SCHEMA
from roadstar.sources.csv_folder import folder_label, write_folder_lines
from roadstar.sources.staging import staging_at


def _functions(module, first: list[str]) -> dict[str, Callable[..., DataFrame]]:
    """Public functions of a module that need only the parameters ``first`` and return a DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != module.__name__:
            continue
        sig = inspect.signature(fn)
        needed = [n for n, p in sig.parameters.items() if p.default is p.empty]
        if needed == first and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Jobs that take (spark, folder)."""
    return _functions(jobs, ["spark", "folder"])


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Reports over a star."""
    return _functions(reports, ["star"])


def load(spark: SparkSession, folder: str, root: str, table: str) -> DataFrame:
    """Load a folder of CSV files into the warehouse under ``root``; return the per-file report."""
    root = root.rstrip("/")
    work = f"{root}/loads/{uuid.uuid4().hex[:12]}"
    staging = staging_at(spark, table, f"{root}/staging/{table}", FILE_STAGING_SCHEMA)
    lines = write_folder_lines(spark, folder, f"{work}/lines")
    return raw_loads.load_warehouse(lines, staging, f"{root}/star", work, folder_label(folder))


def sync(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Make the warehouse under ``root`` follow a downloaded folder; return what changed per file."""
    lines = write_folder_lines(spark, folder, f"{root.rstrip('/')}/loads/{uuid.uuid4().hex[:12]}/lines")
    return downloads.sync_download(lines, root, folder_label(folder))


def _show(df: DataFrame) -> None:
    """Print a small result, one row per file or group."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstar", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", nargs="?", help="load, sync, report or a job's name")
    parser.add_argument("source", nargs="?", help="CSV folder, report name or input folder")
    parser.add_argument("target", nargs="?", help="warehouse folder or output path")
    parser.add_argument("--table", default="staging_sinistros", help="name of the staging table to load")
    parser.add_argument("--output", help="write a report as Parquet there instead of printing it")
    parser.add_argument("--list", action="store_true", help="print the names of reports and jobs and exit")
    args = parser.parse_args(argv)
    known_jobs, known_reports = available_jobs(), available_reports()
    if args.list:
        print("\n".join(["Reports:", *sorted(known_reports), "", "Jobs:", *sorted(known_jobs)]))
        return 0
    if not args.target or args.command not in ("load", "sync", "report", *known_jobs):
        parser.error("give a command or job (see --list) and two places")
    if args.command == "report" and args.source not in known_reports:
        parser.error(f"no report named {args.source} (see --list)")
    spark = SparkSession.builder.appName(f"roadstar-{args.command}").getOrCreate()
    if args.command == "load":
        _show(load(spark, args.source, args.target, args.table).orderBy("file_name"))
    elif args.command == "sync":
        _show(sync(spark, args.source, args.target).orderBy("source_file"))
    elif args.command == "report":
        found = known_reports[args.source](warehouse.read_published_star(spark, f"{args.target.rstrip('/')}/star"))
        if args.output:
            found.write.parquet(args.output)
        else:
            _show(found)
    else:
        known_jobs[args.command](spark, args.source).write.parquet(args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
