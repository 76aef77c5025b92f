"""Run one named job from the command line.

    python -m hearth least_affordable_states /data/housing --show 20
    spark-submit --py-files hearth.zip hearth/__main__.py clean_income /data/housing --output /data/out
    python -m hearth --list

The job reads its tables from ``data_dir`` (``<name>.parquet``).  Without
``--output`` the first rows are printed; with it the whole result is written
as parquet to a new folder below ``--output`` (nothing there is replaced).

Analyses take parameters, such as the year, a ZIP range, a state or a bracket:

    python -m hearth region_gross_gap /data/housing --set year=2019 --set zips=10001-14975
"""

from __future__ import annotations

import argparse
import contextlib
import inspect
import sys
from typing import Any

from hearth import entrypoints
from hearth.plans.chosen import run_analysis
from hearth.session import new_run_id
from hearth.sources import read_table


def job_names() -> list[str]:
    """Every job runnable by name."""
    return sorted(
        name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == entrypoints.__name__
    )


def _parameter(text: str) -> tuple[str, Any]:
    """``name=value`` as a parameter; numbers, ``none`` and ZIP ranges are recognised."""
    name, _, value = text.partition("=")
    if name == "zips":
        return name, tuple(value.split("-", 1))
    if value == "none":
        return name, None
    for number in (int, float):
        with contextlib.suppress(ValueError):
            return name, number(value)
    return name, value


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="hearth", description="Run one housing-affordability job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as parquet to a new folder below this one")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", type=_parameter,
                        help="set a parameter of an analysis; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(job_names())}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hearth-{args.job}").getOrCreate()
    if args.set:
        tables = (read_table(spark, args.data_dir, name) for name in ("agi_zip", "inventory_zip"))
        result = run_analysis(*tables, args.job, **dict(args.set))
    else:
        result = getattr(entrypoints, args.job)(spark, args.data_dir)
    if args.output:
        target = f"{args.output.rstrip('/')}/{args.job}/{new_run_id()}"
        result.write.parquet(target)
        print(target)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
