"""Run one job from the command line.

    python -m tidewell --list
    python -m tidewell weekly_summary /data/wellness --out /out/weekly
    spark-submit --master yarn tidewell/__main__.py nightly_end_to_end /data/wellness

Without ``--out`` the first rows are printed.  The session is the one
spark-submit provides, or a local one when run directly.
"""

from __future__ import annotations

import argparse
import sys

from tidewell.plans import (
    builds,
    events,
    landed,
    nightly,
    publish,
    quality,
    reports,
    streams,
    wellness,
)

JOB_MODULES = (wellness, reports, quality, events, builds, landed, publish, streams, nightly)


def jobs() -> dict:
    """Every job ``name -> function(spark, data_dir)`` defined in the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", None) == module.__name__):
                continue
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            if (code.co_varnames[:2] == ("spark", "data_dir") and required == 2
                    and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewell", description="Run one tidewell job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.appName(f"tidewell-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
