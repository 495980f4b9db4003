"""Run one job from the command line.

    python -m splitscope <job> <data_dir> [--output PATH] [--show N] [--master URL]
    python -m splitscope --list

With ``--output`` the result is written as Parquet (overwrite); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from splitscope.plans import cohorts, decisions, experiments, funnels, insights, loading, outputs, quality, reports
from splitscope.session import build_session
from splitscope.streaming import jobs as streaming

_MODULES = [experiments, cohorts, funnels, insights, quality, decisions, loading, outputs, reports, streaming]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, base, ...)`` job functions of the plan and streaming modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m splitscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            summary = next(iter((fn.__doc__ or "").strip().splitlines()), "")
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; see --list ({args.job})")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
