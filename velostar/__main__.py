"""Run one job from the command line.

    python -m velostar JOB RAW_DIR [--out PATH] [--master URL] [--show N]

JOB is a job name such as ``revenue_by_zone_bike`` or ``full_refresh``;
``python -m velostar --list`` prints them all.  The result is written as
Parquet to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from velostar.jobs import (
    audits,
    environments,
    erasure,
    gated,
    history,
    learning,
    loads,
    models,
    network,
    partner_payments,
    quality,
    refresh,
    reports,
    selective,
    zone_totals,
)
from velostar.session import get_session
from velostar.streaming import jobs as streams

MODULES = [models, reports, history, quality, refresh, gated, loads, environments, selective, erasure,
           partner_payments, zone_totals, audits, network, learning, streams]


def job_table() -> dict:
    """Every public function of the job modules that takes (spark, raw_dir) and returns a DataFrame."""
    table = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "raw_dir"] and sig.return_annotation == "DataFrame":
                table[name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="velostar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing RAW_DIR; see --list")
    spark = get_session(f"velostar-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.raw_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
