"""Command line: list the jobs, or run one over a folder of stored tables.

    python -m sweeplab list
    python -m sweeplab run config_means --tables /data/sweeps --show 20
    python -m sweeplab run compare_schedulers --tables /data/sweeps --out /data/out/compare --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sweeplab.plans.catalog import JOBS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m sweeplab", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs with their purpose")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for every stored table")
    run.add_argument("--master", default=None, help="Spark master when no session exists (default local[*])")
    out = run.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="print this many result rows (default 20)")
    out.add_argument("--out", help="write the whole result to this new folder instead of printing")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:32s} {doc}")
        return 0
    if spark is None:
        from sweeplab.session import build_session
        spark = build_session(args.master or "local[*]")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
