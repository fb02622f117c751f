"""Command line: list the jobs, or run one over a folder of tables and write its result as Parquet.

    python -m cardledger list
    python -m cardledger run account_balances --base /data/cards --out /data/out/balances
"""

from __future__ import annotations

import argparse
import inspect

from .plans import authorize, balances, history, integrity, reports, statements, streaming, workflows
from .session import build_session

MODULES = (balances, reports, authorize, history, integrity, statements, workflows, streaming)


def jobs() -> dict:
    """Every plan function that needs only ``(spark, base)``: name -> function."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to (must not exist)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master) if args.master else build_session()
    registry[args.job](spark, args.base).write.mode("errorifexists").parquet(args.out)
    return 0
