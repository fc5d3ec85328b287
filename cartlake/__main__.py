"""Command line: ``python -m cartlake refresh ROOT`` runs the whole lake refresh;
``python -m cartlake run NAME ROOT [--out PATH] [--show N]`` runs one job and writes its
result as Parquet or prints its first rows."""

from __future__ import annotations

import argparse

from cartlake.plans import checks, etl, reports
from cartlake.session import build_session
from cartlake.streaming import jobs as streams


def _jobs() -> dict:
    found = {}
    for module in (reports, checks, etl, streams):
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == \
                    module.__name__:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="validate, clean, check and publish a lake")
    refresh.add_argument("root")
    refresh.add_argument("--zone", help="folder for the written tables")
    run = sub.add_parser("run", help="run one job over a lake snapshot")
    run.add_argument("name")
    run.add_argument("root")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session("cartlake")
    if args.command == "refresh":
        etl.lake_refresh(spark, args.root, zone=args.zone).show(truncate=False)
        return
    job = _jobs().get(args.name)
    if job is None:
        parser.error(f"unknown job {args.name!r}")
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
