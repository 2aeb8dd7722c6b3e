"""Run one job from the command line and write its result as Parquet.

    python -m shelfprice.cli JOB TABLES_ROOT OUTPUT [--master local[8]]

TABLES_ROOT holds the stored tables as ``<name>.parquet``. Jobs that write
(loads, feed extraction, streams) need ``spark.checkpoint.dir`` to name a
shared folder; pass it with ``--conf spark.checkpoint.dir=...``.
"""

from __future__ import annotations

import argparse

from shelfprice.plans import catalogue, history, io, loads, products, reports
from shelfprice.session import build_session

JOB_MODULES = (reports, loads, catalogue, history, products, io)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_root")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(master=args.master, conf=conf)
    find_job(args.job)(spark, args.tables_root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
