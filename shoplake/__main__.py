"""Run one job from the command line.

    python -m shoplake <job> <data_dir> [--output PATH] [--show N] [--master URL]

``data_dir`` holds the input tables as ``<table>.parquet``. The result is shown
(``--show``) or written as Parquet to a new ``--output`` location. Jobs that
persist layer tables need ``spark.checkpoint.dir`` to name a shared folder,
passed with ``--conf spark.checkpoint.dir=...``.
"""

from __future__ import annotations

import argparse
import inspect

from shoplake.plans import jobs
from shoplake.session import build_session
from shoplake.sources.sinks import write_overwrite


def available_jobs() -> dict[str, object]:
    skip = {"tables", "table", "warehouse", "single_file_glob"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m shoplake", description="Run one shoplake job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra=extra)
    result = found[args.job](spark, args.data_dir)
    if args.output:
        write_overwrite(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
