"""Command-line runner: ``python -m merchspark <job> <data_dir> <out_dir> [--as-of YYYY-MM-DD]``.

Runs one job over the tables under ``data_dir`` and writes its result to
``out_dir`` as Parquet (or, with ``--csv``, as a sorted delimited report).
``python -m merchspark --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from datetime import date

from . import jobs as jobs_pkg


def job_registry() -> dict:
    """Job name -> function of ``(spark, data_dir, ...)`` returning a DataFrame."""
    found = {}
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        m = importlib.import_module(f"{jobs_pkg.__name__}.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] \
                    and "out_dir" not in params:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m merchspark")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--as-of", type=date.fromisoformat)
    parser.add_argument("--csv", action="store_true", help="write a sorted delimited report instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    registry = job_registry()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not (args.data_dir and args.out_dir):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")

    from pyspark.sql import SparkSession

    from .sources.sinks import export_delimited, write_table_state
    from .sources.staging import stages_removed

    spark = SparkSession.builder.appName(f"merchspark-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    with stages_removed():
        df = fn(spark, args.data_dir, **kwargs)
        if args.csv:
            export_delimited(df, args.out_dir, df.columns[:2])
        else:
            write_table_state(df, args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
