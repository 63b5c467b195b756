"""Run one job from the command line.

    python -m loanrisk JOB TABLES_FOLDER [--out PATH] [--show N]

JOB is the name of a function in ``queries``, ``modeling``, ``monitoring`` or
``streams`` of ``loanrisk.plans`` taking
``(spark, tables_folder)``. The result is written as Parquet to ``--out``
(overwriting) or, without it, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loanrisk.plans import modeling, monitoring, queries, streams

MODULES = (queries, modeling, monitoring, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"loanrisk-{args.job}").getOrCreate()
    result = job(spark, args.tables_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
