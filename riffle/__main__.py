"""Command line: run one table job and show or write its result.

    python -m riffle genre_kpis /data/listening
    python -m riffle hourly_kpis /data/listening --output /lake/kpis/hourly --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from riffle.plans import table_jobs
from riffle.sources.staging import CSV_WRITE_OPTIONS


def _jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(table_jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == table_jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m riffle", description="Run a listening-data job.")
    parser.add_argument("job", choices=sorted(jobs), help="job to run")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"riffle-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.options(**CSV_WRITE_OPTIONS).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
