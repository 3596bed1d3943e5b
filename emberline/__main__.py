"""Run one job from the command line and store its result.

    python -m emberline JOB DATA_DIR OUTPUT [--format parquet|csv|json]
    spark-submit --py-files emberline.zip emberline/__main__.py JOB DATA_DIR OUTPUT

JOB is a job name such as nyc_incident_load or city_period_comparison
(see `python -m emberline --list`). The result is written to OUTPUT,
replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from emberline.plans import compare, feed, la, landed_loads, landing, live, measures, nyc, reports, streams, studies

MODULES = (nyc, la, compare, reports, landing, landed_loads, measures, studies, feed, streams, live)
# Functions of (spark, data_dir) that only read landed input for other jobs.
READERS = {"records", "feed_pages", "pages_or_none", "saved_lines", "both_cities", "incidents"}


def jobs() -> dict:
    """Every public job: functions of (spark, data_dir, ...) in the plan modules.

    A name defined by more than one module is listed as MODULE.NAME (for
    example nyc.avg_response_by_period and la.avg_response_by_period).
    """
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in READERS
                and params[:2] == ["spark", "data_dir"]
            ):
                found.append((module.__name__.rsplit(".", 1)[1], name, fn))
    counts: dict[str, int] = {}
    for _, name, _ in found:
        counts[name] = counts.get(name, 0) + 1
    return {(name if counts[name] == 1 else f"{mod}.{name}"): fn for mod, name, fn in found}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emberline", description="Run an emberline job and store its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"emberline-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    writer = writer.option("header", True) if args.format == "csv" else writer
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
