"""Command line: run a fleet job over a table folder and store its result.

    spark-submit -m fleetlens list
    spark-submit -m fleetlens run watchdog_decisions --input s3://bucket/fleet \\
        --output s3://bucket/out/watchdog_decisions [--partition-by day]

``run`` writes the job's rows as parquet (overwriting the partitions it
produces when ``--partition-by`` is given, else the whole output folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from fleetlens import streaming
from fleetlens.plans import flags, health, history, hosts, probes, restarts, security, status
from fleetlens.session import build_session
from fleetlens.sources.sinks import overwrite_partitions

MODULES = (security, probes, status, flags, restarts, hosts, health, history)
STREAM_JOBS = [name for name in streaming.__all__ if name.startswith("stream_")]


def jobs() -> dict:
    """Every (spark, base_dir) job of the plans, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    for name in STREAM_JOBS:
        found[name] = getattr(streaming, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its rows")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True, help="folder for the result")
    run.add_argument("--partition-by", default=None,
                     help="'day' derives the UTC day of the job's first timestamp column")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(app_name=f"fleetlens-{args.job}")
    result = table[args.job](spark, args.input)
    if args.partition_by == "day":
        ts_cols = [f.name for f in result.schema.fields if f.dataType.typeName() == "timestamp"]
        if "day" not in result.columns:
            if not ts_cols:
                parser.error("the job has no timestamp column to derive a day from")
            result = result.withColumn("day", F.to_date(ts_cols[0]))
        overwrite_partitions(result, args.output, ["day"])
    elif args.partition_by:
        overwrite_partitions(result, args.output, args.partition_by.split(","))
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
