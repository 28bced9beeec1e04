"""Run one ready-made job: ``python -m headway JOB TABLES [OUTPUT]``.

TABLES is a folder holding ``feed_trips.parquet``, ``stops.parquet``,
``stop_times.parquet``, ``trips.parquet`` and ``shapes.parquet``. With OUTPUT
the result is written there as Parquet (replacing it); without, the first
rows are shown. ``python -m headway --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from headway.plans.catalog import JOBS, describe
from headway.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m headway", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder with the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without OUTPUT")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in JOBS:
            print(f"{name:34s} {describe(name)}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job from --list and the tables folder")
    spark = build_session(app=f"headway-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
