"""Command-line entry point for the batch jobs.

    python -m rillet strict-sales SOURCE TARGET      # strict revenue per category
    python -m rillet permissive-sales SOURCE TARGET  # headerless TSV read, ranked CSV out
    python -m rillet water SOURCE TARGET             # water CSV files to Parquet outputs

SOURCE and TARGET are any locations Spark can open (local paths, hdfs://, object stores).
The session comes from ``spark-submit`` or ``pyspark`` settings; jobs that need scratch
space use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from rillet.plans.jobs import run_permissive_sales, run_strict_sales, run_water
from rillet.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Run one job from the command line."""
    parser = argparse.ArgumentParser(prog="rillet", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["strict-sales", "permissive-sales", "water"])
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(app_name=f"rillet-{args.job}")
    if args.job == "strict-sales":
        run_strict_sales(spark, args.source, args.target).show(args.show, truncate=False)
    elif args.job == "permissive-sales":
        run = run_permissive_sales(spark, args.source, args.target)
        print(f"records read: {run.records_read}")
        run.result.show(args.show, truncate=False)
    else:
        run = run_water(spark, args.source, args.target)
        run.summary.show(truncate=False)
        run.risk_by_country.show(args.show, truncate=False)
        run.risk_by_year.show(25, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
