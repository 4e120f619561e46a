"""Run one job by name: ``python -m webmetrics <job> <folder> [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from webmetrics.jobs import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"webmetrics-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
