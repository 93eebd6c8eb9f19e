"""Run one job from the command line.

    python -m emporium JOB SOURCE_DIR [--output PATH] [--show N]

SOURCE_DIR holds the raw tables as ``raw_*.parquet``. With ``--output`` the
result is written there as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from emporium.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporium", description="Run an emporium job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"emporium-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
