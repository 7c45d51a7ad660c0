"""Run one job from the command line.

    python -m lanelens JOB DATA_DIR [--output PATH] [--show N] [--master URL]

JOB is the name of a job in ``lanelens.jobs`` without its ``_job`` suffix (for
example ``lane_conversion_exact``); DATA_DIR holds the tables as
``<DATA_DIR>/<table>.parquet``.  The result is shown, or written as Parquet
to ``--output``.
"""

from __future__ import annotations

import argparse

from lanelens import jobs
from lanelens.session import build_session


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lanelens", description="Run one lane-analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with <table>.parquet for each source table")
    parser.add_argument("--output", help="write the result as Parquet to this (new) path instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=2000)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, f"{args.job}_job")(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
