"""Run one catalogue job from the command line and show its result.

    python -m cinekpi <job> <input_dir> [--output DIR] [--rows N] [--master local[8]]

``input_dir`` holds Parquet tables for jobs such as ``genre_share`` or
``film_kpi_report``, and CSV export files for jobs such as
``report_from_catalogue_export`` or ``refresh_catalogue_from_exports``. The
latter write under ``--output``; other outputs, and theirs without it, go under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinekpi import jobs
from cinekpi.session import build_session, job_dir


INPUTS = (["spark", "tables_dir"], ["spark", "export_dir"], ["spark", "export_dir", "root"])


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) in INPUTS
    }


def run_job(spark: SparkSession, name: str, input_dir: str, output: str | None = None) -> DataFrame:
    job = available_jobs()[name]
    if "root" in inspect.signature(job).parameters:
        return job(spark, input_dir, output or job_dir(spark, name, input_dir))
    return job(spark, input_dir)


def main() -> None:
    parser = argparse.ArgumentParser(prog="cinekpi", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("input_dir")
    parser.add_argument("--output", default=None)
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(master=args.master)
    run_job(spark, args.job, args.input_dir, args.output).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
