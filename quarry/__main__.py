"""Run one job and write its result.

    python -m quarry <module>.<job> <data_dir> <output> [--format parquet] [--mode overwrite]

``<module>.<job>`` names a function of ``quarry.plans`` (for example
``retail.invoice_summary``); ``data_dir`` holds one Parquet file per input table.
The session comes from the usual Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder for the
streaming jobs.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, job = name.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<job>, e.g. retail.invoice_summary")
    fn = getattr(importlib.import_module(f"quarry.plans.{module}"), job, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in quarry.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job and write its result.")
    parser.add_argument("job", help="<module>.<job>, e.g. ratings.top_rated_movies")
    parser.add_argument("data_dir", help="folder with one Parquet file per input table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    job(spark, args.data_dir).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
