"""Run one job on a folder of tables and write its result as Parquet.

    python -m tabulon plans.movies.similar_movies /data/tables /data/out/similar

On a cluster, ship the package and submit this file:
``spark-submit --py-files tabulon.zip tabulon/__main__.py JOB TABLES OUT``.
JOB names a function of ``tabulon`` taking (spark, tables_dir), such as
``plans.bars.price_report`` or ``streaming.rating_streams.stream_movie_daily_counts``.
The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function for a dotted name below ``tabulon``."""
    module, _, name = job.rpartition(".")
    return getattr(importlib.import_module(f"tabulon.{module}"), name)


def run(spark: SparkSession, job: str, tables_dir: str, out: str) -> None:
    resolve(job)(spark, tables_dir).write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulon", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted job name below tabulon, e.g. plans.movies.similar_movies")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabulon {args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out)


if __name__ == "__main__":
    main()
