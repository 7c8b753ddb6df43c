"""Command line: run the all-years load or one job against a folder of tables, or
load chosen years from a folder of ZIP archives into a lasting lake.

    python -m quaylake load --tables /data/port-stats
    python -m quaylake load-archives --archives /data/zips --lake /data/lake --year 2024
    python -m quaylake job quaylake.operators.port_stats:cargo_tonnage_by_port_month \
        --tables /data/port-stats --out /data/reports/tonnage

The session comes from the environment (PYSPARK_SUBMIT_ARGS or a local
default); intermediate tables go under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from .plans import all_years, archive_load


def _job(path: str):
    module, _, name = path.partition(":")
    if not module.startswith("quaylake.") or not name:
        raise SystemExit("a job is named as quaylake.<module>:<function>")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quaylake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="land, convert, check and load every year; print the report")
    load.add_argument("--tables", required=True, help="folder holding the input tables")
    load.add_argument("--lake", help="folder of a lasting lake (default: a new one under spark.checkpoint.dir)")
    zips = sub.add_parser("load-archives", help="load chosen years from ZIP archives; print the report")
    zips.add_argument("--archives", required=True, help="folder with the ZIP archives, at any depth")
    zips.add_argument("--lake", required=True, help="folder of the lasting lake")
    zips.add_argument("--year", required=True, type=int, action="append", help="a year to load; may be repeated")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", help="quaylake.<module>:<function>, a function of (spark, folder)")
    job.add_argument("--tables", required=True, help="folder holding the input tables")
    job.add_argument("--out", required=True, help="folder for the result (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("quaylake").getOrCreate()
    if args.command == "load":
        facts, report = all_years.run(spark, args.tables, args.lake)
        report.orderBy("dataset", "batch_year", "stage").show(report.count(), truncate=False)
        print(f"facts in database {facts.db}")
    elif args.command == "load-archives":
        _, report = archive_load.refresh_years(spark, args.archives, args.lake, args.year)
        report.orderBy("dataset", "batch_year", "stage").show(report.count(), truncate=False)
    else:
        _job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
