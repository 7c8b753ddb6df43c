"""Chosen years from a folder of ZIP archives into a lasting lake."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources import archives
from ..specs import DATASETS
from .all_years import REPORT_SCHEMA, outcome_rows, record_report
from .loads import YearOutcome, load_landed, open_store


def archive_files(spark: SparkSession, folder: str, years: list[int]) -> DataFrame:
    """The ZIP files below `folder` whose names start with one of `years`: path
    (within the folder), modification_time, length and content."""
    names = "{" + ",".join(str(y) for y in sorted(set(years))) + "}*.zip"
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", names).load(folder))
    place = re.sub(r"^\w+:/*", "/", folder).rstrip("/") + "/"
    return found.select(F.substring_index("path", place, -1).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


def fetch_rows(lines: DataFrame, years: list[int]) -> list[tuple]:
    """A row of the report's stage `fetch` for both datasets and every year asked
    for: how many archives landed, and what is wrong."""
    per_archive = lines.groupBy("path").agg(F.min(F.col("readable").cast("int")).alias("ok"))
    found = {(r["dataset"], r["year"]): r for r in per_archive.groupBy(
        archives.archive_dataset(F.col("path")).alias("dataset"), archives.archive_year(F.col("path")).alias("year")).agg(
        F.sum("ok").alias("landed"), F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("ok") == 0, F.col("path"))).alias("bad")).collect()}
    rows = []
    for key in sorted((name, year) for name in DATASETS for year in set(years)):
        r = found.get(key)
        if r is None:
            rows.append((*key, "fetch", "missing", 0, "the folder has no such archive"))
        elif r["landed"] < r["n"]:
            rows.append((*key, "fetch", "failed", r["landed"], f"{r['n'] - r['landed']} archives not readable, the first: {r['bad']}"))
        else:
            rows.append((*key, "fetch", "ok", r["landed"], None))
    return rows


def refresh_years(spark: SparkSession, folder: str, lake_root: str, years: list[int]) -> tuple[list[YearOutcome], DataFrame]:
    """Land the archives of `years`, convert them to silver and load them into the
    facts of the lake at `lake_root`; other years are left alone. Returns the outcomes
    and a report with a row per dataset, year and stage, which the lake keeps too.

    An archive that comes again replaces its older issue whole. One that is missing
    or can't be read doesn't stop the others: it is reported, unreadable ones also in the
    lake's `landing_errors`, and its text landed before still counts. A dataset-year of
    which nothing landed is not loaded. Loading the same archives again changes nothing."""
    store = open_store(spark, lake_root)
    store.create()
    lines = archives.extract(archive_files(spark, folder, years)).transform(checkpointed)
    (lines.where("not readable").select("path", "error", F.current_timestamp().alias("recorded_at"))
     .write.mode("append").parquet(f"{store.root}/landing_errors"))
    archives.land(lines, store.root)
    fetched = fetch_rows(lines, years)
    came = {name: [year for ds, year, *_, n, _ in fetched if ds == name and n] for name in DATASETS}
    landed = archives.as_lines_table(archives.landed_text(lines, store.root, sorted(set(years))))
    outcomes = load_landed(store, {name: landed.where((F.col("dataset") == name) & F.col("batch_year").isin(got)).drop("dataset")
                                   for name, got in came.items() if got})
    rows = fetched + outcome_rows(outcomes)
    done = {row[:3] for row in rows}
    for name, year in sorted({row[:2] for row in fetched}):
        rows += [(name, year, stage, "ok" if year in came[name] else "skipped", 0,
                  None if year in came[name] else "no archive landed")
                 for stage in ("silver", "check", "apply") if (name, year, stage) not in done]
    return outcomes, record_report(spark.createDataFrame(rows, REPORT_SCHEMA), store.root)


def load_archive_years(spark: SparkSession, folder: str, lake_root: str, years: list[int]) -> list[YearOutcome]:
    """`refresh_years` without its report."""
    return refresh_years(spark, folder, lake_root, years)[0]
