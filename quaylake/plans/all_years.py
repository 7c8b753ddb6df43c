"""The all-years run: archives and landed text to both fact tables in one
session, and its report per dataset, batch year and stage.

Stages, each safe to repeat: land the fetched archives as bronze (a missing
or unreadable archive leaves its year's bronze as it was); take each
dataset-year's text from the landed archives where an archive delivered it
and from the already landed lines otherwise; convert every year to silver;
judge every year; publish the berthing fact, then the cargo fact checked
against the new berthing fact. Publishing writes new files and then shows them
with one change of the catalog, so a stop at any moment leaves the previous facts readable, and
running again reaches the same facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, stored
from ..sources import archives, lake, tables
from ..specs import BERTHING, CARGO, Dataset
from .loads import FactStore, YearOutcome, load_years, new_store, open_store, record_outcomes, years_to_silver

REPORT_SCHEMA = "dataset string, batch_year int, stage string, status string, n_rows bigint, error string"


@dataclass
class RunInputs:
    manifest: DataFrame
    store: DataFrame
    berthing_lines: DataFrame
    cargo_lines: DataFrame
    berthing_fact: DataFrame
    cargo_fact: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RunInputs":
        return cls(tables.fetch_manifest(spark, folder), tables.port_archives(spark, folder),
                   tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder),
                   tables.berthing_fact(spark, folder), tables.cargo_fact(spark, folder))


def year_text(landed_lines: DataFrame, bronze: DataFrame, ds: Dataset) -> DataFrame:
    """Text of every dataset-year: from the lines table where it has the year,
    from the landed archives otherwise."""
    years = [r["batch_year"] for r in landed_lines.select("batch_year").distinct().collect()]
    from_archives = bronze.where((F.col("dataset") == ds.name) & ~F.col("batch_year").isin(years))
    return (landed_lines.select("file_path", "batch_year", "line_no", "line")
            .unionByName(archives.as_lines_table(from_archives).drop("dataset")))


def land_archives(inputs: RunInputs, lake_root: str) -> tuple[DataFrame, DataFrame]:
    """Fetch and land the requested archives; the landing report and the landed lines, both stored."""
    landing, lines = archives.landing(inputs.manifest, inputs.store, lake_root)
    return landing.transform(checkpointed), lines


def load_all_years(spark: SparkSession, inputs: RunInputs, fact_store: FactStore) -> dict:
    """Run every stage against `fact_store`; returns the stage outputs used by the report."""
    seed = {BERTHING.name: inputs.berthing_fact, CARGO.name: inputs.cargo_fact}
    fact_store.create(seed)
    root = fact_store.root
    landing, landed = land_archives(inputs, root)
    # A year whose archive is missing today keeps the text landed before.
    bronze = archives.landed_text(landed, root)
    for ds, lines in ((BERTHING, inputs.berthing_lines), (CARGO, inputs.cargo_lines)):
        years_to_silver(year_text(lines, bronze, ds), ds, root)
    outcomes = [o for ds in (BERTHING, CARGO) for o in load_years(fact_store, ds, lake.read_silver(spark, root, ds))]
    record_outcomes(fact_store, outcomes)
    return {"landing": landing, "outcomes": outcomes}


def report(spark: SparkSession, landing: DataFrame, outcomes: list[YearOutcome]) -> DataFrame:
    """One row per dataset, batch year and stage (fetch, silver, check, apply)."""
    fetch = (landing.groupBy("dataset", "batch_year")
             .agg(F.count(F.lit(1)).alias("requested"),
                  F.count(F.when(F.col("status") == "landed", 1)).alias("landed"),
                  F.min(F.when(F.col("status") != "landed", F.concat_ws(" ", "status", "uri"))).alias("first"))
             .select("dataset", "batch_year", F.lit("fetch").alias("stage"),
                     F.when(F.col("landed") == F.col("requested"), "ok").otherwise("failed").alias("status"),
                     F.col("landed").cast("bigint").alias("n_rows"),
                     F.when(F.col("landed") != F.col("requested"), F.concat(
                         F.col("requested") - F.col("landed"), F.lit(" archives not landed, the first: "), "first")).alias("error")))
    return fetch.unionByName(spark.createDataFrame(outcome_rows(outcomes), REPORT_SCHEMA))


def outcome_rows(outcomes: list[YearOutcome]) -> list[tuple]:
    """Rows of the report on silver, check and apply for every year with data."""
    rows = []
    for o in outcomes:
        if o.n_rows == 0:
            continue
        rows.append((o.dataset, o.batch_year, "silver", "ok", o.n_rows, None))
        rows.append((o.dataset, o.batch_year, "check", "ok" if o.n_rejected == 0 else "failed",
                     o.n_rejected, None if o.n_rejected == 0 else f"{o.n_rejected} rows rejected"))
        rows.append((o.dataset, o.batch_year, "apply", "ok" if o.applied else "skipped",
                     o.n_rows if o.applied else 0, None if o.applied else "year not applied: rows rejected"))
    return rows


def record_report(report: DataFrame, lake_root: str) -> DataFrame:
    """Store a run's report and add it to the lake's `load_report`, so failed years can be looked up later."""
    report = stored(report, "load-report")
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{lake_root}/load_report")
    return report


def run(spark: SparkSession, folder: str, lake_root: str | None = None) -> tuple[FactStore, DataFrame]:
    """Load all years into the lake at `lake_root`, or into a new one; the facts and the report."""
    inputs = RunInputs.from_folder(spark, folder)
    fact_store = open_store(spark, lake_root) if lake_root else new_store(spark, "run")
    out = load_all_years(spark, inputs, fact_store)
    return fact_store, record_report(report(spark, out["landing"], out["outcomes"]), fact_store.root)


def multi_year_load(spark: SparkSession, folder: str) -> DataFrame:
    """Both datasets from archives and landed text to the facts, all years in
    one run; the berthing fact afterwards."""
    fact_store, _ = run(spark, folder)
    return fact_store.table(BERTHING)


def multi_year_load_cargo(spark: SparkSession, folder: str) -> DataFrame:
    """The cargo fact after the all-years run."""
    fact_store, _ = run(spark, folder)
    return fact_store.table(CARGO)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of the all-years run per dataset, batch year and stage."""
    _, rep = run(spark, folder)
    return rep
