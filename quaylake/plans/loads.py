"""Year loads: landed text to silver, silver to the fact tables.

A year's batch is judged on its own (NULL or repeated keys, too long text,
and for cargo berthing references); a year with any rejected row changes
nothing, every other year is applied. Applying years in ascending order is
the same as one pass in which every key takes its row from the highest
applied year and the other fact rows are kept, because each year replaces
whole rows; the plan therefore applies all years at once with `max_by` over
the batch year. Within an applied year keys are unique, so a key has at most
one row per year and the aggregation cannot skew.

Facts are stored in blocks of neighbouring keys, each a partition of a catalog
table. A load writes new files for the blocks that hold its keys only, and then
shows them all with one change of the catalog, so a reader never sees a partial
fact, and a stopped run can simply run again.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.constraints import known_berthings, quarantine_reasons
from ..operators.joins import without_keys
from ..operators.normalize import CARGO_NORMALIZE_SQL, bind_fields, stored_headers, typed, typed_sql
from ..operators.upsert import as_fact, fact_cols_sql
from ..session import checkpointed, folder_names, run_dir, stored
from ..sources import archives, lake, tables
from ..specs import BERTHING, CARGO, Dataset, fact_ddl, fact_type

# Neighbouring keys of a fact that are stored, and written again, together.
BLOCK_KEYS = 1 << 20
BLOCKS_SCHEMA = "block int, version string"


# ------------------------------------------------------------------- silver

def years_to_silver(lines: DataFrame, ds: Dataset, lake_root: str) -> list[int]:
    """Convert the landed years present in `lines` to silver, replacing only
    those years (a year whose files hold only headers becomes empty).
    Returns the converted years."""
    files = stored_headers(lines, ds)
    lake.write_silver(typed(bind_fields(lines, ds, files), ds), lake_root, ds, list(files.years))
    return list(files.years)


def silver_table(spark: SparkSession, folder: str, lines: DataFrame, ds: Dataset, label: str) -> DataFrame:
    root = run_dir(spark, label)
    years_to_silver(lines, ds, root)
    return lake.read_silver(spark, root, ds)


def berthing_year_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed berthing year converted to typed silver; the whole silver table."""
    return silver_table(spark, folder, tables.berthing_lines(spark, folder), BERTHING, "silver")


def cargo_year_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed cargo year converted to typed silver; the whole silver table."""
    return silver_table(spark, folder, tables.cargo_lines(spark, folder), CARGO, "silver")


def silver_scan(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Cargo silver of all years written, then one year read back (partition-pruned)."""
    root = run_dir(spark, "silver")
    years_to_silver(tables.cargo_lines(spark, folder), CARGO, root)
    return lake.read_silver(spark, root, CARGO, year)


SILVER_SCAN_SQL = f"SELECT * FROM ({CARGO_NORMALIZE_SQL}) WHERE batch_year = 2023"


def staging_view(spark: SparkSession, folder: str, name: str = "carga_staging") -> DataFrame:
    """Cargo silver of 2022 and then of 2023 registered under one view name;
    the rows the name holds afterwards."""
    root = run_dir(spark, "silver")
    years_to_silver(tables.cargo_lines(spark, folder), CARGO, root)
    for year in (2022, 2023):
        lake.read_silver(spark, root, CARGO, year).drop("batch_year").createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


STAGING_VIEW_SQL = f"SELECT * EXCLUDE (batch_year) FROM ({CARGO_NORMALIZE_SQL}) WHERE batch_year = 2023"


def delimited_scan(spark: SparkSession, lake_root: str, ds: Dataset, year: int) -> DataFrame:
    """One landed bronze year of a dataset read back as text: file_path,
    batch_year, line_no and one string column per spec column, bound through
    each file's own header (so files with other column orders agree)."""
    bronze = archives.read_bronze(spark, lake_root, ds.name, [year])
    return bind_fields(archives.as_lines_table(bronze).drop("dataset"), ds)


def landed_cargo_text(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """The cargo text of one year, landed from its archives and read back as one text column per field."""
    root = run_dir(spark, "bronze")
    archives.land(archives.extract(tables.port_archives(spark, folder)).transform(checkpointed), root)
    return delimited_scan(spark, root, CARGO, year)


# -------------------------------------------------------------------- facts

def cut_to_limits(rows: DataFrame, ds: Dataset) -> DataFrame:
    """Values longer than their limit only through trailing spaces, cut to the limit."""
    out = rows
    for c in ds.text_columns:
        out = out.withColumn(c.name, F.when(F.length(c.name) > c.max_length,
                                            F.substring(c.name, 1, c.max_length)).otherwise(F.col(c.name)))
    return out


@dataclass
class YearOutcome:
    dataset: str
    batch_year: int
    n_rows: int
    n_rejected: int

    @property
    def applied(self) -> bool:
        return self.n_rejected == 0 and self.n_rows > 0


def judge_years(rows: DataFrame, ds: Dataset, parents: DataFrame | None) -> tuple[DataFrame, list[YearOutcome]]:
    """Judge every batch year; returns the rows of the years that pass and
    the outcome per year (rows and rejected rows)."""
    # Silver rows are Parquet already, so the checks re-read them cheaply and
    # only the counts per year are kept; a hot key is spread by a hash of the
    # whole row in the salted fallback.
    judged = quarantine_reasons(rows, ds, parents, salt_source=None)
    counts = (judged.groupBy("batch_year")
              .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.size("reasons") > 0, 1)).alias("bad"))
              .collect())
    outcomes = [YearOutcome(ds.name, r["batch_year"], r["n"], r["bad"]) for r in counts]
    good = [o.batch_year for o in outcomes if o.applied]
    return rows.where(F.col("batch_year").isin(good)), outcomes


def winning_rows(passed: DataFrame, ds: Dataset) -> DataFrame:
    """What applying the passed years in ascending order puts into the fact, stored:
    each key's row from the highest year that has it."""
    others = [c for c in ds.names if c != ds.key]
    winners = (cut_to_limits(passed, ds).groupBy(ds.key)
               .agg(F.max_by(F.struct(*others), "batch_year").alias("w"))
               .select(ds.key, "w.*"))
    return stored(as_fact(winners, ds), f"{ds.name}-winners")


class FactStore:
    """The two fact tables of one lake, in their own catalog database.

    A fact is a view of its current version. A version has new files for the blocks
    that it changed, and takes the other blocks from the versions before it."""

    def __init__(self, spark: SparkSession, lake_root: str, db: str, block_keys: int = BLOCK_KEYS):
        self.spark, self.root, self.db, self.block_keys = spark, lake_root.rstrip("/"), db, block_keys
        lake.create_database(spark, db, f"{self.root}/catalog")

    def folder(self, ds: Dataset, version: str = "") -> str:
        return f"{self.root}/facts/{ds.fact_table}/{version}".rstrip("/")

    def last_version(self, ds: Dataset) -> str | None:
        """The newest completely written version in the lake."""
        for version in sorted(folder_names(self.spark, self.folder(ds)), reverse=True):
            if "_SUCCESS" in folder_names(self.spark, f"{self.folder(ds, version)}/blocks"):
                return version
        return None

    def blocks(self, ds: Dataset, version: str) -> dict[int, str]:
        """The version that wrote each block of `version`."""
        rows = self.spark.read.schema(BLOCKS_SCHEMA).parquet(f"{self.folder(ds, version)}/blocks").collect()
        return {r["block"]: r["version"] for r in rows}

    def create(self, seed: dict[str, DataFrame] | None = None) -> None:
        """Create both fact tables when absent. If the lake holds a fact that the
        catalog doesn't know, as in a new session, its newest complete version is
        shown. Otherwise a new table starts from its seed rows (the fact
        as loaded so far) when given, else empty. An existing table is left untouched."""
        for ds in (BERTHING, CARGO):
            if self.spark.catalog.tableExists(f"{self.db}.{ds.fact_table}"):
                continue
            version = self.last_version(ds)
            if version is not None:
                self.show(ds, version, self.blocks(ds, version))
                continue
            rows = seed.get(ds.name) if seed else None
            if rows is None:
                rows = self.spark.createDataFrame([], ", ".join(
                    f"`{n}` {t}" for n, t in zip(ds.names, as_fact_types(ds))))
            self.publish(ds, as_fact(rows, ds))

    def table(self, ds: Dataset) -> DataFrame:
        return self.spark.table(f"{self.db}.{ds.fact_table}")

    def show(self, ds: Dataset, version: str, blocks: dict[int, str]) -> None:
        lake.show_version(self.spark, ds, self.db, version, {
            block: f"{self.folder(ds, by)}/rows/block={block}" for block, by in blocks.items()}, self.folder(ds, version))

    def publish(self, ds: Dataset, rows: DataFrame, replaced: list[int] | None = None) -> None:
        """Write `rows` as the new content of the blocks `replaced`, or of the whole
        fact, and show them. A stop before the end leaves files that nothing reads."""
        version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"  # sorts by time
        written = lake.write_blocks(rows, ds, f"{self.folder(ds, version)}/rows", self.block_keys)
        blocks = {} if replaced is None else self.blocks(ds, lake.shown_version(self.spark, ds, self.db))
        blocks = {block: by for block, by in blocks.items() if block not in replaced} | {block: version for block in written}
        (self.spark.createDataFrame(list(blocks.items()), BLOCKS_SCHEMA).coalesce(1)
         .write.parquet(f"{self.folder(ds, version)}/blocks"))
        self.show(ds, version, blocks)

    def first_rows(self, ds: Dataset, blocks: list[int]) -> DataFrame:
        """The rows of `blocks` in the fact that the lake started from, before any load."""
        first = min(v for v in folder_names(self.spark, self.folder(ds)) if "_SUCCESS" in folder_names(self.spark, f"{self.folder(ds, v)}/blocks"))
        return (self.spark.read.schema(f"{fact_ddl(ds)}, block INT").parquet(f"{self.folder(ds, first)}/rows")
                .where(F.col("block").isin(blocks)).drop("block"))

    def keys_by_block(self, ds: Dataset, keys: DataFrame) -> dict[int, int]:
        """How many of `keys` each block has; at most 2^32 / block_keys numbers."""
        block = lake.key_block(ds, self.block_keys).alias("block")
        return {r["block"]: r["n"] for r in keys.groupBy(block).agg(F.count(F.lit(1)).alias("n")).collect()}

    def upsert(self, ds: Dataset, rows: DataFrame, keys: DataFrame | None = None, touched: dict[int, int] | None = None) -> None:
        """Put `rows` (a stored table with unique keys) in the place of the fact rows with
        their keys, or with the stored `keys`, which may be more: these rows go.
        Blocks without any of the keys are neither read nor written; `touched` has the
        number of keys by block if they were counted before."""
        keys = rows.select(ds.key) if keys is None else keys
        touched = self.keys_by_block(ds, keys) if touched is None else touched
        current = self.spark.table(lake.version_table(ds, self.db, lake.shown_version(self.spark, ds, self.db)))
        kept = without_keys(current.where(F.col("block").isin([*touched])).drop("block"), keys, ds.key, sum(touched.values()))
        self.publish(ds, rows.unionByName(kept), [*touched])


def load_years(store: FactStore, ds: Dataset, rows: DataFrame) -> list[YearOutcome]:
    """Judge every batch year of the silver `rows` and put those that pass into the fact.
    Cargo is checked against the berthings of the store, so these load first."""
    parents = known_berthings(store.table(BERTHING), None) if ds is CARGO else None
    passed, outcomes = judge_years(rows, ds, parents)
    if any(o.applied for o in outcomes):
        store.upsert(ds, winning_rows(passed, ds))
    return outcomes


def as_fact_types(ds: Dataset) -> list[str]:
    return [fact_type(ds, c) for c in ds.columns]


def new_store(spark: SparkSession, label: str) -> FactStore:
    root = run_dir(spark, label)
    return FactStore(spark, root, "quaylake_" + root.rsplit("-", 1)[-1])


def open_store(spark: SparkSession, lake_root: str) -> FactStore:
    """The fact tables of a lake at a fixed place, the same ones in every session."""
    root = lake_root.rstrip("/")
    return FactStore(spark, root, "quaylake_" + hashlib.sha256(root.encode()).hexdigest()[:12])


def fact_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the fact tables twice over a lake that already holds the facts
    as loaded so far; the berthing fact table's rows afterwards."""
    store = new_store(spark, "facts")
    seed = {BERTHING.name: tables.berthing_fact(spark, folder), CARGO.name: tables.cargo_fact(spark, folder)}
    store.create(seed)
    store.create(seed)
    return store.table(BERTHING)


FACT_CREATE_SQL = "SELECT * FROM berthing_fact"


def record_outcomes(store: FactStore, outcomes: list[YearOutcome]) -> None:
    """Add the outcome of every judged dataset-year to the lake's `year_outcomes`."""
    rows = [(o.dataset, o.batch_year, o.n_rows, o.n_rejected, o.applied) for o in outcomes]
    (store.spark.createDataFrame(rows, "dataset string, batch_year int, n_rows long, n_rejected long, applied boolean")
     .withColumn("recorded_at", F.current_timestamp()).coalesce(1)
     .write.mode("append").parquet(f"{store.root}/year_outcomes"))


def loaded_years(store: FactStore, ds: Dataset) -> list[int]:
    """The years whose last recorded outcome is that they were applied."""
    last = (store.spark.read.parquet(f"{store.root}/year_outcomes").where(F.col("dataset") == ds.name)
            .groupBy("batch_year").agg(F.max_by("applied", "recorded_at").alias("applied")))
    return sorted(r["batch_year"] for r in last.where("applied").collect())


def load_landed(store: FactStore, text: dict[str, DataFrame]) -> list[YearOutcome]:
    """Take landed text (lines by dataset name) to silver and the facts, berthings
    first. Only years present in the text are loaded; a year that fails
    its checks changes nothing. Outcomes are returned and kept in the lake."""
    outcomes = []
    for ds in (BERTHING, CARGO):
        if ds.name not in text:
            continue
        years = years_to_silver(text[ds.name], ds, store.root)
        outcomes += load_years(store, ds, lake.read_silver(store.spark, store.root, ds).where(F.col("batch_year").isin(years)))
    record_outcomes(store, outcomes)
    return outcomes


def load_delivered_years(spark: SparkSession, folder: str, label: str) -> tuple[FactStore, list[YearOutcome]]:
    """Every landed year of both datasets loaded into the facts as stored so far."""
    store = new_store(spark, label)
    store.create({BERTHING.name: tables.berthing_fact(spark, folder), CARGO.name: tables.cargo_fact(spark, folder)})
    return store, load_landed(store, {BERTHING.name: tables.berthing_lines(spark, folder),
                                      CARGO.name: tables.cargo_lines(spark, folder)})


def berthing_year_load(spark: SparkSession, folder: str) -> DataFrame:
    """The berthing fact after loading every landed year in ascending order."""
    store = new_store(spark, "load")
    store.create({BERTHING.name: tables.berthing_fact(spark, folder)})
    load_landed(store, {BERTHING.name: tables.berthing_lines(spark, folder)})
    return store.table(BERTHING)


def cargo_year_load(spark: SparkSession, folder: str) -> DataFrame:
    """The cargo fact after loading every landed year in ascending order,
    after the berthings, with the loaded berthing fact as parent."""
    store, _ = load_delivered_years(spark, folder, "load")
    return store.table(CARGO)


# ------------------------------------------------------------------ DuckDB SQL

def _year_load_sql(ds: Dataset, fact: str, lines_table: str, parent_sql: str | None) -> str:
    k = ds.key
    too_long = " OR ".join(f"length(rtrim({c.name}, ' ')) > {c.max_length}" for c in ds.text_columns)
    orphan = (f" OR (id_atracacao IS NOT NULL AND id_atracacao NOT IN (SELECT id_atracacao FROM parent))"
              if parent_sql else "")
    parent = f"parent AS ({parent_sql})," if parent_sql else ""
    cut = ", ".join(
        f"CASE WHEN length({c.name}) > {c.max_length} THEN substring({c.name}, 1, {c.max_length}) "
        f"ELSE {c.name} END AS {c.name}" if c.kind == "string" else c.name for c in ds.columns)
    return f"""
WITH t AS ({typed_sql(ds, lines_table)}),
{parent}
rep AS (SELECT batch_year, {k} FROM t WHERE {k} IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
bad AS (SELECT DISTINCT batch_year FROM t WHERE {k} IS NULL OR {too_long}{orphan}
        UNION SELECT batch_year FROM rep),
ok AS (SELECT batch_year, {cut} FROM t WHERE batch_year NOT IN (SELECT batch_year FROM bad)),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY batch_year DESC) = 1)
SELECT {fact_cols_sql(ds)} FROM w
UNION ALL
SELECT {fact_cols_sql(ds)} FROM {fact} WHERE {k} NOT IN (SELECT {k} FROM w)
"""


BERTHING_YEAR_LOAD_SQL = _year_load_sql(BERTHING, "berthing_fact", "berthing_lines", None)
CARGO_YEAR_LOAD_SQL = _year_load_sql(
    CARGO, "cargo_fact", "cargo_lines",
    f"SELECT id_atracacao FROM ({BERTHING_YEAR_LOAD_SQL})")
