"""What changes after a load: revised monthly tonnage, weights restored from
their text, and corrected deliveries of years that failed before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.convert import cast_double, cast_int
from ..operators.constraints import known_berthings, landed_rows, quarantine_reasons
from ..operators.normalize import bind_fields, convert_sql, typed, typed_sql
from ..operators.port_stats import CARGO_TONNAGE_BY_PORT_MONTH_SQL, PORT, cargo_tonnage_by_port_month_df
from ..operators.upsert import as_fact
from ..session import stored
from ..sources import lake, tables
from ..specs import BERTHING, CARGO, Dataset
from .loads import (BERTHING_YEAR_LOAD_SQL, CARGO_YEAR_LOAD_SQL, FactStore, YearOutcome, judge_years, load_delivered_years, loaded_years,
                    record_outcomes, winning_rows)


# ------------------------------------------------------------------- tonnage

def compare_tonnage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two monthly summaries side by side, one row per port, year and month of either.
    Both are grouped together, so a NULL port meets itself."""
    both = before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))

    def side(column: str, new: bool):
        return F.max(F.when(F.col("new") == new, F.col(column)))

    return both.groupBy(PORT, "year", "month").agg(
        F.coalesce(side("n_cargo_rows", False), F.lit(0)).alias("rows_before"),
        F.coalesce(side("n_cargo_rows", True), F.lit(0)).alias("rows_after"),
        side("total_weight", False).alias("weight_before"), side("total_weight", True).alias("weight_after"),
        side("total_teu", False).alias("teu_before"), side("total_teu", True).alias("teu_after"))


def tonnage_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly port tonnage before and after loading every landed year.

    The summary is stored before the load. After it, a new one is computed from
    the facts, because a berthing that moves to another port or month takes
    along cargo that no delivery mentions."""
    before = stored(cargo_tonnage_by_port_month_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder)),
                    "tonnage-before")
    store, _ = load_delivered_years(spark, folder, "tonnage")
    after = stored(cargo_tonnage_by_port_month_df(store.table(CARGO), store.table(BERTHING)), "tonnage-after")
    return compare_tonnage(before, after)


TONNAGE_REVISIONS_SQL = f"""
WITH old AS ({CARGO_TONNAGE_BY_PORT_MONTH_SQL}),
new_b AS ({BERTHING_YEAR_LOAD_SQL}),
new_c AS ({CARGO_YEAR_LOAD_SQL}),
new AS (
  SELECT porto_atracacao, CAST(year(data_atracacao) AS INTEGER) AS year, CAST(month(data_atracacao) AS INTEGER) AS month,
         count(*) AS n_cargo_rows, sum(vl_peso_carga_bruta) AS total_weight, CAST(sum(teu) AS BIGINT) AS total_teu
  FROM new_c JOIN new_b USING (id_atracacao) WHERE data_atracacao IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.porto_atracacao, n.porto_atracacao) AS porto_atracacao, coalesce(o.year, n.year) AS year,
       coalesce(o.month, n.month) AS month, coalesce(o.n_cargo_rows, 0) AS rows_before,
       coalesce(n.n_cargo_rows, 0) AS rows_after, o.total_weight AS weight_before, n.total_weight AS weight_after,
       o.total_teu AS teu_before, n.total_teu AS teu_after
FROM old o FULL JOIN new n ON o.porto_atracacao IS NOT DISTINCT FROM n.porto_atracacao
                          AND o.year = n.year AND o.month = n.month
"""


# ------------------------------------------------------------------- weights

def comma_weight(raw: Column) -> Column:
    """The weight in a text with one decimal comma and no dot after it, else NULL."""
    return F.when(raw.rlike(r"^[^,]*,[^,.]*\z"), cast_double(raw, ","))


def comma_weights(lines: DataFrame, years: list[int]) -> DataFrame:
    """Cargo of the loaded `years` whose weight has a decimal comma: id_carga,
    batch_year and raw text of the line that gave the fact its row, and the weight.

    Keys are unique within a loaded year, so a key has at most one line a year."""
    raw = bind_fields(lines.where(F.col("batch_year").isin(years)), CARGO)
    source = (raw.select(cast_int(F.col(CARGO.key)).cast("bigint").alias(CARGO.key), "batch_year",
                         F.col("vl_peso_carga_bruta").alias("raw"))
              .groupBy(CARGO.key).agg(F.max(F.struct("batch_year", "raw")).alias("last")).select(CARGO.key, "last.*"))
    return (source.withColumn("vl_peso_carga_bruta", comma_weight(F.col("raw")))
            .where(F.col("vl_peso_carga_bruta").isNotNull()))


def cargo_weight_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Weights that a load of every landed year left NULL for their decimal comma,
    restored in the cargo fact; one row per restored weight."""
    store, outcomes = load_delivered_years(spark, folder, "weights")
    loaded = [o.batch_year for o in outcomes if o.dataset == CARGO.name and o.applied]
    restored = stored(comma_weights(tables.cargo_lines(spark, folder), loaded), "weights")
    corrected = (store.table(CARGO).where(F.col("vl_peso_carga_bruta").isNull()).drop("vl_peso_carga_bruta")
                 .join(restored.select(CARGO.key, "vl_peso_carga_bruta"), CARGO.key))
    store.upsert(CARGO, stored(as_fact(corrected, CARGO), "restored"))
    return restored


def fates(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """batch_year, fate and weight of every delivered cargo row in `rows` (typed columns,
    batch_year, line_no and the weight's text as `raw`).

    A row that breaks a check is `rejected`; one whose key a later year loaded is `replaced`;
    one whose weight was lost for its decimal comma is `weight_lost`; others are `stored`.
    Loaded keys are unique within a year, so the window sees a row per year at most."""
    judged = quarantine_reasons(rows, CARGO, parents).select(
        CARGO.key, "batch_year", (F.size("reasons") > 0).alias("bad"), F.col("vl_peso_carga_bruta").alias("read"),
        comma_weight(F.col("raw")).alias("restored")).withColumn("weight", F.coalesce("read", "restored"))
    newest = F.max("batch_year").over(Window.partitionBy(CARGO.key))
    fate = (F.when(newest > F.col("batch_year"), "replaced")
            .when(F.col("read").isNull() & F.col("restored").isNotNull(), "weight_lost").otherwise("stored"))
    return (judged.where("not bad").select("batch_year", fate.alias("fate"), "weight")
            .unionByName(judged.where("bad").select("batch_year", F.lit("rejected").alias("fate"), "weight")))


def cargo_weight_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every tonne that each cargo year delivered, once each year is loaded without
    the rows that break a check: rows and weight per year and fate."""
    berthings = quarantine_reasons(landed_rows(tables.berthing_lines(spark, folder), BERTHING), BERTHING)
    parents = known_berthings(tables.berthing_fact(spark, folder), berthings.where(F.size("reasons") == 0))
    bound = bind_fields(tables.cargo_lines(spark, folder), CARGO).withColumn("raw", F.col("vl_peso_carga_bruta"))
    rows = stored(typed(bound, CARGO, keep=("batch_year", "line_no", "raw")), "delivered")
    return fates(rows, parents).groupBy("batch_year", "fate").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("weight").alias("total_weight"))


def _broken_sql(ds: Dataset) -> str:
    too_long = " OR ".join(f"length(rtrim({c.name}, ' ')) > {c.max_length}" for c in ds.text_columns)
    return f"({ds.key} IS NULL OR count(*) OVER (PARTITION BY batch_year, {ds.key}) > 1 OR coalesce({too_long}, false))"


CARGO_WEIGHT_RECONCILIATION_SQL = f"""
WITH b AS (SELECT id_atracacao, {_broken_sql(BERTHING)} AS bad FROM ({typed_sql(BERTHING, 'berthing_lines')})),
p AS (SELECT id_atracacao FROM berthing_fact UNION SELECT id_atracacao FROM b WHERE NOT bad),
t AS (SELECT *, {_broken_sql(CARGO)} OR (id_atracacao IS NOT NULL AND id_atracacao NOT IN (SELECT id_atracacao FROM p)) AS bad,
             CASE WHEN regexp_matches(raw, '^[^,]*,[^,.]*$')
                  THEN {convert_sql('double', "replace(replace(raw, '.', ''), ',', '.')")} END AS restored
      FROM ({typed_sql(CARGO, 'cargo_lines', keep='batch_year, vl_peso_carga_bruta AS raw')})),
n AS (SELECT id_carga, max(batch_year) AS newest FROM t WHERE NOT bad GROUP BY ALL)
SELECT batch_year, CASE WHEN bad THEN 'rejected' WHEN newest > batch_year THEN 'replaced'
                        WHEN vl_peso_carga_bruta IS NULL AND restored IS NOT NULL THEN 'weight_lost' ELSE 'stored' END AS fate,
       count(*) AS n_rows, sum(coalesce(vl_peso_carga_bruta, restored)) AS total_weight
FROM t LEFT JOIN n USING (id_carga) GROUP BY ALL
"""


# -------------------------------------------------------------- redeliveries

def load_redelivery(store: FactStore, rows: DataFrame, ds: Dataset, years: list[int],
                    loaded: list[int]) -> list[YearOutcome]:
    """Load corrected silver rows of `years`; `loaded` are the years loaded before.

    The years are replaced in silver and judged like any delivery. A key that a later
    loaded year also holds keeps that year's row, so an older year
    may arrive last. Only the keys of the later years are read."""
    lake.write_silver(rows, store.root, ds, years)
    silver = lake.read_silver(store.spark, store.root, ds)
    parents = known_berthings(store.table(BERTHING), None) if ds is CARGO else None
    passed, outcomes = judge_years(silver.where(F.col("batch_year").isin(years)), ds, parents)
    held = (silver.where(F.col("batch_year").isin([y for y in loaded if y not in years]))
            .groupBy(ds.key).agg(F.max("batch_year").alias("held")))
    newest = (passed.join(held, ds.key, "left")
              .where(F.col("held").isNull() | (F.col("held") < F.col("batch_year"))).drop("held"))
    if any(o.applied for o in outcomes):
        store.upsert(ds, winning_rows(newest, ds))
    record_outcomes(store, outcomes)
    return outcomes


def undo_cargo_year(store: FactStore, year: int) -> None:
    """Take a loaded cargo year back out of the fact, as if it had never been delivered.

    Its keys get the row of the highest other loaded year that holds them, else that of the
    fact the lake started from; a key found in neither goes. All it needs is in the lake: the
    years' silver, their outcomes and the first fact. A year that isn't loaded changes
    nothing, so neither does a second undo. Weights that were restored for such keys after
    their load have to be restored again."""
    loaded = loaded_years(store, CARGO)
    if year not in loaded:
        return
    silver = lake.read_silver(store.spark, store.root, CARGO)
    keys = stored(silver.where(F.col("batch_year") == year).select(F.col(CARGO.key).cast("bigint").alias(CARGO.key)), "undone")
    others = silver.where(F.col("batch_year").isin([y for y in loaded if y != year]))
    newest = winning_rows(others.join(keys, CARGO.key, "left_semi"), CARGO)
    touched = store.keys_by_block(CARGO, keys)
    first = store.first_rows(CARGO, [*touched]).join(keys, CARGO.key, "left_semi").join(newest.select(CARGO.key), CARGO.key, "left_anti")
    store.upsert(CARGO, stored(newest.unionByName(first), "restored"), keys, touched)
    record_outcomes(store, [YearOutcome(CARGO.name, year, 0, 0)])
