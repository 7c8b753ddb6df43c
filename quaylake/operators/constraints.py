"""Integrity rules of the fact tables, run as Spark jobs that return the
violations: primary key (not NULL, unique), foreign key (cargo to berthing)
and text length limits. A load runs them on a batch before publishing it.

Scale notes. Repeated keys and orphan references are found on the distinct
key sets first (partial aggregates), and the resulting key lists are joined
back to the rows with `lookup_join`: a broadcast when the measured list is
small, a salted shuffle otherwise. A key that holds a large share of the
rows is therefore never routed to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, stored
from ..sources.lake import write_silver
from ..sources import tables
from ..specs import BERTHING, CARGO, Dataset
from .joins import lookup_join, stored_small
from .normalize import bind_fields, stored_headers, typed, typed_sql


def landed_rows(lines: DataFrame, ds: Dataset) -> DataFrame:
    """Typed rows of landed text with their origin: batch_year, file_path,
    line_no and the spec columns."""
    return typed(bind_fields(lines, ds), ds, keep=("batch_year", "file_path", "line_no"))


# ----------------------------------------------------------------- primary key

def primary_key_violations(rows: DataFrame, ds: Dataset) -> DataFrame:
    """batch_year, key, reason ('repeated' or 'null'), n_rows."""
    counts = rows.groupBy("batch_year", F.col(ds.key).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.where(F.col("key").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(ds.name).alias("dataset"), "batch_year", "key",
                    F.when(F.col("key").isNull(), "null").otherwise("repeated").alias("reason"),
                    "n_rows"))


def check_primary_key_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return (primary_key_violations(landed_rows(berthing_lines, BERTHING), BERTHING)
            .unionByName(primary_key_violations(landed_rows(cargo_lines, CARGO), CARGO)))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated keys in every landed batch year of both datasets."""
    return check_primary_key_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _pk_sql(ds: Dataset, lines_table: str) -> str:
    return (f"SELECT '{ds.name}' AS dataset, batch_year, {ds.key} AS key, "
            f"CASE WHEN {ds.key} IS NULL THEN 'null' ELSE 'repeated' END AS reason, count(*) AS n_rows "
            f"FROM ({typed_sql(ds, lines_table)}) GROUP BY ALL "
            f"HAVING {ds.key} IS NULL OR count(*) > 1")


CHECK_PRIMARY_KEY_SQL = f"{_pk_sql(BERTHING, 'berthing_lines')} UNION ALL {_pk_sql(CARGO, 'cargo_lines')}"


# ----------------------------------------------------------------- foreign key

def known_berthings(berthing_fact: DataFrame, berthing_rows: DataFrame | None) -> DataFrame:
    """Distinct berthing ids of the fact and, when given, of landed rows."""
    ids = berthing_fact.select(F.col("id_atracacao").cast("bigint").alias("id_atracacao"))
    if berthing_rows is not None:
        ids = ids.unionByName(berthing_rows.select(F.col("id_atracacao").cast("bigint")))
    return ids.where(F.col("id_atracacao").isNotNull()).distinct()


def orphan_ids(cargo_rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Distinct non-NULL id_atracacao of the cargo rows that no parent has."""
    child = (cargo_rows.where(F.col("id_atracacao").isNotNull())
             .select(F.col("id_atracacao").cast("bigint").alias("id_atracacao")).distinct())
    return child.join(parents, "id_atracacao", "left_anti")


def orphan_rows(cargo_rows: DataFrame, parents: DataFrame, salt_source: str = "id_carga") -> DataFrame:
    """Cargo rows whose non-NULL berthing id has no parent."""
    ids, n = stored_small(orphan_ids(cargo_rows, parents))
    keyed = cargo_rows.withColumn("__fk", F.col("id_atracacao").cast("bigint"))
    return (lookup_join(keyed, ids.withColumnRenamed("id_atracacao", "__fk"), "__fk",
                        small_rows=n, salt_source=salt_source).drop("__fk"))


def check_foreign_key_df(cargo_lines: DataFrame, berthing_lines: DataFrame,
                         berthing_fact: DataFrame) -> DataFrame:
    parents = known_berthings(berthing_fact, landed_rows(berthing_lines, BERTHING))
    # Parsed once: read for the distinct berthing ids and again for the rows.
    cargo = stored(landed_rows(cargo_lines, CARGO), "cargo-rows")
    return orphan_rows(cargo, parents, salt_source="line_no").select("batch_year", "id_carga", "id_atracacao")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Landed cargo rows pointing to a berthing that exists nowhere."""
    return check_foreign_key_df(tables.cargo_lines(spark, folder), tables.berthing_lines(spark, folder),
                                tables.berthing_fact(spark, folder))


CHECK_FOREIGN_KEY_SQL = f"""
WITH c AS ({typed_sql(CARGO, 'cargo_lines')}),
p AS (SELECT id_atracacao FROM berthing_fact
      UNION SELECT id_atracacao FROM ({typed_sql(BERTHING, 'berthing_lines')}) WHERE id_atracacao IS NOT NULL)
SELECT batch_year, id_carga, id_atracacao FROM c
WHERE id_atracacao IS NOT NULL AND id_atracacao NOT IN (SELECT id_atracacao FROM p)
"""


# ---------------------------------------------------------------- text length

def too_long(c) -> Column:
    """True when the value exceeds its limit beyond trailing spaces."""
    return F.length(F.rtrim(F.col(c.name))) > c.max_length


def length_violations(rows: DataFrame, ds: Dataset) -> DataFrame:
    """One row per row and text column over its limit: dataset, batch_year,
    key, column, length (as stored), max_length. One pass, no shuffle."""
    found = F.array_compact(F.array(*[
        F.when(too_long(c), F.struct(F.lit(c.name).alias("column"),
                                     F.length(F.col(c.name)).alias("length"),
                                     F.lit(c.max_length).alias("max_length")))
        for c in ds.text_columns]))
    return (rows.select(F.lit(ds.name).alias("dataset"), "batch_year",
                        F.col(ds.key).cast("int").alias("key"), F.inline(found)))


def check_length_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return (length_violations(landed_rows(berthing_lines, BERTHING), BERTHING)
            .unionByName(length_violations(landed_rows(cargo_lines, CARGO), CARGO)))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text values longer than their column limit beyond trailing spaces."""
    return check_length_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _length_sql(ds: Dataset, lines_table: str) -> str:
    arms = " UNION ALL ".join(
        f"SELECT '{ds.name}' AS dataset, batch_year, {ds.key} AS key, '{c.name}' AS \"column\", "
        f"CAST(length({c.name}) AS INTEGER) AS length, {c.max_length} AS max_length FROM t "
        f"WHERE length(rtrim({c.name}, ' ')) > {c.max_length}"
        for c in ds.text_columns)
    return f"SELECT * FROM (WITH t AS ({typed_sql(ds, lines_table)}) {arms})"


CHECK_LENGTH_SQL = f"{_length_sql(BERTHING, 'berthing_lines')} UNION ALL {_length_sql(CARGO, 'cargo_lines')}"


# ------------------------------------------------------------ batch validation

def quarantine_reasons(rows: DataFrame, ds: Dataset, parents: DataFrame | None = None,
                       salt_source: str | None = "line_no") -> DataFrame:
    """The rows with a `reasons` array (distinct, ascending; empty for a valid
    row): null_key, repeated_key (within its batch_year), too_long and, when
    `parents` is given, orphan."""
    repeated = (rows.where(F.col(ds.key).isNotNull())
                .groupBy("batch_year", ds.key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("batch_year", ds.key, F.lit(True).alias("__repeated")))
    repeated, n_rep = stored_small(repeated)
    flagged = lookup_join(rows, repeated, ["batch_year", ds.key], how="left",
                          small_rows=n_rep, salt_source=salt_source)
    if parents is not None:
        ids, n_orphans = stored_small(orphan_ids(rows, parents))
        flagged = lookup_join(flagged.withColumn("__fk", F.col("id_atracacao").cast("bigint")),
                              ids.select(F.col("id_atracacao").alias("__fk"), F.lit(True).alias("__orphan")),
                              "__fk", how="left", small_rows=n_orphans, salt_source=salt_source).drop("__fk")
    long_any = F.lit(False)
    for c in ds.text_columns:
        long_any = long_any | F.coalesce(too_long(c), F.lit(False))
    reasons = [F.when(F.col(ds.key).isNull(), F.lit("null_key")),
               F.when(F.col("__repeated"), F.lit("repeated_key")),
               F.when(long_any, F.lit("too_long"))]
    if parents is not None:
        reasons.append(F.when(F.col("__orphan"), F.lit("orphan")))
    out = flagged.withColumn("reasons", F.array_sort(F.array_compact(F.array(*reasons))))
    return out.drop("__repeated", "__orphan")


def split_batch(rows: DataFrame, ds: Dataset, parents: DataFrame | None = None,
                salt_source: str | None = "line_no") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reasons); together they hold every
    input row once."""
    judged = quarantine_reasons(rows, ds, parents, salt_source)
    valid = judged.where(F.size("reasons") == 0).drop("reasons")
    bad = judged.where(F.size("reasons") > 0)
    return valid, bad


BERTHING_BATCH_VALIDATE_SQL = f"""
WITH t AS ({typed_sql(BERTHING, 'berthing_lines')}),
r AS (SELECT batch_year, id_atracacao FROM t WHERE id_atracacao IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1),
j AS (SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id_atracacao IS NULL THEN 'null_key' END,
        CASE WHEN r.id_atracacao IS NOT NULL THEN 'repeated_key' END,
        CASE WHEN {' OR '.join(f"length(rtrim(t.{c.name}, ' ')) > {c.max_length}" for c in BERTHING.text_columns)}
             THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons
      FROM t LEFT JOIN r ON t.batch_year = r.batch_year AND t.id_atracacao = r.id_atracacao)
SELECT batch_year, id_atracacao, reasons FROM j WHERE len(reasons) > 0
"""

CARGO_BATCH_VALIDATE_SQL = f"""
WITH t AS ({typed_sql(CARGO, 'cargo_lines')}),
p AS (SELECT id_atracacao FROM berthing_fact
      UNION SELECT id_atracacao FROM ({typed_sql(BERTHING, 'berthing_lines')}) WHERE id_atracacao IS NOT NULL),
r AS (SELECT batch_year, id_carga FROM t WHERE id_carga IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1),
j AS (SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id_carga IS NULL THEN 'null_key' END,
        CASE WHEN r.id_carga IS NOT NULL THEN 'repeated_key' END,
        CASE WHEN {' OR '.join(f"length(rtrim(t.{c.name}, ' ')) > {c.max_length}" for c in CARGO.text_columns)}
             THEN 'too_long' END,
        CASE WHEN t.id_atracacao IS NOT NULL AND t.id_atracacao NOT IN (SELECT id_atracacao FROM p)
             THEN 'orphan' END], lambda x: x IS NOT NULL)) AS reasons
      FROM t LEFT JOIN r ON t.batch_year = r.batch_year AND t.id_carga = r.id_carga)
SELECT batch_year, id_carga, id_atracacao, reasons FROM j WHERE len(reasons) > 0
"""


def validate_and_store(lines: DataFrame, ds: Dataset, lake_root: str,
                       parents: DataFrame | None = None) -> DataFrame:
    """Judge landed rows within their batch year, write the valid rows to
    silver by batch year and the quarantined rows, with their reasons, to
    `{lake_root}/quarantine/{dataset}`; return the quarantine table."""

    files = stored_headers(lines, ds)
    rows = stored(typed(bind_fields(lines, ds, files), ds, keep=("batch_year", "file_path", "line_no")),
                  f"{ds.name}-rows")
    # The repeated keys and orphan ids are found once; judging a row by them is cheap enough to do for each output.
    judged = quarantine_reasons(rows, ds, parents)
    valid = judged.where(F.size("reasons") == 0)
    write_silver(valid, lake_root, ds, list(files.years))
    q_path = f"{lake_root.rstrip('/')}/quarantine/{ds.name}"
    (judged.where(F.size("reasons") > 0)
     .write.mode("overwrite").partitionBy("batch_year").parquet(q_path))
    return rows.sparkSession.read.schema(judged.schema).parquet(q_path)


def berthing_batch_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed berthing rows with a NULL or repeated key or a too
    long value; valid rows go to silver."""
    q = validate_and_store(tables.berthing_lines(spark, folder), BERTHING, run_dir(spark, "validate"))
    return q.select("batch_year", "id_atracacao", "reasons")


def cargo_batch_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed cargo rows with a NULL or repeated key, a too long
    value or a berthing id known nowhere; valid rows go to silver."""
    parents = known_berthings(tables.berthing_fact(spark, folder),
                              landed_rows(tables.berthing_lines(spark, folder), BERTHING))
    q = validate_and_store(tables.cargo_lines(spark, folder), CARGO, run_dir(spark, "validate"), parents)
    return q.select("batch_year", "id_carga", "id_atracacao", "reasons")
