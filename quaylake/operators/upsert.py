"""Keyed upserts of a batch into a fact table, and what they change.

The fact semantics: for a key on both sides the source row replaces the
target row (every column, NULLs included, no recency test); source-only keys
are inserted; target-only keys are kept. A NULL or repeated source key fails
the upsert, which then leaves the target unchanged. Because every non-key
column is replaced, the result is the source plus the target rows whose key
is not in the source: an anti join and a union, with no row-level merge.

Scale notes. Both sides are joined on the key only after the batch has been
checked for unique non-NULL keys, so neither side can hold a hot key: the
shuffle join is balanced. The check itself is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources import tables
from ..specs import BERTHING, CARGO, Dataset, fact_type
from .joins import join_group_totals, without_keys
from .normalize import normalize, typed_sql


def as_fact(rows: DataFrame, ds: Dataset) -> DataFrame:
    """The fact columns of `ds`, in table order, cast to the fact types."""
    return rows.select(*[F.col(c.name).cast(fact_type(ds, c)).alias(c.name) for c in ds.columns])


def batch_has_bad_keys(source: DataFrame, key: str) -> bool:
    """True when the batch has a NULL key or a key on two or more rows: one
    partial aggregate over the keys, stopped at the first offending group."""
    return not (source.groupBy(key).count()
                .where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty())


def _key_sizes(source: DataFrame, key: str) -> DataFrame:
    """Every key of the source but NULL, with its number of rows."""
    return source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))


def _keys_of(target: DataFrame, key: str) -> DataFrame:
    """The target's keys, for a shuffle join: a column of numbers is small in its files,
    so Spark would broadcast millions of them, which take many times that in memory."""
    return target.select(key).hint("merge")


def _rows_with(source: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Source rows with one of `keys` (from `_key_sizes`); a key repeated many times in
    a bad batch doesn't land in one task, and other keys are sent nowhere but to their rows."""
    return join_group_totals(source, stored(keys, "batch-keys"), [key], "__rows", shuffled=True).select(*source.columns)


def matched_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key exists in the target (the update branch). `source` is read
    more than once, so it should be a stored table."""
    return _rows_with(source, _key_sizes(source, key).join(_keys_of(target, key), key, "left_semi"), key)


def unmatched_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is NULL or absent from the target (the insert branch).
    `source` is read more than once, so it should be a stored table."""
    new = _rows_with(source, _key_sizes(source, key).join(_keys_of(target, key), key, "left_anti"), key)
    return new.unionByName(source.where(F.col(key).isNull()))


def upsert(target: DataFrame, source: DataFrame, ds: Dataset) -> DataFrame:
    """The target after upserting `source` on the key of `ds`; the unchanged
    target when the source has a NULL or repeated key."""
    target = as_fact(target, ds)
    # The batch is read by the key check and by both branches of the union:
    # it is computed once and kept as a table.
    source = stored(as_fact(source, ds), "batch")
    if batch_has_bad_keys(source, ds.key):
        return target
    return upsert_checked(target, source, ds)


def upsert_checked(target: DataFrame, source: DataFrame, ds: Dataset) -> DataFrame:
    """Upsert of a source already known to have unique non-NULL keys."""
    keys = as_fact(source, ds).select(ds.key)
    kept = without_keys(target, keys, ds.key, keys.count())
    return as_fact(source, ds).unionByName(as_fact(kept, ds))


def batch_of_year(lines: DataFrame, ds: Dataset, year: int) -> DataFrame:
    """Normalized rows of one batch year of landed text."""
    return normalize(lines.where(F.col("batch_year") == F.lit(year)), ds).drop("batch_year")


def merge_matched(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Rows of the year's berthing batch whose key already is in the berthing fact."""
    source = stored(as_fact(batch_of_year(tables.berthing_lines(spark, folder), BERTHING, year), BERTHING), "batch")
    return matched_rows(tables.berthing_fact(spark, folder), source, BERTHING.key)


def merge_unmatched(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Rows of the year's berthing batch whose key is NULL or not in the berthing fact."""
    source = stored(as_fact(batch_of_year(tables.berthing_lines(spark, folder), BERTHING, year), BERTHING), "batch")
    return unmatched_rows(tables.berthing_fact(spark, folder), source, BERTHING.key)


def berthing_upsert(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """The berthing fact after upserting the year's landed berthings on id_atracacao."""
    source = batch_of_year(tables.berthing_lines(spark, folder), BERTHING, year)
    return upsert(tables.berthing_fact(spark, folder), source, BERTHING)


def cargo_upsert(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """The cargo fact after upserting the year's landed cargo on id_carga; a
    changed id_atracacao moves the row to its new berthing."""
    source = batch_of_year(tables.cargo_lines(spark, folder), CARGO, year)
    return upsert(tables.cargo_fact(spark, folder), source, CARGO)


def fact_cols_sql(ds: Dataset, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f"CAST({p}{c.name} AS {'BIGINT' if fact_type(ds, c) == 'bigint' else _duck_type(c.kind)}) AS {c.name}"
                     for c in ds.columns)


def _duck_type(kind: str) -> str:
    return {"int": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP", "string": "VARCHAR"}[kind]


def _source_sql(ds: Dataset, lines_table: str, year: int) -> str:
    return f"SELECT {fact_cols_sql(ds)} FROM ({typed_sql(ds, lines_table)}) WHERE batch_year = {year}"


def upsert_sql(ds: Dataset, fact: str, lines_table: str, year: int = 2023) -> str:
    k = ds.key
    return f"""
WITH s AS ({_source_sql(ds, lines_table, year)}),
bad AS (SELECT (SELECT count(*) FROM s WHERE {k} IS NULL)
             + (SELECT count(*) FROM (SELECT {k} FROM s WHERE {k} IS NOT NULL
                                      GROUP BY {k} HAVING count(*) > 1)) AS n)
SELECT {fact_cols_sql(ds)} FROM {fact} WHERE (SELECT n FROM bad) > 0
UNION ALL SELECT * FROM s WHERE (SELECT n FROM bad) = 0
UNION ALL SELECT {fact_cols_sql(ds, 't')} FROM {fact} t
  WHERE (SELECT n FROM bad) = 0 AND t.{k} NOT IN (SELECT {k} FROM s)
"""


BERTHING_UPSERT_SQL = upsert_sql(BERTHING, "berthing_fact", "berthing_lines")
CARGO_UPSERT_SQL = upsert_sql(CARGO, "cargo_fact", "cargo_lines")
MERGE_MATCHED_SQL = (f"WITH s AS ({_source_sql(BERTHING, 'berthing_lines', 2023)}) "
                     f"SELECT * FROM s WHERE id_atracacao IN (SELECT id_atracacao FROM berthing_fact)")
MERGE_UNMATCHED_SQL = (f"WITH s AS ({_source_sql(BERTHING, 'berthing_lines', 2023)}) "
                       f"SELECT * FROM s WHERE id_atracacao IS NULL "
                       f"OR id_atracacao NOT IN (SELECT id_atracacao FROM berthing_fact)")


# ----------------------------------------------------------------- change log

def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_log(target: DataFrame, source: DataFrame, ds: Dataset) -> DataFrame:
    """One row per non-NULL key of target or source: change ('inserted',
    'updated', 'unchanged' or 'kept') and the changed columns in table
    order. A failing batch leaves every target key 'kept'."""
    target, source = as_fact(target, ds), stored(as_fact(source, ds), "batch")
    k = ds.key
    others = [c.name for c in ds.columns if c.name != k]
    if batch_has_bad_keys(source, k):
        return target.select(k, F.lit("kept").alias("change"),
                             F.array().cast("array<string>").alias("changed_columns"))
    t = target.select(k, F.struct(*others).alias("t"))
    s = source.select(k, F.struct(*others).alias("s"))
    j = t.join(s, k, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~_same(F.col(f"t.{c}"), F.col(f"s.{c}")), F.lit(c)) for c in others]))
    change = (F.when(F.col("s").isNull(), "kept").when(F.col("t").isNull(), "inserted")
              .when(F.size(diffs) > 0, "updated").otherwise("unchanged"))
    return j.select(k, change.alias("change"),
                    F.when(change == "updated", diffs).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))


def load_change_log(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """What the year's berthing upsert does to every key, with the changed columns."""
    source = batch_of_year(tables.berthing_lines(spark, folder), BERTHING, year)
    return change_log(tables.berthing_fact(spark, folder), source, BERTHING)


def _change_log_sql(ds: Dataset, fact: str, lines_table: str, year: int = 2023) -> str:
    k = ds.key
    others = [c.name for c in ds.columns if c.name != k]
    diffs = ", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in others)
    return f"""
WITH s AS ({_source_sql(ds, lines_table, year)}),
bad AS (SELECT (SELECT count(*) FROM s WHERE {k} IS NULL)
             + (SELECT count(*) FROM (SELECT {k} FROM s WHERE {k} IS NOT NULL
                                      GROUP BY {k} HAVING count(*) > 1)) AS n),
j AS (SELECT coalesce(t.{k}, s.{k}) AS {k}, t.{k} AS tk, s.{k} AS sk,
             list_filter([{diffs}], lambda x: x IS NOT NULL) AS d
      FROM (SELECT {fact_cols_sql(ds)} FROM {fact}) t FULL OUTER JOIN s ON t.{k} = s.{k})
SELECT {k}, 'kept' AS change, []::VARCHAR[] AS changed_columns FROM {fact} WHERE (SELECT n FROM bad) > 0
UNION ALL
SELECT {k},
       CASE WHEN sk IS NULL THEN 'kept' WHEN tk IS NULL THEN 'inserted'
            WHEN len(d) > 0 THEN 'updated' ELSE 'unchanged' END,
       CASE WHEN sk IS NOT NULL AND tk IS NOT NULL AND len(d) > 0 THEN d ELSE []::VARCHAR[] END
FROM j WHERE (SELECT n FROM bad) = 0
"""


LOAD_CHANGE_LOG_SQL = _change_log_sql(BERTHING, "berthing_fact", "berthing_lines")


# ------------------------------------------------------------ version history

def version_history(fact: DataFrame, landed: DataFrame, ds: Dataset) -> DataFrame:
    """Versions of every key: the fact row (seq 0), then each batch year's
    rows (seq = batch_year); exact repeats within a year are one version.
    conflict marks a year with two or more different rows for the key;
    changed compares with the previous version (NULL first or around a
    conflict); next_seq is the following version's seq."""
    k = ds.key
    others = [c.name for c in ds.columns if c.name != k]
    v0 = as_fact(fact, ds).select(k, F.lit(0).alias("seq"), *others)
    vy = landed.select(F.col(k).cast("bigint").alias(k), F.col("batch_year").cast("int").alias("seq"), *others)
    versions = v0.unionByName(vy).where(F.col(k).isNotNull()).distinct()
    # One row per key and seq; the number of distinct rows tells a conflict.
    per_seq = (versions.groupBy(k, "seq")
               .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*others)).alias("row")))
    w = Window.partitionBy(k).orderBy("seq")
    prev_row, prev_n = F.lag("row").over(w), F.lag("n").over(w)
    same = F.lit(True)
    for c in others:
        same = same & F.col("row")[c].eqNullSafe(prev_row[c])
    changed = F.when(prev_n.isNull() | (prev_n > 1) | (F.col("n") > 1), F.lit(None).cast("boolean")).otherwise(~same)
    return per_seq.select(k, F.col("seq").cast("int"), (F.col("n") > 1).alias("conflict"),
                          changed.alias("changed"), F.lead("seq").over(w).cast("int").alias("next_seq"))


def berthing_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence of versions of every berthing key across the fact and each delivered year."""
    landed = normalize(tables.berthing_lines(spark, folder), BERTHING)
    return version_history(tables.berthing_fact(spark, folder), landed, BERTHING)


def _history_sql(ds: Dataset, fact: str, lines_table: str) -> str:
    k = ds.key
    others = [c.name for c in ds.columns if c.name != k]
    cols = ", ".join(others)
    same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in others)
    return f"""
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT CAST({k} AS BIGINT) AS {k}, 0 AS seq, {cols} FROM {fact}
    UNION ALL
    SELECT CAST({k} AS BIGINT), batch_year, {cols} FROM ({typed_sql(ds, lines_table)}))
  WHERE {k} IS NOT NULL),
s AS (SELECT {k}, seq, count(*) AS n FROM v GROUP BY ALL),
o AS (SELECT *, lag(seq) OVER (PARTITION BY {k} ORDER BY seq) AS pseq,
             lag(n) OVER (PARTITION BY {k} ORDER BY seq) AS pn,
             lead(seq) OVER (PARTITION BY {k} ORDER BY seq) AS next_seq FROM s)
SELECT o.{k}, CAST(o.seq AS INTEGER) AS seq, o.n > 1 AS conflict,
       CASE WHEN o.pseq IS NULL OR o.pn > 1 OR o.n > 1 THEN NULL
            ELSE NOT EXISTS (SELECT 1 FROM v r, v p WHERE r.{k} = o.{k} AND r.seq = o.seq
                             AND p.{k} = o.{k} AND p.seq = o.pseq AND {same}) END AS changed,
       CAST(o.next_seq AS INTEGER) AS next_seq
FROM o
"""


BERTHING_VERSION_HISTORY_SQL = _history_sql(BERTHING, "berthing_fact", "berthing_lines")
