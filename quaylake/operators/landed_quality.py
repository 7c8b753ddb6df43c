"""Findings about the landed text itself: late rows, repeated lines, keys
delivered in several years and header mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_cr
from ..sources import tables
from ..specs import BERTHING, CARGO, Dataset
from .joins import lookup_join, stored_small
from .normalize import file_headers, normalize, typed_sql


def late_berthings_df(berthing_lines: DataFrame) -> DataFrame:
    rows = normalize(berthing_lines, BERTHING)
    return (rows.where(F.col("ano").isNotNull() & (F.col("ano") != F.col("batch_year")))
            .select("batch_year", "id_atracacao", "ano", "data_atracacao"))


def late_berthings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed berthings whose own year differs from the batch year of their file."""
    return late_berthings_df(tables.berthing_lines(spark, folder))


LATE_BERTHINGS_SQL = (f"SELECT batch_year, id_atracacao, ano, data_atracacao "
                      f"FROM ({typed_sql(BERTHING, 'berthing_lines')}) "
                      f"WHERE ano IS NOT NULL AND ano <> batch_year")


def _duplicates(lines: DataFrame, ds: Dataset) -> DataFrame:
    # Only the place of the header matters here, not its names.
    headers, n_files = stored_small(lines.groupBy("file_path").agg(F.min("line_no").alias("header_no")))
    body = (lines.select("file_path", "line_no", strip_cr(F.col("line")).alias("text"))
            .where(F.col("text") != ""))
    data = (lookup_join(body, headers, "file_path",
                        small_rows=n_files, salt_source="line_no")
            .where(F.col("line_no") > F.col("header_no")))
    # Partial aggregation combines repeats of a line inside every task first.
    return (data.groupBy("file_path", F.col("text").alias("line"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
            .where(F.col("n") > 1)
            .select(F.lit(ds.name).alias("dataset"), "file_path", "line", "n", "first_line_no"))


def duplicate_lines_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return _duplicates(berthing_lines, BERTHING).unionByName(_duplicates(cargo_lines, CARGO))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines occurring more than once in the same landed file."""
    return duplicate_lines_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _dup_sql(ds: Dataset, table: str) -> str:
    return f"""SELECT * FROM (
WITH l AS (SELECT file_path, line_no,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text FROM {table}),
h AS (SELECT file_path, min(line_no) AS hno FROM {table} GROUP BY file_path)
SELECT '{ds.name}' AS dataset, l.file_path, l.text AS line, count(*) AS n, min(l.line_no) AS first_line_no
FROM l JOIN h ON l.file_path = h.file_path
WHERE l.line_no > h.hno AND l.text <> ''
GROUP BY ALL HAVING count(*) > 1)"""


DUPLICATE_LINES_SQL = f"{_dup_sql(BERTHING, 'berthing_lines')} UNION ALL {_dup_sql(CARGO, 'cargo_lines')}"


def _cross_year(lines: DataFrame, ds: Dataset) -> DataFrame:
    rows = normalize(lines, ds).where(F.col(ds.key).isNotNull())
    # Per key the set of years is bounded by the number of delivered years,
    # and it is merged map-side before the shuffle.
    years = rows.groupBy(F.col(ds.key).alias("key")).agg(F.array_sort(F.collect_set("batch_year")).alias("years"))
    return (years.where(F.size("years") >= 2)
            .select(F.lit(ds.name).alias("dataset"), "key", "years",
                    F.array_max("years").alias("winner_year")))


def cross_year_keys_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return _cross_year(berthing_lines, BERTHING).unionByName(_cross_year(cargo_lines, CARGO))


def cross_year_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered in more than one batch year and the year whose row wins."""
    return cross_year_keys_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _cross_sql(ds: Dataset, table: str) -> str:
    return (f"SELECT '{ds.name}' AS dataset, {ds.key} AS key, list_sort(list(DISTINCT batch_year)) AS years, "
            f"max(batch_year) AS winner_year FROM ({typed_sql(ds, table)}) WHERE {ds.key} IS NOT NULL "
            f"GROUP BY {ds.key} HAVING count(DISTINCT batch_year) >= 2")


CROSS_YEAR_KEYS_SQL = f"{_cross_sql(BERTHING, 'berthing_lines')} UNION ALL {_cross_sql(CARGO, 'cargo_lines')}"


def _header_report(lines: DataFrame, ds: Dataset) -> DataFrame:
    h = file_headers(lines, ds, check=False).withColumn("names", F.col("plain_names"))
    required = F.array(*[F.lit(c.raw) for c in ds.columns])
    present_in_file_order = F.filter("names", lambda n: F.array_contains(required, n))
    present_in_required_order = F.filter(required, lambda r: F.array_contains(F.col("names"), r))
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))
    return h.select(F.lit(ds.name).alias("dataset"), "file_path", missing.alias("missing"),
                    F.filter("names", lambda n: ~F.array_contains(required, n)).alias("extra"),
                    (present_in_file_order != present_in_required_order).alias("reordered"))


def header_check_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return _header_report(berthing_lines, BERTHING).unionByName(_header_report(cargo_lines, CARGO))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header against the required raw headers of its dataset."""
    return header_check_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _header_sql(ds: Dataset, table: str) -> str:
    req = "[" + ", ".join(f"'{c.raw}'" for c in ds.columns) + "]"
    return f"""SELECT * FROM (
WITH h AS (SELECT file_path, arg_min(line, line_no) AS hl FROM {table} GROUP BY file_path),
n AS (SELECT file_path, string_split(
        regexp_replace(CASE WHEN suffix(hl, chr(13)) THEN hl[1:-2] ELSE hl END, '^' || chr(65279), ''),
        ';') AS names FROM h)
SELECT '{ds.name}' AS dataset, file_path,
       list_filter({req}, lambda r: NOT list_contains(names, r)) AS missing,
       list_filter(names, lambda x: NOT list_contains({req}, x)) AS extra,
       list_filter(names, lambda x: list_contains({req}, x))
         <> list_filter({req}, lambda r: list_contains(names, r)) AS reordered
FROM n)"""


HEADER_CHECK_SQL = f"{_header_sql(BERTHING, 'berthing_lines')} UNION ALL {_header_sql(CARGO, 'cargo_lines')}"


def cargo_without_berthing_df(cargo_lines: DataFrame) -> DataFrame:
    """Per batch year of landed cargo: rows, rows with no berthing id (NULL or
    not a number) and their gross weight. Such rows pass the foreign-key check
    but belong to no berthing in any analysis."""
    rows = normalize(cargo_lines, CARGO)
    missing = F.col("id_atracacao").isNull()
    return (rows.groupBy("batch_year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(missing, 1)).alias("n_without_berthing"),
                 F.sum(F.when(missing, F.col("vl_peso_carga_bruta"))).alias("weight_without_berthing")))


def cargo_without_berthing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed cargo rows that name no berthing, per batch year."""
    return cargo_without_berthing_df(tables.cargo_lines(spark, folder))


CARGO_WITHOUT_BERTHING_SQL = (f"SELECT batch_year, count(*) AS n_rows, "
                              f"count(*) FILTER (WHERE id_atracacao IS NULL) AS n_without_berthing, "
                              f"sum(vl_peso_carga_bruta) FILTER (WHERE id_atracacao IS NULL) AS weight_without_berthing "
                              f"FROM ({typed_sql(CARGO, 'cargo_lines')}) GROUP BY batch_year")
