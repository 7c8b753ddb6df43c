"""Per-field conversion results and their failure counts.

Each report is built from the bound raw fields of the landed text (see
`normalize.bind_fields`) in one pass with no shuffle, except the failure
report, which is one partial aggregate per batch year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import cast_double as to_double
from ..functions.convert import cast_int as to_int
from ..functions.convert import convert, parse_timestamp as to_timestamp
from ..sources import tables
from ..specs import BERTHING, CARGO, Dataset
from .normalize import DOUBLE_SQL, INT_SQL, TIMESTAMP_SQL, bind_fields, bound_fields_sql


def _long_fields(bound: DataFrame, ds: Dataset, kinds: set[str], with_dataset: bool) -> DataFrame:
    """One row per data line and field of the given kinds: field (raw header) and raw."""
    cols = [c for c in ds.columns if c.kind in kinds]
    pairs = F.array(*[F.struct(F.lit(c.raw).alias("field"), F.col(c.name).alias("raw")) for c in cols])
    lead = [F.lit(ds.name).alias("dataset")] if with_dataset else []
    return bound.select(*lead, "file_path", "line_no", F.inline(pairs))


def cast_int_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    parts = [_long_fields(bind_fields(lines, ds), ds, {"int"}, True)
             for lines, ds in ((berthing_lines, BERTHING), (cargo_lines, CARGO))]
    return parts[0].unionByName(parts[1]).withColumn("value", to_int(F.col("raw")))


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Integer fields of every landed data line converted to 32-bit integers."""
    return cast_int_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


LINES_TABLE = {BERTHING.name: "berthing_lines", CARGO.name: "cargo_lines"}


def _long_sql(ds: Dataset, kind: str, template: str, with_dataset: bool) -> str:
    cols = [c for c in ds.columns if c.kind == kind]
    lead = f"'{ds.name}' AS dataset, " if with_dataset else ""
    arms = " UNION ALL ".join(
        f"SELECT {lead}file_path, line_no, '{c.raw}' AS field, {c.name} AS raw FROM b" for c in cols)
    return (f"SELECT * FROM (WITH b AS ({bound_fields_sql(ds, LINES_TABLE[ds.name])}), "
            f"u AS ({arms}) SELECT *, {template.format(x='raw')} AS value FROM u)")


CAST_INT_SQL = (f"{_long_sql(BERTHING, 'int', INT_SQL, True)} UNION ALL "
                f"{_long_sql(CARGO, 'int', INT_SQL, True)}")


def cast_double_df(cargo_lines: DataFrame, decimal_mark: str = ".") -> DataFrame:
    bound = bind_fields(cargo_lines, CARGO)
    return bound.select("file_path", "line_no", F.col("vl_peso_carga_bruta").alias("raw"),
                        to_double(F.col("vl_peso_carga_bruta"), decimal_mark).alias("value"))


def cast_double(spark: SparkSession, folder: str, decimal_mark: str = ".") -> DataFrame:
    """Cargo gross weight converted to double ('.' decimal mark by default)."""
    return cast_double_df(tables.cargo_lines(spark, folder), decimal_mark)


CAST_DOUBLE_SQL = (f"WITH b AS ({bound_fields_sql(CARGO, 'cargo_lines')}) "
                   f"SELECT file_path, line_no, vl_peso_carga_bruta AS raw, "
                   f"{DOUBLE_SQL.format(x='vl_peso_carga_bruta')} AS value FROM b")


def parse_timestamp_df(berthing_lines: DataFrame) -> DataFrame:
    bound = bind_fields(berthing_lines, BERTHING)
    return (_long_fields(bound, BERTHING, {"timestamp"}, False)
            .withColumn("value", to_timestamp(F.col("raw"))))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Berthing, arrival and unberthing times parsed as wall-clock timestamps."""
    return parse_timestamp_df(tables.berthing_lines(spark, folder))


PARSE_TIMESTAMP_SQL = _long_sql(BERTHING, "timestamp", TIMESTAMP_SQL, False)


def _failure_counts(bound: DataFrame, ds: Dataset) -> DataFrame:
    cols = ds.typed_columns
    aggs = []
    for c in cols:
        raw = F.col(c.name)
        aggs.append(F.count(raw).alias(f"r_{c.name}"))
        aggs.append(F.count(F.when(raw.isNotNull() & convert(raw, c.kind).isNull(), 1)).alias(f"f_{c.name}"))
    wide = bound.groupBy("batch_year").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c.name).alias("column"), F.col(f"r_{c.name}").alias("n_raw"),
                               F.col(f"f_{c.name}").alias("n_failed")) for c in cols])
    return wide.select(F.lit(ds.name).alias("dataset"), "batch_year", F.inline(pairs))


def cast_failure_report_df(berthing_lines: DataFrame, cargo_lines: DataFrame) -> DataFrame:
    return (_failure_counts(bind_fields(berthing_lines, BERTHING), BERTHING)
            .unionByName(_failure_counts(bind_fields(cargo_lines, CARGO), CARGO)))


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, batch year and typed column: non-empty raw values and failed conversions."""
    return cast_failure_report_df(tables.berthing_lines(spark, folder), tables.cargo_lines(spark, folder))


def _failure_sql(ds: Dataset, lines_table: str) -> str:
    templates = {"int": INT_SQL, "double": DOUBLE_SQL, "timestamp": TIMESTAMP_SQL}
    arms = " UNION ALL ".join(
        f"SELECT '{ds.name}' AS dataset, batch_year, '{c.name}' AS \"column\", "
        f"count({c.name}) AS n_raw, "
        f"count(*) FILTER (WHERE {c.name} IS NOT NULL AND ({templates[c.kind].format(x=c.name)}) IS NULL) AS n_failed "
        f"FROM b GROUP BY batch_year"
        for c in ds.typed_columns)
    return f"SELECT * FROM (WITH b AS ({bound_fields_sql(ds, lines_table)}) {arms})"


CAST_FAILURE_REPORT_SQL = (f"{_failure_sql(BERTHING, 'berthing_lines')} UNION ALL "
                           f"{_failure_sql(CARGO, 'cargo_lines')}")
