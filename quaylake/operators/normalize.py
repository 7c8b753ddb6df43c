"""Landed `;`-separated text to typed rows (the text scan and projection).

Input is a lines table: one row per landed text line with `file_path`,
`batch_year`, `line_no` (1-based within the file) and `line`. Each file binds
its fields to columns through its own header, so files with another column
order or extra columns give the same rows.

Plan: a partial aggregate over (file_path, batch_year, line_no) finds each
file's header line number without reading the text; the header lines are
then read with a pushed-down `line_no` filter. The header table (one row per
file) is checked for missing required names, stored as a checkpoint, and
joined back to the data lines through `lookup_join` (a broadcast under a row
limit, a salted shuffle beyond it), so a file holding most of the lines is
never handled by one task. Everything else is one projection of built-in
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import convert
from ..functions.text import header_names, split_fields, strip_bom, strip_cr
from ..session import checkpointed
from ..sources import tables
from ..specs import BERTHING, CARGO, Dataset
from .joins import lookup_join


def _idx(name: str) -> str:
    return f"__idx_{name}"


@dataclass(frozen=True)
class LandedFiles:
    """The header table of a set of landed files (one row per file), its row
    count and the batch years the files belong to."""
    headers: DataFrame
    n_files: int
    years: tuple[int, ...]


def _file_table(lines: DataFrame) -> tuple[DataFrame, int, int, tuple[int, ...]]:
    """One row per file (file_path, batch_year, header_no) from a partial
    aggregate that reads only file_path, batch_year and line_no, stored once;
    with one more job over that small table: the number of files, the highest
    header line_no and the batch years."""
    first = checkpointed(lines.groupBy("file_path")
                         .agg(F.max("batch_year").alias("batch_year"), F.min("line_no").alias("header_no")))
    stats = first.agg(F.count(F.lit(1)).alias("n"), F.max("header_no").alias("last"),
                      F.array_sort(F.collect_set("batch_year")).alias("years")).first()
    return first, stats["n"], stats["last"] if stats["last"] is not None else 0, tuple(stats["years"])


def file_headers(lines: DataFrame, ds: Dataset, check: bool = True,
                 files: tuple[DataFrame, int, int, tuple[int, ...]] | None = None) -> DataFrame:
    """One row per landed file: file_path, batch_year, header_no, names
    (header fields, split outside quotes and unquoted), plain_names (the
    header split on every ';'), missing (required raw headers absent, in required
    order) and one `__idx_<column>` per spec column, the 1-based field
    position (0 if absent).

    The file table never reads the line text. The header lines are then read
    with the filter `line_no <= highest header line_no`, which Parquet
    row-group statistics turn into skipped row groups, and matched to their
    files through `lookup_join`.

    With `check`, a file lacking a required header fails the job with a
    message naming the file and the header."""
    first, n_files, last_header, _ = files if files is not None else _file_table(lines)
    candidates = lines.where(F.col("line_no") <= F.lit(last_header))
    header_rows = lookup_join(candidates.select("file_path", "line_no", F.col("line").alias("header_line")),
                              first.withColumnRenamed("header_no", "line_no"), ["file_path", "line_no"],
                              small_rows=n_files, salt_source="line_no")
    # Copies of a header line (same file and line_no) count once.
    header_rows = header_rows.dropDuplicates(["file_path"])
    names = header_names(F.col("header_line"))
    required = F.array(*[F.lit(c.raw) for c in ds.columns])
    plain = F.split(strip_cr(strip_bom(F.col("header_line"))), ";", -1)
    out = (header_rows.select("file_path", "batch_year", F.col("line_no").alias("header_no"), names.alias("names"),
                              plain.alias("plain_names"))
           .withColumn("missing", F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))))
    if check:
        out = out.withColumn(
            "missing",
            F.when(F.size("missing") > 0,
                   F.raise_error(F.concat(F.lit("landed file "), F.col("file_path"),
                                          F.lit(" lacks required header "),
                                          F.array_join("missing", ", "))))
            .otherwise(F.col("missing")).cast("array<string>"))
    return out.select("file_path", "batch_year", "header_no", "names", "plain_names", "missing",
                      *[F.array_position("names", c.raw).cast("int").alias(_idx(c.name))
                        for c in ds.columns])


def stored_headers(lines: DataFrame, ds: Dataset) -> LandedFiles:
    """The checked header table, stored as a checkpoint so that it is
    computed once, with the number of files and their batch years."""
    files = _file_table(lines)
    headers = file_headers(lines, ds, files=files).transform(checkpointed)
    return LandedFiles(headers, files[1], files[3])


def bind_fields(lines: DataFrame, ds: Dataset, files: LandedFiles | None = None) -> DataFrame:
    """Data lines with their raw field values bound by header name.

    Output: file_path, batch_year, line_no and one string column per spec
    column (NULL for an empty field, `""` or a missing trailing field). The
    header and empty lines are left out; repeated lines stay repeated.
    `files` is the result of `stored_headers` when already computed."""
    files = files if files is not None else stored_headers(lines, ds)
    headers, n_files = files.headers, files.n_files
    body = (lines.select("file_path", "batch_year", "line_no",
                         strip_cr(F.col("line")).alias("__text"))
            .where(F.col("__text") != ""))
    joined = lookup_join(body, headers.select("file_path", "header_no",
                                              *[_idx(c.name) for c in ds.columns]),
                         "file_path", small_rows=n_files, salt_source="line_no")
    data = (joined.where(F.col("line_no") > F.col("header_no"))
            .select("file_path", "batch_year", "line_no",
                    split_fields(F.col("__text")).alias("__fields"),
                    *[_idx(c.name) for c in ds.columns]))

    def field(c) -> Column:
        i = F.col(_idx(c.name))
        return F.when(i > 0, F.try_element_at("__fields", i)).alias(c.name)

    return data.select("file_path", "batch_year", "line_no", *[field(c) for c in ds.columns])


def typed(bound: DataFrame, ds: Dataset, decimal_mark: str = ".",
          keep: tuple[str, ...] = ("batch_year",), on_error: str = "null") -> DataFrame:
    """Typed spec columns from bound raw fields, after the columns in `keep`.
    Text that does not convert becomes NULL, or fails the job with
    on_error='fail'."""
    cols = [convert(F.col(c.name), c.kind, decimal_mark, on_error).alias(c.name) for c in ds.columns]
    return bound.select(*keep, *cols)


def normalize(lines: DataFrame, ds: Dataset, decimal_mark: str = ".", on_error: str = "null") -> DataFrame:
    """batch_year plus the typed spec columns, one row per data line."""
    return typed(bind_fields(lines, ds), ds, decimal_mark, on_error=on_error)


def berthing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(tables.berthing_lines(spark, folder), BERTHING)


def cargo_rows(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(tables.cargo_lines(spark, folder), CARGO)


def berthing_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every berthing data line of the landed text as 20 typed columns plus
    its batch_year."""
    return berthing_rows(spark, folder)


def cargo_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every cargo data line of the landed text as 11 typed columns plus its
    batch_year; gross weight uses '.' as the decimal mark."""
    return cargo_rows(spark, folder)


# ------------------------------------------------------------------ DuckDB SQL
# The same text rules stated in DuckDB SQL, used to cross-check the Spark
# jobs: fields split on ';' outside quotes, quotes removed, doubled quotes
# undone, empty and "" as NULL, bound to columns through each file's header.

_FIELD_RE = r';("(?:[^"]|"")*"[^;]*|[^;]*)'
_UNQUOTE = (r"""nullif(CASE WHEN regexp_matches(f, '^"[\s\S]*"$') """
            r"""THEN replace(regexp_extract(f, '^"([\s\S]*)"$', 1), '""', '"') ELSE f END, '')""")


def bound_fields_sql(ds: Dataset, lines_table: str) -> str:
    """DuckDB query: file_path, batch_year, line_no and the raw text of every
    spec column (NULL when empty) for each data line of `lines_table`."""
    cols = ",\n       ".join(
        f"CASE WHEN list_position(names, '{c.raw}') > 0 "
        f"THEN fields[list_position(names, '{c.raw}')] END AS {c.name}"
        for c in ds.columns)
    return f"""
WITH l AS (
  SELECT file_path, batch_year, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM {lines_table}),
h AS (
  SELECT file_path, min(line_no) AS hno, arg_min(text, line_no) AS htext FROM l GROUP BY file_path),
hn AS (
  SELECT file_path, hno,
         list_transform(regexp_extract_all(
             ';' || CASE WHEN starts_with(htext, chr(65279)) THEN htext[2:] ELSE htext END,
             '{_FIELD_RE}', 1), lambda f: coalesce({_UNQUOTE}, '')) AS names
  FROM h),
d AS (
  SELECT l.file_path, l.batch_year, l.line_no, hn.names,
         list_transform(regexp_extract_all(';' || l.text, '{_FIELD_RE}', 1), lambda f: {_UNQUOTE}) AS fields
  FROM l JOIN hn ON l.file_path = hn.file_path
  WHERE l.line_no > hn.hno AND l.text <> '')
SELECT file_path, batch_year, line_no,
       {cols}
FROM d"""


INT_SQL = (r"CASE WHEN regexp_matches(trim({x}, ' '), '^[+-]?\d+(\.\d*)?$') "
           r"THEN TRY_CAST(regexp_extract(trim({x}, ' '), '^([+-]?\d+)', 1) AS INTEGER) END")
DOUBLE_SQL = (r"CASE WHEN regexp_matches(trim({x}, ' '), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') "
              r"THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END")
TIMESTAMP_SQL = (r"CASE WHEN regexp_matches({x}, '^\d{{2}}/\d{{2}}/\d{{4}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') "
                 r"THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S') END")


def convert_sql(kind: str, x: str) -> str:
    if kind == "int":
        return INT_SQL.format(x=x)
    if kind == "double":
        return DOUBLE_SQL.format(x=x)
    if kind == "timestamp":
        return TIMESTAMP_SQL.format(x=x)
    return x


def typed_sql(ds: Dataset, lines_table: str, keep: str = "batch_year") -> str:
    cols = ", ".join(f"{convert_sql(c.kind, c.name)} AS {c.name}" for c in ds.columns)
    return f"SELECT {keep}, {cols} FROM ({bound_fields_sql(ds, lines_table)})"


BERTHING_NORMALIZE_SQL = typed_sql(BERTHING, "berthing_lines")
CARGO_NORMALIZE_SQL = typed_sql(CARGO, "cargo_lines")
