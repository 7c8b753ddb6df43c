"""Text rules shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """`text` with every run of white space replaced by one space; NULL is empty.
    Lone spaces are left as they are, so ordinary text is scanned, not rebuilt."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def utf8_bytes(text: Column) -> Column:
    """Length of `text` in UTF-8 bytes as bigint; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def word_count(text: Column) -> Column:
    """Number of white-space separated words as bigint; NULL has none."""
    spaced = F.trim(single_spaced(text))
    return F.when(spaced == "", F.lit(0)).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def row_number(column: str | None = None) -> Column:
    """`row`, a number that tells repeated rows apart: the given column, or a
    new one. New numbers hold only for a table that is stored right away."""
    return (F.col(column) if column else F.monotonically_increasing_id()).alias("row")
