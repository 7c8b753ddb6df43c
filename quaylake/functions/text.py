"""Line cleaning and `;`-separated field splitting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a `;`-separated line, with the `;` before it: either a
# double-quoted part, in which a doubled quote stands for one quote and `;`
# is literal (text after its closing quote stays in the field), or unquoted
# text. The line is matched with one `;` put in
# front, so every match consumes its separator and none is empty. The
# quantifiers never give back what they took, so long fields need no stack.
FIELD_PATTERN = r';("(?:[^"]|"")*+"[^;]*+|[^;]*+)'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark."""
    return F.regexp_replace(line, "^\\ufeff", "")


def raw_fields(line: Column) -> Column:
    """array<string> of the line's fields as written, quotes included.

    A line without a double quote splits exactly like a plain split on every
    ';', which is several times cheaper than the quote-aware pattern, so the
    pattern runs only on lines that contain a quote."""
    quoted = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted) \
        .otherwise(F.split(line, ";", -1))


def unquote(field: Column) -> Column:
    """Field value: enclosing quotes removed, doubled quotes undone, and an
    empty field or `""` turned into NULL. Other text is kept exactly."""
    quoted = r'^"([\s\S]*)"\z'
    value = F.when(field.rlike(quoted),
                   F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
                   ).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(line: Column) -> Column:
    """array<string> of field values (NULL for empty fields). Only fields of a line
    with a double quote are looked at for quotes."""
    plain = F.transform(F.split(line, ";", -1), lambda f: F.nullif(f, F.lit("")))
    return F.when(line.contains('"'), F.transform(raw_fields(line), unquote)).otherwise(plain)


def header_names(header_line: Column) -> Column:
    """array<string> of header names: BOM and CR removed, split on `;` outside
    quotes, quotes removed; empty names stay empty strings."""
    return F.transform(raw_fields(strip_cr(strip_bom(header_line))),
                       lambda f: F.coalesce(unquote(f), F.lit("")))
