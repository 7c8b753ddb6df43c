"""Conversions of delivered text to typed values.

Results never depend on session settings (ANSI mode, time zone): each rule
is a regular-expression guard followed by a `try_` conversion, so bad text
becomes NULL instead of an error or a session-dependent value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, optionally '.' and more digits: the integer part.
INT_PATTERN = r"^([+-]?\d+)(\.\d*)?\z"
# Optional sign, digits with at most one '.' before, between or after them, optional exponent.
DOUBLE_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# dd/MM/yyyy HH:mm:ss with hour 00-23 and minute and second 00-59.
TIMESTAMP_PATTERN = r"^\d{2}/\d{2}/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def cast_int(raw: Column) -> Column:
    """32-bit integer: spaces trimmed, fraction truncated toward zero
    ('1.9' -> 1, '-2.5' -> -2, '7.' -> 7); anything else or out of range -> NULL."""
    digits = F.regexp_extract(_trim_spaces(raw), INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def cast_double(raw: Column, decimal_mark: str = ".") -> Column:
    """Double from plain decimal text; with decimal_mark=',' thousands dots are
    removed and the comma becomes the decimal point first."""
    text = _trim_spaces(raw)
    if decimal_mark == ",":
        text = F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")
    elif decimal_mark != ".":
        raise ValueError(f"unsupported decimal mark {decimal_mark!r}")
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_timestamp(raw: Column) -> Column:
    """Wall-clock timestamp_ntz from exactly `dd/MM/yyyy HH:mm:ss`; an impossible
    calendar date or any other form gives NULL, in any session time zone."""
    def part(start: int, length: int) -> Column:
        return F.substring(raw, start, length).try_cast("int")

    # Text of this form has every part at its place.
    return F.when(raw.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2)))


def convert(raw: Column, kind: str, decimal_mark: str = ".", on_error: str = "null") -> Column:
    """Typed value of a delivered field for a spec kind.

    on_error='null' (the default) turns text that does not convert into
    NULL; on_error='fail' stops the job instead, naming the text."""
    if kind == "int":
        value = cast_int(raw)
    elif kind == "double":
        value = cast_double(raw, decimal_mark)
    elif kind == "timestamp":
        value = parse_timestamp(raw)
    else:
        return raw
    if on_error == "null":
        return value
    if on_error != "fail":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    bad = raw.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert to {kind}: "), raw))).otherwise(value)
