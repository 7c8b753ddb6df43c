"""Time arithmetic on wall-clock (timestamp_ntz) values that never consults
the session time zone: differences go through the NTZ interval."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds (double); negative when end precedes start."""
    iv = end - start
    return (F.extract(F.lit("DAY"), iv).cast("bigint") * 86400 + F.extract(F.lit("HOUR"), iv) * 3600
            + F.extract(F.lit("MINUTE"), iv) * 60 + F.extract(F.lit("SECOND"), iv)).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 3600.0
