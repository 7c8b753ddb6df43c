"""A fixed split of documents into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """About `most` rows at random but repeatably, or all if there are fewer."""
    n = docs.count()
    if n <= most:
        return docs
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / n))


def sampled_by(docs: DataFrame, group: str, most: int, least: int) -> DataFrame:
    """About `most` rows at random but repeatably, or all if there are fewer, with
    rows of every value of `group`: each gives equally many, and those that have
    fewer give all. A value's bound never falls below `least`, so many values
    together may give more than `most`. Rows equal in all columns count once;
    `group` holds no NULL."""
    place = F.xxhash64(*sorted(docs.columns)).bitwiseAND(F.lit((1 << 53) - 1))
    totals = docs.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).collect()
    left, bound = most, least
    for i, n in enumerate(sorted(r["n"] for r in totals)):
        bound = max(least, left // (len(totals) - i))
        left -= min(n, bound)
    # The row with the first place is always taken, so no value is missed by chance.
    limits = [(r[group], max(r["first"], int(min(1.0, bound / r["n"]) * (1 << 53)))) for r in totals]
    limits = docs.sparkSession.createDataFrame(limits, f"{group} string, last long")
    return docs.join(F.broadcast(limits), group).where(place <= F.col("last")).select(docs.columns).distinct()
