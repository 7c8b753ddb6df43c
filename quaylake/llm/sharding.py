"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from .prefix_sums import prefix_sums
from .text import utf8_bytes

# Bytes that a record takes besides its text (its length field).
RECORD_OVERHEAD = 8


def byte_shards(rows: DataFrame, n_shards: int, order: list[str], size: str = "size") -> DataFrame:
    """`rows` with `shard` (0 to n_shards - 1) and `slot` (place within the
    shard, from 0).

    All rows are laid end to end in `order`; shard boundaries are the points
    that divide the total into n_shards equal parts, and a row belongs to the
    part that holds its middle byte. Shards are contiguous and differ from
    the target by less than the longest row. `size` must be a positive number
    without NULLs. Rows with equal `order` follow each other in any order.
    An empty table gives an empty result."""
    space = Workspace(rows.sparkSession, "byte-shards")
    laid = space.store(prefix_sums(rows, order, size, space), "laid")
    total = laid.agg(F.sum(size)).first()[0] or 1
    middle = (F.col("before") * 2 + F.col(size)).cast("decimal(38,0)")
    shard = F.least(F.floor(middle * n_shards / (2 * total)), F.lit(n_shards - 1)).cast("int")
    cut = laid.withColumn("shard", shard)
    starts = cut.groupBy("shard").agg(F.min("nth").alias("shard_start"))
    return (cut.join(F.broadcast(starts), "shard")  # one row per shard
            .withColumn("slot", F.col("nth") - F.col("shard_start"))
            .drop("before", "nth", "shard_start"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, in order of doc_id; a document
    takes the UTF-8 bytes of its text (NULL: none) and a length field."""
    sizes = Workspace(spark, "document-sizes").store(
        read_table(spark, folder, "documents").select(
            "doc_id", (utf8_bytes(F.col("text")) + RECORD_OVERHEAD).alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "sizes")
    return byte_shards(sizes, n_shards, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
