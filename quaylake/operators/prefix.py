"""Running totals within groups without putting a group in one task.

A window `partitionBy(group).orderBy(t)` sends a whole group to one task. For
groups that may hold a large share of the rows, the rows are instead range
partitioned on (group, t), so a hot group is cut into contiguous slices over
many partitions. Each (group, slice) gets a local running total (a bounded
window), each slice's total goes into a small table whose running totals give
the slice offsets, and the offset is added back to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import lookup_join, stored_small


def running_total(df: DataFrame, group: str, order: str, value: str, out: str,
                  n_slices: int | None = None) -> DataFrame:
    """`df` with `out` = sum of `value` over the rows of its group whose
    `order` is at most its own (rows with equal `order` must be pre-combined)."""
    spark = df.sparkSession
    if n_slices is None:
        n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n_slices, group, order)
              .withColumn("__slice", F.spark_partition_id())
              .transform(checkpointed))
    local_w = (Window.partitionBy(group, "__slice").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("__local", F.sum(value).over(local_w))
    totals = sliced.groupBy(group, "__slice").agg(F.sum(value).alias("__total"))
    before = (Window.partitionBy(group).orderBy("__slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(group, "__slice",
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    offsets, n = stored_small(offsets)
    joined = lookup_join(local, offsets, [group, "__slice"], small_rows=n, salt_source=order)
    return (joined.withColumn(out, F.col("__local") + F.col("__offset"))
            .drop("__slice", "__local", "__offset"))
