"""Running sums over a whole table in a global order, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Workspace


def prefix_sums(df: DataFrame, order: list[str], value: str, space: Workspace) -> DataFrame:
    """`df` with `before` (sum of `value` over all rows that come earlier in
    `order`) and `nth` (number of those rows, so 0 for the first).

    Rows are range partitioned, so each partition holds one contiguous slice
    of the order. The slices' totals are summed in a table with one row per
    partition, and every row adds its slice's offset to a running sum within
    the slice. `df` should have few columns: it is sampled, then written once.
    Columns of `df` must not be called slice, pos, before or nth."""
    sliced = space.store(df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
                         .select("*", F.spark_partition_id().alias("slice"),
                                 F.monotonically_increasing_id().alias("pos")), "sliced")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("slice").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
               .select("slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("slice_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slice_nth")))
    own = Window.partitionBy("slice").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sliced.withColumn("own_sum", F.sum(value).over(own)).withColumn("own_n", F.row_number().over(own))
            .join(F.broadcast(offsets), "slice")  # one row per partition
            .withColumn("before", F.col("slice_before") + F.col("own_sum") - F.col(value))
            .withColumn("nth", F.col("slice_nth") + F.col("own_n") - 1)
            .drop("slice", "pos", "own_sum", "own_n", "slice_before", "slice_nth"))
