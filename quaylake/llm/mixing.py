"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among sources by weight. A source whose share
exceeds its most epochs is clamped there, and the excess goes to the others by
weight, until no share is too large. Each source then repeats its documents:
all of them a whole number of times, and a seeded random part once more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from .prefix_sums import prefix_sums
from .text import word_count

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words of the mix, as a share of all words; most times that a source is repeated.
BUDGET, MAX_EPOCHS = 1.5, 2.0


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`sources` (one row per source) with `weight`: the given ones in turn, by
    code point order of the names, NULL last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (nth % len(weights) + 1).cast("int")))


def water_filling(sources: DataFrame, budget: float, max_epochs: float, space: Workspace) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`.

    Only two sums travel to the driver in each round, and every round clamps
    at least one more source. If the budget exceeds what all sources may give
    together, every source gives its most."""
    cap = F.col("source_size") * F.lit(max_epochs)
    now, i = space.store(sources.withColumn("clamped", F.lit(False)), "fill-0"), 0
    while True:
        taken, weight = now.agg(F.sum(F.when(F.col("clamped"), cap)),
                                F.sum(F.when(~F.col("clamped"), F.col("weight")))).first()
        level = max(budget - (taken or 0.0), 0.0) / weight if weight else 0.0
        over = ~F.col("clamped") & (F.col("weight") * F.lit(level) > cap)
        if now.where(over).isEmpty():
            return now.withColumn("target", F.when(F.col("clamped"), cap).otherwise(F.col("weight") * F.lit(level)))
        now, i = space.store(now.withColumn("clamped", F.col("clamped") | over), f"fill-{i + 1}"), i + 1


def mix_plan(sizes: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS,
             weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """What decides how often the mix takes a document of `sizes` (doc_id, row, source, size).

    The first table has source, source_size, target, `whole` (how often all documents
    are taken) and `last` (the last document, in shuffled order, that is taken once
    more). The second has lot and row of later documents that are taken once more.

    Documents are taken in order while they fit. A source that stays open by more
    than a hundredth of its target has a document about as long at its cut, so it
    has few documents for its size; only such sources go round again."""
    space = Workspace(sizes.sparkSession, "mixing")
    totals = space.store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals")
    words = totals.agg(F.sum("source_size")).first()[0] or 0
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = space.store(water_filling(cyclic_weights(totals, weights), budget * words, max_epochs, space)
                       .select("source", "source_size", "target", whole.alias("whole"),
                               (F.col("target") - whole * F.col("source_size")).alias("open")), "plan")
    order = ["source", "lot", "doc_id", "row"]
    rows = with_source(sizes.where("size > 0").withColumn("lot", lot()), plan.select("source", "target", "open")).select(
        *order, "size", "target", "open")
    rounds = []
    while True:
        # The sources follow each other in the global order, each with its documents shuffled.
        i = len(rounds)
        laid = space.store(prefix_sums(rows, order, "size", Workspace(sizes.sparkSession, f"mixing-{i}")).drop("nth"), f"laid-{i}")
        starts = laid.groupBy("source").agg(F.min("before").alias("first"))
        now = space.store(with_source(laid, starts).withColumn(
            "fits", F.col("before") - F.col("first") + F.col("size") <= F.col("open")), f"round-{i}")
        rounds.append(now.where("fits"))
        still = now.groupBy("source").agg((F.first("open") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0)))
                                          .alias("open"), F.first("target").alias("target"))
        rows = space.store(with_source(now.where("not fits").select(*order, "size"), still.where(F.col("open") > F.col("target") / 100))
                           .where(F.col("size") <= F.col("open")), f"rest-{i}")
        if rows.isEmpty():
            break
    last = rounds[0].groupBy("source").agg(F.max(F.struct("lot", "doc_id", "row")).alias("last"))
    more = rounds[0].limit(0).select("lot", "row")
    for later in rounds[1:]:
        more = more.unionByName(later.select("lot", "row"))
    plan = with_source(plan.drop("open"), last, "left")
    return space.store(plan, "sources"), space.store(more.distinct(), "more")


def lot(seed: int = 7) -> Column:
    """The place of a document in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "row")


def with_times(rows: DataFrame, plan: DataFrame, more: DataFrame, some: Column) -> DataFrame:
    """`rows` (doc_id, row, source and others) with source_size, target and `times`,
    how often the mix takes each; `some` tells whether it has words. Rows stay where
    they lie: only the plan travels."""
    joined = (with_source(rows.withColumn("lot", lot()), plan)
              .join(more.withColumn("later", F.lit(True)), ["lot", "row"], "left"))
    again = some & ((F.struct("lot", "doc_id", "row") <= F.col("last")) | F.col("later"))
    return (joined.withColumn("times", (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))
            .select(*rows.columns, "source_size", "target", "times"))


def mixed(sizes: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS,
          weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`sizes` (doc_id, row, source, size) with source_size, target and `times`,
    how often the mix takes the document.

    A source whose target is r times its size takes every document floor(r)
    times, and once more those that come first in a seeded random order until
    no other fits into the rest of the target. The order depends on doc_id and
    `row` alone, so reruns agree however the table is split; rows equal in both are
    taken alike. Documents without words are only ever taken floor(r) times, and not
    at all in a source without words. NULL is a source of its own. An empty
    table gives an empty result."""
    return with_times(sizes, *mix_plan(sizes, budget, max_epochs, weights), F.col("size") > 0)


def with_source(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """`rows` with the columns of their source. Up to a million sources are
    broadcast; beyond that the join may split large sources."""
    plan = plan.withColumnRenamed("source", "plan_source")
    if plan.count() <= 1_000_000:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), how).drop("plan_source")


def text_print() -> Column:
    """A number that tells different texts of a doc_id apart."""
    return F.xxhash64("source", "text")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, row (the text's number), source and size in words."""
    return docs.select("doc_id", text_print().alias("row"), "source", word_count(F.col("text")).alias("size"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    sizes = Workspace(spark, "mix-sizes").store(document_sizes(read_table(spark, folder, "documents")), "sizes")
    return mixed(sizes).select("doc_id", "size", "source_size", "target",
                               (F.col("size") * F.col("times")).alias("taken"))
