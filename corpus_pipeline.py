"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote. The first four return rows
with the columns of `documents`, whatever their names; the last returns training
sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm import exact_dedup, language, mixing, packing, simhash
from quaylake.llm.text import WORD
from quaylake.operators.joins import without_keys
from quaylake.session import Workspace
from quaylake.sources.tables import read_table


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """Each row of `docs` whole in `own`, beside its doc_id and text and a number in
    `line`. Written once, so decisions on single rows hold even where a document
    occurs twice. Other columns of `docs` may have any name: they are only in `own`."""
    stored = Workspace(docs.sparkSession, label).store(
        docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("line")), "numbered")
    return stored.select("own", "line", "own.doc_id", "own.text")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows in `own` without those whose `line` is in `dropped`; only the dropped
    numbers travel, and texts stay where they lie while those are few."""
    return without_keys(docs.select("own", "line"), dropped, "line", dropped.count()).select("own.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter stay, if the corpus knows any language. Text in a
    language that it does not know is taken for one that it knows, and stays too.
    NULL and empty texts go; repeated rows are judged alike; an empty table stays empty."""
    # Columns have plain numbers meanwhile, so none can clash with those of the labels.
    numbers = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    found = language.labelled(docs.toDF(*numbers.values()), language.learn(docs), numbers["text"])
    return found.where(F.col("score") > 0).select(*[F.col(number).alias(name) for name, number in numbers.items()])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text stays, also of NULL and empty
    texts and of wholly repeated rows. An empty table stays empty."""
    rows = numbered(docs, "pipeline-copies")
    found = exact_dedup.exact_duplicates(rows, row_col="line")
    dropped = Workspace(spark, "pipeline-copies").store(
        found.where("not kept").select(F.col("row").alias("line")), "dropped")
    return without_rows(rows, dropped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays; texts without words, NULL
    ones too, are a group. An empty table stays empty."""
    rows = numbered(docs, "pipeline-near-copies")
    found = simhash.near_duplicates(rows, row_col="line")
    dropped = Workspace(spark, "pipeline-near-copies").store(
        found.where("not kept").select(F.col("row").alias("line")), "dropped")
    return without_rows(rows, dropped)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated as the target weights of their sources ask. Texts stay where
    they lie; rows that are equal in doc_id, source and text are repeated alike. A NULL
    source is one of its own; an empty table stays empty."""
    sizes = Workspace(spark, "pipeline-mix").store(mixing.document_sizes(docs), "sizes")
    rows = docs.select(F.struct("*").alias("own"), "doc_id", mixing.text_print().alias("row"), "source")
    times = mixing.with_times(rows, *mixing.mix_plan(sizes), F.coalesce(F.col("own.text").rlike(WORD), F.lit(False)))
    return times.select("own", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as training sequences; NULL and empty texts and repeated rows
    have their place too. An empty table gives no sequence."""
    return packing.training_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table `documents`, each written and read again."""
    docs = read_table(spark, folder, "documents")
    space = Workspace(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        docs = space.store(stage(spark, docs, folder), f"stage-{i}")
    return STAGES[-1][1](spark, docs, folder)
