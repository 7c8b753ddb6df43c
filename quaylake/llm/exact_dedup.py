"""Exact duplicates of texts, delivery by delivery.

Texts stored earlier form a snapshot that never changes: one row per distinct
text, dealt into buckets by digest, with a static binary-fuse filter for each
bucket. A new delivery is first grouped by itself. The digest of each of its
distinct texts is then screened by the filter of its bucket; only positives
are joined with the exact bucket, where whole digests and then the texts'
bytes are compared. Copies never travel: a text with many copies is summed up
where it lies, before any shuffle."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_group_totals, only_keys
from ..session import Workspace
from ..sources.tables import read_table
from . import fuse_filter
from .text import row_number, single_spaced

# Distinct texts per bucket of a snapshot, and so per filter.
BUCKET_TEXTS = 100_000


def text_prints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """doc_id, row (a number that tells repeated rows apart) and the SHA-256 of
    the text in single-spaced form; a NULL text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), row_number(row_col),
                       F.unhex(F.sha2(single_spaced(F.col(text_col)).cast("binary"), 256)).alias("digest"))


def text_groups(prints: DataFrame) -> DataFrame:
    """One row per distinct digest: its first document and its number of rows."""
    return (prints.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"),
                                         F.count(F.lit(1)).alias("n"))
            .withColumn("key", F.xxhash64("digest")))


def with_bucket(groups: DataFrame, n_buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod("key", F.lit(n_buckets)).cast("int"))


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """bucket, filter: a static filter over the keys of every bucket."""
    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": pdf["bucket"].iloc[:1], "filter": [fuse_filter.build(pdf["key"].to_numpy())]})

    return snapshot.select("bucket", "key").groupBy("bucket").applyInPandas(one, "bucket int, filter binary")


def screened(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """`batch` with `maybe`: false means that the snapshot surely lacks the text."""
    def one(pdf: pd.DataFrame, fil: pd.DataFrame) -> pd.DataFrame:
        hit = fuse_filter.contains(fil["filter"].iloc[0], pdf["key"].to_numpy()) if len(fil) and len(pdf) else False
        return pdf.assign(maybe=hit)

    keys = batch.select("bucket", "key", "digest")
    return (keys.groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(one, "bucket int, key long, digest binary, maybe boolean"))


def same_bytes(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of `pairs` (old_id, new_id, digest) whose two documents hold the
    same bytes in single-spaced form."""
    sides = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id")).distinct()
    ids = sides.select("doc_id").distinct()
    texts = only_keys(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), ids, "doc_id",
                      ids.count())
    text = single_spaced(F.col("text"))
    texts = texts.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    kept = (sides.join(texts, ["doc_id", "digest"]).groupBy("digest")
            .agg((F.min("text") == F.max("text")).alias("same")).where("same"))
    return pairs.join(kept.select("digest"), "digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     row_col: str | None = None, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Every row of `docs` with the document that stays in its place.

    The half of the rows with the smaller ids is taken as the stored snapshot and
    the other half as the new delivery. Texts are equal when they match after
    every run of white space becomes one space; NULL counts as empty. Of
    equal texts the smallest `doc_id` stays; of wholly repeated rows, one.
    An empty table gives an empty result. Result: doc_id, row, keep_id,
    group_size, kept, text_sha256; other columns of `docs` are not read. `row`
    is taken from `row_col` if the rows are numbered already."""
    space = Workspace(docs.sparkSession, "exact-dedup")
    prints = space.store(text_prints(docs, id_col, text_col, row_col), "prints")
    cut = prints.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    prints = prints.withColumn("stored", F.coalesce(F.col("doc_id") <= cut, F.lit(True)))

    old = space.store(text_groups(prints.where("stored")), "old-groups")
    fresh = space.store(text_groups(prints.where("not stored")), "fresh-groups")
    n_buckets = -(-max(old.count(), fresh.count()) // bucket_texts) or 1
    snapshot = space.store(with_bucket(old, n_buckets), "snapshot")
    filters = space.store(snapshot_filters(snapshot), "filters")

    new = with_bucket(fresh, n_buckets)
    positives = screened(new, filters).where("maybe").select("bucket", "key", "digest")
    exact = snapshot.select("bucket", "key", "digest", F.col("first").alias("old_first"), F.col("n").alias("old_n"))
    found = space.store(positives.join(exact, ["bucket", "key", "digest"])
                        .join(new.select("digest", F.col("first").alias("new_first"), F.col("n").alias("new_n")),
                              "digest"), "found")
    pairs = found.select("digest", F.col("old_first.doc_id").alias("old_id"), F.col("new_first.doc_id").alias("new_id"))
    both = found.join(same_bytes(pairs, docs, id_col, text_col).select("digest"), "digest")
    both = space.store(both.select("digest", F.least("old_first", "new_first").alias("keep"),
                                   (F.col("old_n") + F.col("new_n")).alias("size")), "shared")

    def settled(groups: DataFrame, stored: bool) -> DataFrame:
        return (groups.select("digest", "first", "n").join(both, "digest", "left")
                .select("digest", F.lit(stored).alias("stored"), F.coalesce("keep", "first").alias("keep"),
                        F.coalesce("size", "n").alias("size"), "n"))

    groups = space.store(settled(old, True).unionByName(settled(new, False)), "groups")
    joined = join_group_totals(prints, groups, ["digest", "stored"], "n")
    return joined.select("doc_id", "row", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                         (F.struct("doc_id", "row") == F.col("keep")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first document with the same text and whether it stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row")
