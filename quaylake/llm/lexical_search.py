"""Ranked lexical search: the best documents for each query by weighted terms.

A document is a vector of term impacts and a query one of term weights; the score
is their inner product. Within a task, documents are ordered by the length of
their vectors and cut into buckets. A bucket whose longest vector cannot reach the
query's tenth best score so far ends the search (Cauchy-Schwarz). In the others,
the query's heaviest coordinates bound each document's score, and only those that
may still reach the ten best are scored exactly, in integers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table

# Queries (and letters in them) answered in one pass over the documents.
PASS_QUERIES, PASS_LETTERS = 10_000, 10_000_000
# Documents of a bucket, and the heaviest terms of a query that bound a score before the others are read.
BUCKET_DOCS, HEAVY_TERMS = 1_024, 4
# Room for rounding in the bounds.
SLACK = 1 + 1e-9
# ASCII letters count as small ones; other signs below 128, except digits, separate terms.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (number of all its terms) and, for those in `vocabulary`, their
    numbers and how often each occurs. Whole texts are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = [], []
            for text in batch["text"]:
                all_terms = terms(text.as_py())
                known = Counter(map(vocabulary.get, all_terms))
                known.pop(None, None)
                n.append(len(all_terms))
                found.append(known)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<long>")


def term_weight(n_docs: int, df: int) -> int:
    """A term's weight from the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


class Shard:
    """Documents as one sparse table of term impacts, row by row from the longest
    vector to the shortest. An impact grows with the term's count in the document,
    ever more slowly, and shrinks with the document's length."""

    def __init__(self, pdf: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        size = pdf["terms"].map(len).to_numpy()
        term, count = np.concatenate(pdf["terms"].to_list()), np.concatenate(pdf["counts"].to_list())
        # Python's integers, since 75 * length * documents may pass 64 bits.
        norm = np.array([25 + 75 * int(n) * n_docs // n_terms for n in pdf["n"]], np.int64)
        impact = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(norm, size))
        row = np.repeat(np.arange(len(pdf)), size)
        length = np.sqrt(np.bincount(row, (weights[term] * impact.astype(float)) ** 2, len(pdf)))
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # Entries by term, and within a term by place: a bucket's entries of a term lie together.
        by = np.lexsort((place[row], term))
        self.ids, self.length = pdf["doc_id"].to_numpy()[order], length[order]
        self.place, self.impact = place[row][by], impact[by]
        self.term_start = np.searchsorted(term[by], np.arange(len(weights) + 1))
        self.weights = weights

    def column(self, term: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Places from `low` to `high` that hold the term, and its impacts there."""
        a, b = self.term_start[term], self.term_start[term + 1]
        i, j = a + np.searchsorted(self.place[a:b], (low, high))
        return self.place[i:j] - low, self.impact[i:j]

    def best(self, query: np.ndarray, times: np.ndarray, k: int, ids: np.ndarray,
             scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and score of the k best documents for the terms of a query, which
        occur in it `times` often. `ids` and `scores` are the best ones of earlier
        shards. Scores are exact; those of 0 don't count."""
        heavy = np.argsort(-times * self.weights[query], kind="stable")
        query, times = query[heavy], times[heavy]
        full, light = np.sqrt((times.astype(float) ** 2).sum()), np.sqrt((times[HEAVY_TERMS:].astype(float) ** 2).sum())
        for low in range(0, len(self.ids), BUCKET_DOCS):
            least = scores[-1] if len(scores) == k else 1
            if full * self.length[low] * SLACK < least:
                break
            high = min(low + BUCKET_DOCS, len(self.ids))
            score, spent = np.zeros(high - low, np.int64), np.zeros(high - low)
            for t, n in zip(query[:HEAVY_TERMS], times):
                at, impact = self.column(t, low, high)
                score[at] += n * self.weights[t] * impact
                spent[at] += (self.weights[t] * impact.astype(float)) ** 2
            # What the other coordinates can add, from what is left of the vector's length.
            rest = light * np.sqrt(np.maximum(self.length[low:high] ** 2 * SLACK - spent, 0))
            may = (score + rest) * SLACK >= least
            if not may.any():
                continue
            for t, n in zip(query[HEAVY_TERMS:], times[HEAVY_TERMS:]):
                at, impact = self.column(t, low, high)
                score[at] += n * self.weights[t] * impact
            at = np.flatnonzero(may & (score >= least))
            ids, scores = np.r_[ids, self.ids[low + at]], np.r_[scores, score[at]]
            top = np.lexsort((ids, -scores))
            top = top[np.sort(np.unique(ids[top], return_index=True)[1])[:k]]  # a repeated doc_id counts once
            ids, scores = ids[top], scores[top]
        return ids, scores


def search_pass(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int, space: Workspace) -> DataFrame:
    """item_id, doc_id and score of at least the k best documents for each of a
    bounded number of queries (item_id and terms)."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in queries for t in found}))}
    held = space.store(term_counts(docs, vocabulary), f"terms-{queries[0][0]}")
    n_docs, n_terms = held.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    df = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per known term
    weights = np.array([term_weight(n_docs, df[i]) if i in df else 0 for i in range(len(vocabulary))], np.int64)
    asked = [(q, *(np.array(x, np.int64) for x in zip(*Counter(vocabulary[t] for t in found).items())))
             for q, found in queries]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for pdf in batches:
            if len(pdf):
                shard = Shard(pdf, weights, n_docs, n_terms)
                found = [shard.best(own, times, k, *old) for (_, own, times), old in zip(asked, found)]
        yield pd.DataFrame({"item_id": np.repeat([q for q, _, _ in asked], [len(i) for i, _ in found]),
                            "doc_id": np.concatenate([i for i, _ in found]),
                            "score": np.concatenate([s for _, s in found])})

    return (held.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
            .mapInPandas(run, "item_id long, doc_id long, score long"))


def passes(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries with a term, a bounded number at a time."""
    held, letters = [], 0
    for item, text in queries.select("item_id", "text").where("item_id is not null").distinct().toLocalIterator():
        if found := terms(text):
            held.append((item, found))
            letters += len(text)
        if len(held) >= PASS_QUERIES or letters >= PASS_LETTERS:
            yield held
            held, letters = [], 0
    if held:
        yield held


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `k` documents of `docs`
    (doc_id, text) with the highest score above 0 for each of `queries` (item_id, text).

    Ties go to the smaller doc_id. All documents are read whole and searched; a
    large set of queries is answered in several passes. A NULL text has no terms
    and is never found, and a query without terms finds nothing; NULL ids take no
    part. Where a doc_id or an item_id has several texts, the best score counts.
    Empty tables give an empty result; other columns are not read."""
    spark, space = docs.sparkSession, Workspace(docs.sparkSession, "lexical-search")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for asked in passes(queries):
        found = found.unionByName(search_pass(docs, asked, k, space))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by its words."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
