"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards at random. Each shard has a navigable
small-world graph of its own, stored as flat arrays; all shards are searched,
and their results are merged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from . import hnsw

# Vectors of a shard, and queries searched together in one.
SHARD_VECTORS, QUERY_BLOCK = 5_000, 4_096
# Queries whose candidates are scored at once, which bounds a task's memory.
SCORED = 256


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector of the rows whose vector has only finite components and is not zero."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).alias("vec_id"), v.alias("vector")))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows in double precision, summed in order of the
    components, so equal vectors always get equal scores."""
    return (a.astype(float).T * b.astype(float).T).sum(axis=0) if len(a) else np.zeros(0)


def shard_graphs(vectors: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard: the graph of its distinct vectors as flat arrays, and
    the ids of each. For the graph, vectors are scaled so that squares can't
    overflow, and get one more component that makes all of them as long as the
    shard's longest one; the nearest vector to a query (whose extra component
    is 0) is then the one with the largest inner product."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id", ignore_index=True)
        distinct, which = np.unique(np.stack(pdf["vector"]).astype(np.float64), axis=0, return_inverse=True)
        scaled = distinct / np.abs(distinct).max()
        squares = (scaled**2).sum(1)
        graph = hnsw.build(np.c_[scaled, np.sqrt(squares.max() - squares)])
        by = np.argsort(which.ravel(), kind="stable")
        return pd.DataFrame({
            "shard": pdf["shard"].iloc[:1], "vectors": [distinct.tobytes()],
            "nodes": [graph.order.astype(np.int64).tobytes()],
            "links": [[x.astype(np.int32).tobytes() for x in graph.layers]],
            "ids": [pdf["vec_id"].to_numpy(np.int64)[by].tobytes()],
            "copies": [np.bincount(which.ravel(), minlength=len(distinct)).astype(np.int64).tobytes()]})

    return (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards)).cast("int"))
            .groupBy("shard").applyInPandas(run, "shard int, vectors binary, nodes binary, links array<binary>, "
                                                 "ids binary, copies binary"))


def search_shard(index: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of one shard for each query, without the query's own."""
    dim = queries.shape[1]
    vectors = np.frombuffer(index["vectors"]).reshape(-1, dim)
    nodes = np.frombuffer(index["nodes"], np.int64)
    graph = hnsw.Graph(nodes, vectors[nodes] / np.abs(vectors).max(),
                       [np.frombuffer(x, np.int32).reshape(-1, hnsw.LINKS * (1 if i else 2))
                        for i, x in enumerate(index["links"])])
    ids, copies = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["copies"], np.int64)
    first = np.cumsum(copies) - copies
    found = hnsw.search(graph, queries / np.abs(queries).max(1, keepdims=True), max(hnsw.SEARCH_BEAM, 2 * k),
                        hnsw.by_product)
    row, col = np.nonzero(found >= 0)
    node = found[row, col]
    # Of equal vectors the k + 1 smallest ids are enough: one may be the query's own.
    n = np.minimum(copies[node], k + 1)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    score = np.repeat(exact_products(queries[row], vectors[node]), n)
    row, vec = np.repeat(row, n), ids[np.repeat(first[node], n) + place]
    other = vec != query_ids[row]
    row, vec, score = row[other], vec[other], score[other]
    by = np.lexsort((vec, -score, row))
    row, vec, score = row[by], vec[by], score[by]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    best = rank < k
    return pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": vec[best], "score": score[best]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` rows of `vectors`
    with the largest inner product found for each row of `queries` (both vec_id,
    vector, as `usable` returns them, all of one length).

    Ties go to the smaller vec_id; a row with the query's own vec_id is no
    candidate. With fewer than `k` candidates all are returned; without
    vectors or queries, nothing. Queries meet each shard in blocks, so a task
    holds one shard and one block. Wholly repeated rows count once."""
    space = Workspace(vectors.sparkSession, "neighbours")
    vectors, queries = space.store(vectors.distinct(), "vectors"), queries.distinct()
    n_shards, n_blocks = -(-vectors.count() // shard_vectors) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    index = space.store(shard_graphs(vectors, n_shards), "graphs")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n_blocks)).cast("int")
    asked = queries.select("vec_id", "vector", block.alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def search(q: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, rows = q["vec_id"].to_numpy(), np.stack(q["vector"]).astype(float)
        return pd.concat([search_shard(shard.iloc[0], ids[i:i + SCORED], rows[i:i + SCORED], k)
                          for i in range(0, len(q), SCORED)])

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
