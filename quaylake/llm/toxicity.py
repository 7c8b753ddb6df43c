"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Clean labels are rare and biased, so none are used as negatives. A linear
classifier is trained on positive and unlabelled documents: the share of toxic
documents (the class prior) corrects the risk on unlabelled text, and the part
that stands for clean text is kept from going below zero, which is where such
estimators overfit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from .held_out import held_out, sampled

# Documents to learn from, and features of the classifier.
MOST_TOXIC, MOST_UNLABELLED, MOST_FEATURES = 5_000, 15_000, 4_096
# A word's beginnings of these lengths are features, besides the word itself.
STEMS = (4, 5, 6)
# Words whose weight a task remembers.
CACHED_WORDS = 1_000_000


def word_features(word: str) -> set[int]:
    """Hashes of the word, without signs around it, and of its beginnings."""
    word = word.strip(".,;:!?\"'()[]{}<>*#%&$|-_/")
    return {xxhash.xxh64_intdigest(x.encode("utf-8", "replace")) >> 1
            for x in {word + "$", *(word[:n] for n in STEMS if len(word) >= n)}} if word else set()


def document_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def feature_counts(sample: DataFrame) -> DataFrame:
    """feature, toxic, unlabelled: in how many documents of the sample each feature occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                seen[toxic].update(set().union(*map(word_features, document_words(text))))
            keys = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": np.array(keys, np.int64), "toxic": [seen[1][k] for k in keys],
                                "unlabelled": [seen[0][k] for k in keys]})

    return (sample.mapInPandas(run, "feature long, toxic long, unlabelled long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")))


def chosen_counts(sample: DataFrame, features: list[int]) -> pd.DataFrame:
    """doc, toxic and, in two arrays, the chosen features of every sampled document with their counts."""
    at = {f: i for i, f in enumerate(features)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [Counter(at[f] for w in document_words(t) for f in word_features(w) if f in at) for t in pdf["text"]]
            yield pd.DataFrame({"toxic": pdf["toxic"], "features": [list(c.keys()) for c in found],
                                "counts": [list(c.values()) for c in found]})

    return sample.mapInPandas(run, "toxic int, features array<int>, counts array<int>").toPandas()


def fit_risk(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, n_features: int, prior: float,
             steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias with the least corrected risk under the sigmoid loss.

    Risk = prior * loss of toxic documents as toxic + max(0, loss of unlabelled
    ones as clean - prior * loss of toxic ones as clean). While the second part
    is negative, steps go against it until it is not."""
    row = np.repeat(np.arange(len(docs)), [len(f) for f, _ in docs])
    col = np.concatenate([f for f, _ in docs]).astype(np.int64) if len(row) else row
    val = np.concatenate([c for _, c in docs]).astype(float) if len(row) else row.astype(float)
    p, u = toxic == 1, toxic == 0
    w, b = np.zeros(n_features), -1.0
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for t in range(1, steps + 1):
        z = np.bincount(row, val * w[col], len(docs)) + b
        s = 0.5 * (1 + np.tanh(z / 2))  # loss as clean; 1 - s is the loss as toxic
        slope = s * (1 - s)
        clean_risk = s[u].mean() - prior * s[p].mean()
        as_clean = np.where(u, slope / u.sum(), -prior * slope / p.sum())
        as_toxic = np.where(p, -prior * slope / p.sum(), 0.0)
        g = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        grad = np.r_[np.bincount(col, val * g[row], n_features) + decay * w, g.sum()]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, float], float]:
    """Weights by feature, and a bias, from `docs` (doc_id, text) and `labels` (doc_id, toxic).

    At most about MOST_TOXIC and MOST_UNLABELLED documents are learned from.
    Labels other than 1 only serve to measure the class prior. Without any
    toxic example the classifier calls everything clean."""
    space = Workspace(docs.sparkSession, "toxicity")
    labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled, n_toxic = labels.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n_toxic:
        return {}, -1.0
    toxic = docs.join(sampled(labels.where("toxic = 1"), MOST_TOXIC).select("doc_id"), "doc_id", "left_semi")
    sample = space.store(toxic.select("text", F.lit(1).alias("toxic")).unionByName(
        sampled(docs, MOST_UNLABELLED).select("text", F.lit(0).alias("toxic"))).repartition(16), "sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return {}, -1.0
    rate = (F.col("toxic") / sizes[1]) / ((F.col("unlabelled") + 0.5) / sizes[0])
    best = (feature_counts(sample).where((F.col("toxic") >= 3) & (rate >= 2))
            .orderBy((F.col("toxic") * F.log(rate)).desc(), "feature").limit(MOST_FEATURES))
    features = [r["feature"] for r in best.collect()]
    found = chosen_counts(sample, features)
    w, b = fit_risk(list(zip(found["features"], found["counts"])), found["toxic"].to_numpy(), len(features),
                    n_toxic / labelled)
    return dict(zip(features, w.tolist())), b


def scored(docs: DataFrame, weights: dict[int, float], bias: float) -> DataFrame:
    """doc_id, held_out and score of every row; whole texts are read. Empty and
    NULL texts get the score of a text without any known feature."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for pdf in batches:
            z = np.empty(len(pdf))
            for i, text in enumerate(pdf["text"]):
                words = document_words(text)
                for word in words.difference(known):
                    known[word] = sum(weights.get(f, 0.0) for f in word_features(word))
                z[i] = bias + sum(sorted(filter(None, map(known.__getitem__, words))))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "held_out": pdf["held_out"], "score": 0.5 * (1 + np.tanh(z / 2))})

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInPandas(
        run, "doc_id long, held_out boolean, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights, bias = learn(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return scored(docs, weights, bias).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
