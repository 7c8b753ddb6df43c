"""Lexical search against a plain ranking of all documents, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np

from quaylake.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folded(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    found = [(i, Counter(folded(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in found:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in folded(text) if t in c)
            scores.append((-s, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return out


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", 4)
    monkeypatch.setattr(lexical_search, "BUCKET_DOCS", 16)  # many buckets to prune
    r = np.random.default_rng(5)
    words = ["Port", "port", "berth", "É", "é", "ship_2", "x-y", "tide", "42"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(words[min(int(w), 68)] for w in r.exponential(12, r.integers(0, 80))) for _ in range(600)]
    texts += [None, "", "--", texts[0], texts[0], "port " * 5_000, "\x7fport\x00port"]
    docs = [(2**60 + i, t) for i, t in enumerate(texts)]
    queries = [(i, texts[7 * i]) for i in range(8)] + [(20, None), (21, "unheard of"), (22, "port port tide"), (23, "é É")]
    got = lexical_search.best_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 10)


def test_repeated_ids_count_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a c"), (None, "a"), (3, "d")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, queries, 2).collect()] == [(1, 1, 1), (1, 2, 2)]
    assert lexical_search.best_documents(docs.limit(0), queries).isEmpty()
    assert lexical_search.best_documents(docs, queries.limit(0)).isEmpty()
