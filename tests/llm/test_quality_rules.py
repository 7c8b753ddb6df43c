"""Quality counts and cutoffs against plain Python, on made-up texts."""

import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from quaylake.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "one two", "a a a a", "a b c a b c", "a b a b a", "x\n\nx\n y\nx \r\nx", "# & <é𝒳>   z",
             "to be or not to be or to be or not", "w " * 3_000, "\n".join(f"line {i % 7} ends" for i in range(500))]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame([(0, None), (1, 1), (1, 0)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judged_quality(docs, labels).collect()}
    for i, text in enumerate(texts):
        n, *rest, again = want = plain_counts(text)
        assert tuple(got[i])[1:6] == want
        assert got[i]["base_failed"] == (n < 50 or 2 * again > n) and got[i]["kept"] == (not got[i]["base_failed"])


@pytest.mark.parametrize("n,p", [(1, 0.5), (30, 0.01), (400, 0.01), (900, 0.2)])
def test_binomial_chance_is_exact(spark, n, p):
    got = spark.range(n + 1).select(quality_rules.chance_of_at_most(F.col("id"), F.lit(n).cast("long"), p)).collect()
    total = 0.0
    for k, (chance,) in enumerate(got):
        total += comb(n, k) * p**k * (1 - p)**(n - k)
        assert chance == pytest.approx(total if k < n * p else 1.0, rel=1e-7)


def test_cutoffs_need_enough_good_documents_of_the_stratum(spark):
    # 60 different words; bad documents have a symbol after each.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(59)), lambda i: F.concat(
        F.lit("word"), i, F.when(F.col("quality") == 0, F.lit("#")).otherwise(F.lit("")))), " ")
    docs = (spark.range(2_100).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2_000, "en").alias("lang"),
                                      (F.col("id") % 4 != 0).cast("int").alias("quality")).withColumn("text", text))
    got = quality_rules.judged_quality(docs, docs.select("doc_id", "quality")).join(docs, "doc_id")
    counts = {tuple(r)[:3]: r["count"] for r in got.groupBy("lang", "quality", "kept").count().collect()}
    assert counts == {("en", 1, True): 1_500, ("en", 0, False): 500, (None, 1, True): 75, (None, 0, True): 25}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.judged_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).isEmpty()
