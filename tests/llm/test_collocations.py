"""Phrases against plain counting, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quaylake.llm import collocations
from quaylake.operators import joins


def plain(rows, most_words, least, most):
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for m in range(1, most_words + 1):
                f[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, c in f.items():
        n, found = total[lang], {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= c[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in within:
                score, _, l, r = min((1000 * a * n // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


@pytest.mark.parametrize("slice_words,dense", [(10**6, 10**6), (300, 1), (2_000, 20)])
def test_phrases_equal_plain_counts(spark, monkeypatch, slice_words, dense):
    monkeypatch.setattr(collocations, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(collocations, "MERGED_WORDS", 2 * slice_words)
    monkeypatch.setattr(collocations, "DENSE_PAIRS", dense)
    monkeypatch.setattr(collocations, "TILE", 4)
    monkeypatch.setattr(collocations, "ROW_PAIRS", 50)
    r = np.random.default_rng(2)
    words = np.array(["The", "the", "port", "of", "call", "Été", "été", "tide", "a", "b."] + [f"w{i}" for i in range(30)])
    rows = [("en" if i % 3 else None, " ".join(words[np.minimum(r.exponential(5, r.integers(0, 40)).astype(int), 39)])
             + ", bill of\tlading  number  one now\n a a a a\r") for i in range(200)]
    rows += [("en", None), ("en", ""), (None, " .;!"), ("und", "the port of call " * 500), ("xx", "only once")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, slice_id int").repartition(3)
    got = collocations.collocations(docs, least=15, most=60)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 15, 60)


def test_parts_of_phrases_are_not_repeated(spark, monkeypatch):
    """However many phrases there are, none is copied to meet its longer ones."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    parts = spark.createDataFrame([(0, "en", "bill of", 9, [20], [12]), (1, "en", "of lading", 8, [12], [8])],
                                  "id long, lang string, phrase string, count long, lefts array<long>, rights array<long>")
    pairs = spark.createDataFrame([(5, 0, 1, 7)], "id long, a long, b long, count long")
    out = collocations.longer(pairs, parts)
    assert [tuple(r) for r in out.collect()] == [(5, "en", "bill of lading", 7, [20, 9], [8, 8], 0, 1)]
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("numbers", [[], [0], [255, 0, 256], [2**40, 7]])
def test_packed_numbers(numbers):
    assert collocations.unpacked(collocations.packed(np.array(numbers, np.int64))).tolist() == numbers


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations.collocations(docs).isEmpty() and collocations.collocations(docs.limit(0)).isEmpty()


def test_long_words_fill_a_slice_too(spark, monkeypatch):
    """Words written without spaces between them must not gather in one task."""
    monkeypatch.setattr(collocations, "SLICE_WORDS", 1_000)
    docs = spark.createDataFrame([("zh", "港口" * 1_000), ("zh", None), ("zh", "")] * 12, "lang string, text string").coalesce(1)
    slices = collocations.text_slices(docs, 3).selectExpr("get(cells, 0).total as total").collect()
    assert len(slices) > 3 and sum(r["total"] or 0 for r in slices) == 12
