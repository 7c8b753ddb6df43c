"""The mix of sources on made-up documents: its laws, and the same result for every split of the table."""

from collections import defaultdict

import numpy as np

from quaylake.llm import mixing


def test_mix_keeps_its_laws_for_every_split(spark):
    r = np.random.default_rng(8)
    rows = [(i, "word " * int(r.integers(0, 60)), "abcd"[min(int(r.exponential(1)), 3)]) for i in range(400)]
    # A very long document in a small source, repeated rows, an id with two texts, and texts without words.
    rows += [(400, "w " * 3_000, "d"), *[(401, "same row again", None)] * 3, (402, "one", "a"), (402, "one two", "a"),
             (403, None, "e"), (404, " \n", "e"), (None, "no id", "a")]
    results = []
    for parts in (1, 3, 11):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts)
        results.append(mixing.mixed(mixing.document_sizes(docs).checkpoint()).collect())
    first = sorted(results[0], key=str)
    assert len(first) == len(rows) and all(sorted(x, key=str) == first for x in results[1:])
    taken, targets, longest, total = defaultdict(int), {}, defaultdict(int), sum(x["size"] for x in first)
    for x in first:
        taken[x["source"]] += x["times"] * x["size"]
        targets[x["source"]] = x["target"]
        assert x["times"] <= 2 and x["target"] <= 2 * x["source_size"]
        if x["times"] < 2:
            longest[x["source"]] = min(longest[x["source"]] or 10**9, x["size"] or 10**9)
    assert abs(sum(targets.values()) - min(1.5 * total, 2 * total)) < 1e-6 * total
    for source, target in targets.items():
        # Open is less than a hundredth of the target, or than any document that could be taken once more.
        assert 0 <= target - taken[source] <= max(target / 100, longest[source])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed(mixing.document_sizes(docs)).isEmpty()
