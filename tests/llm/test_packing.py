"""Training sequences read back to the documents that went in."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from quaylake.llm import packing


def test_every_document_is_read_back_for_every_split(spark, monkeypatch):
    r = np.random.default_rng(1)
    rows = [(int(i), "é word " * int(r.integers(0, 40))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "long " * 5_000), *[(303, "twice")] * 2, *[(304, "often " * 9)] * 1_200,
             (305, "one text"), (305, "another"), (None, "no id")]
    seen = []
    for parts in (1, 7):
        docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, start int").repartition(parts)
        got = packing.training_sequences(docs, (256, 512, 1_024), lot_tokens=20_000).collect()
        seen.append(sorted((r["sequence"], bytes(r["tokens"])) for r in got))
    assert seen[0] == seen[1]
    for x in got:
        assert len(x["tokens"]) == x["capacity"] == min(c for c in (256, 512, 1_024) if c >= x["n_tokens"])
        assert set(x["tokens"][x["n_tokens"]:]) <= {packing.PADDING} and x["tokens"].count(packing.PADDING) == x["capacity"] - x["n_tokens"]
    # A new sequence's pieces, cut at 1,024 tokens, make up all texts.
    pieces = packing.packed_pieces(spark.createDataFrame(got)).collect()
    want = Counter()
    for doc_id, text in rows:
        tokens = (text or "").encode() + bytes([packing.END])
        want.update((doc_id, i, tokens[i:i + 1_024]) for i in range(0, len(tokens), 1_024))
    assert Counter((p["doc_id"], p["start"], bytes(p["tokens"])) for p in pieces) == want


def test_no_documents(spark):
    assert packing.training_sequences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_a_lot_is_packed_without_a_second_copy_of_its_texts():
    n, size = 4_000, 4_000
    numbers = pa.array(np.arange(n))
    lot = pa.record_batch({"lot": pa.array([3] * n), "doc_id": numbers, "copy": pa.array([0] * n), "start": pa.array([0] * n),
                           "print": numbers, "tokens": pa.array([bytes([i % 200]) * size for i in range(n)])})
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    seen, most = [], 0
    for part in packing.lot_sequences(iter([lot]), packing.CAPACITIES):
        most = max(most, pa.total_allocated_bytes() - arrow)
        seen += [(r["sequence"], i) for r in part.select(["sequence", "doc_ids"]).to_pylist() for i in r["doc_ids"]]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(i for _, i in seen) == list(range(n)) and sorted(seen)[0][0] == 3 * 2**32
    assert peak + most < n * size / 2
