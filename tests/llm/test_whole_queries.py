"""Queries on small made-up tables, against plain Python."""

import hashlib
import zlib

import numpy as np

from quaylake.llm import chat, sharding, toxicity


def test_shards_are_near_equal_and_in_order(spark, tmp_path):
    r = np.random.default_rng(3)
    texts = [None, "", "é" * 9] + ["x" * int(n) for n in r.integers(0, 400, 500)]
    docs = spark.createDataFrame([(3 * i - 40, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(sharding.document_shards(spark, str(tmp_path), 7).collect(), key=lambda x: x["doc_id"])
    sizes = [len((t or "").encode()) + 8 for t in texts]
    assert [x["size"] for x in got] == sizes and [x["text_crc32"] for x in got] == [zlib.crc32((t or "").encode()) for t in texts]
    shards = [x["shard"] for x in got]
    assert shards == sorted(shards) and set(shards) == set(range(7))
    for s in range(7):
        own = [x for x in got if x["shard"] == s]
        assert [x["slot"] for x in own] == list(range(len(own)))
        assert abs(sum(x["size"] for x in own) - sum(sizes) / 7) < max(sizes)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert sharding.document_shards(spark, f"{tmp_path}/none", 7).isEmpty()


def test_conversations_read_back_from_their_format(spark):
    # Made-up turns; some write the template's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST]"), (1, 2, "assistant", "<|end|> é"), (2, 5, "user", None),
             (3, 0, "assistant", ""), (3, 1, "system", "\\l")]
    got = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_toxic_words_are_learned_from_a_table(spark, tmp_path):
    # Made up: toxic documents use three words that others don't.
    r = np.random.default_rng(4)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*r.choice(words, 30), *(["foulness", "vileness", "nastiness"] if i % 6 == 0 else [])])) for i in range(1_500)]
    rows += [(1_500, None), (1_501, ""), (1_501, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 6 == 0)) for i in range(0, 1_500, 2)] + [(9, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(0 <= x["score"] <= 1 for x in got)
    held = [x for x in got if x["held_out"]]
    assert held and all(x["predicted"] == int(x["doc_id"] < 1_500 and x["doc_id"] % 6 == 0) for x in held)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.scored(none, {}, 0.0).isEmpty()
