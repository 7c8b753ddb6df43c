"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked
when few bits differ, and grouped by what links connect."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_group_totals
from ..operators.network import roots
from ..session import Workspace
from ..sources.tables import read_table
from .text import row_number
from .trie_join import linked

SHINGLE_WORDS, MAX_BITS = 4, 4
# Fingerprints that one task joins with each other.
TASK_PRINTS = 16_384


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bit k is set if it is set in more than half of the hashes of all
    shingles (repeats count). A-Z count as a-z; a text with fewer words is one
    shingle; a text without words, or NULL, gives 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) < words:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    line, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[words - 1:])], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, row_col: str | None = None) -> DataFrame:
    """doc_id, row (tells repeated rows apart) and print (the 64 bits as bigint)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bits = np.fromiter((fingerprint(t, words) for t in pdf["text"]), np.uint64, len(pdf))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "row": pdf["row"], "print": bits.view(np.int64)})

    return (docs.select("doc_id", row_number(row_col), "text")
            .mapInPandas(run, "doc_id long, row long, print long"))


def _block_edges(n_blocks: int) -> list[int]:
    return [64 * i // n_blocks for i in range(n_blocks + 1)]


def _blocks(bits: Column, kept: tuple[int, ...], edges: list[int]) -> Column:
    """The bits of the blocks `kept`, one after the other, as a number."""
    out = F.lit(0).cast("bigint")
    for b in kept:
        width = edges[b + 1] - edges[b]
        part = F.shiftrightunsigned(bits, 64 - edges[b + 1]).bitwiseAND(F.lit((1 << width) - 1))
        out = F.shiftleft(out, width).bitwiseOR(part)
    return out


def _leading(prints: np.ndarray, kept: tuple[int, ...], edges: list[int]) -> np.ndarray:
    """Fingerprints with the blocks `kept` moved to the front."""
    out = np.zeros(len(prints), np.uint64)
    for b in [*kept, *(b for b in range(len(edges) - 1) if b not in kept)]:
        width = edges[b + 1] - edges[b]
        part = (prints >> np.uint64(64 - edges[b + 1])) & np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | part
    return out


def near_links(prints: DataFrame, n: int, max_bits: int = MAX_BITS, task_prints: int = TASK_PRINTS) -> DataFrame:
    """a, b: links that connect all of the `n` distinct `prints` which differ in
    at most `max_bits` bits, directly or through others.

    The bits are cut into more blocks than there may be differing bits, so two
    near prints agree in all but `max_bits` of the blocks. For every choice of
    blocks that may agree, prints that share them meet in one task, which
    joins them by a trie whose first levels allow no difference. With more
    prints, more blocks are used, so tasks stay small. If prints crowd
    together all the same, their group is cut into parts, and each pair of
    parts is a task of its own. A task returns one link for each print that it
    attaches to a group, not one for each pair."""
    n_blocks = max_bits + 1
    while n_blocks < 16 and n >> (64 - 64 * max_bits // n_blocks) > task_prints:
        n_blocks += 1
    edges = _block_edges(n_blocks)
    choices = list(combinations(range(n_blocks), n_blocks - max_bits))
    assert len(choices) == comb(n_blocks, max_bits)
    n_buckets = -(-n // task_prints) or 1
    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.pmod(F.xxhash64(_blocks(F.col("print"), kept, edges)), F.lit(n_buckets)).alias("bucket"))
                     for i, kept in enumerate(choices)])
    members = prints.select("print", F.explode(keys).alias("k")).select("print", "k.choice", "k.bucket")
    sizes = (members.groupBy("choice", "bucket").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("parts", F.ceil(F.col("n") / (4 * task_prints)).cast("int")))
    dealt = join_group_totals(members, sizes, ["choice", "bucket"], "n")
    own = F.pmod(F.xxhash64("print", F.lit("part")), F.col("parts")).cast("int")
    tasks = (dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("print", "choice", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        kept = choices[pdf["choice"].iloc[0]]
        bits = pdf["print"].to_numpy()
        front = _leading(bits.view(np.uint64), kept, edges)
        order = np.argsort(front)
        first = linked(front[order], max_bits, sum(edges[b + 1] - edges[b] for b in kept))
        bits, at = bits[order], np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"a": bits[at], "b": bits[first[at]]})

    return tasks.groupBy("choice", "bucket", "i", "j").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    row_col: str | None = None) -> DataFrame:
    """Every row of `docs` (doc_id, text) with its fingerprint and its group.

    Two documents are linked when their fingerprints differ in at most
    `max_bits` bits; the group is named by the smallest doc_id that links
    reach, and `kept` marks that one row. Texts are read whole; equal
    fingerprints are joined once, however many documents share them. An empty
    table gives an empty result. Result: doc_id, row, print, component_id,
    kept; other columns are not read. `row` is taken from `row_col` if the rows
    are numbered already."""
    space = Workspace(docs.sparkSession, "simhash")
    prints = space.store(fingerprints(docs, words, row_col), "prints")
    distinct = space.store(prints.groupBy("print").agg(F.min(F.struct("doc_id", "row")).alias("first"),
                                                       F.count(F.lit(1)).alias("n")), "distinct")
    links = space.store(near_links(distinct.select("print"), distinct.count(), max_bits), "links")
    found = roots(links, "a", "b").withColumnRenamed("node", "print")
    grouped = space.store(distinct.join(found, "print", "left").withColumn("root", F.coalesce("root", "print")), "grouped")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("keep"), F.count(F.lit(1)).alias("members"))
    named = space.store(join_group_totals(grouped.select("print", "root", "n"), firsts, ["root"], "members")
                        .select("print", "keep", "n"), "named")
    return (join_group_totals(prints, named, ["print"], "n")
            .select("doc_id", "row", "print", F.col("keep.doc_id").alias("component_id"),
                    (F.struct("doc_id", "row") == F.col("keep")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
