"""Phrases whose words occur together more often than by chance.

Texts are read once and kept as slices: rows with a number for each word in order. A
slice lists its distinct words with their counts, dealt over parts by their hash. One
task adds up a part over all slices, numbers what is frequent there and answers each slice
with the numbers of its own frequent words. Neighbouring numbers make pairs, which go the
same way; neighbouring frequent pairs overlap in a word and make phrases of three words,
and so on: a phrase can only be frequent if both its parts are.

Lists and answers are packed numbers, a few bytes for each distinct phrase of a slice, and
neither grows faster than the text. No table is sent whole to every task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import Workspace
from ..sources.tables import read_table

MOST_WORDS, LEAST_COUNT, MOST_PHRASES = 5, 100, 2_000
# Words of a slice of text, and words of all the text whose phrases one task merges.
SLICE_WORDS, MERGED_WORDS = 1_000_000, 2_000_000
# Bytes of a word with its space, for an estimate of the number of words.
WORD_BYTES = 6
# Bytes from which on a word counts as several, so that a slice of long words takes no more memory.
LONG_WORD = 16
# Side of a tile, pairs from which on a tile is counted densely, and frequent phrases of a stored row.
TILE, DENSE_PAIRS, ROW_PAIRS = 1_024, 65_536, 65_536
# Small letters; tabs separate words like spaces, and a line feed stands for all that ends a piece.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def packed(x: np.ndarray) -> bytes:
    """Numbers from 0 up: the lowest byte of each, then the next ones, which compress well."""
    width = (int(x.max(initial=0)).bit_length() + 7) // 8 or 1
    return bytes([width]) + x.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    x = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    x[:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return x.view("<i8").ravel()


def text_slices(docs: DataFrame, parts: int) -> DataFrame:
    """slice_id, at (a number for each word in order, -1 between pieces; all one more,
    packed) and cells: the distinct words of each language and part, with their counts. The
    numbers of a cell's words start at `first`."""
    cell = "part int, lang string, first long, word binary, n binary, total long"

    def closed(texts: dict[str, list[bytes]]) -> pa.RecordBatch:
        held, cells, first = [], [], 0
        for lang, own in texts.items():
            text = pa.array([b" \n ".join([*own, b""])], pa.large_binary())
            coded = pc.split_pattern(text, pattern=b" ").flatten().dictionary_encode()
            code, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
            n = np.bincount(code)
            part = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
            part[(words == b"") | (words == b"\n")] = -1
            order = np.argsort(part, kind="stable")
            order = order[part[order] >= 0]
            new = np.full(len(words), -1, np.int32)
            new[order] = np.arange(first, first + len(order))
            held.append(new[code[(words != b"")[code]]])
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for some in np.split(order, starts[1:]) if len(order) else []:
                cells.append({"part": int(part[some[0]]), "lang": lang, "first": first, "word": b"\n".join(words[some]),
                              "n": packed(n[some]), "total": int(n[some].sum())})
                first += len(some)
        return pa.RecordBatch.from_pylist([{"at": packed(np.concatenate(held) + 1), "cells": cells}], pa.schema([
            ("at", pa.binary()), ("cells", pa.list_(pa.struct([
                ("part", pa.int32()), ("lang", pa.string()), ("first", pa.int64()), ("word", pa.binary()), ("n", pa.binary()), ("total", pa.int64())])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, n_words = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                folded = (text.as_py() or "").encode().translate(_FOLDED).replace(b"\n", b" \n ")
                texts[lang].append(folded)
                n_words += max(folded.count(b" ") + 1, len(folded) // LONG_WORD)
                if n_words >= SLICE_WORDS:
                    yield closed(texts)
                    texts, n_words = defaultdict(list), 0
        if texts:
            yield closed(texts)

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
            .mapInArrow(run, f"at binary, cells array<struct<{cell}>>")
            .select(F.monotonically_increasing_id().alias("slice_id"), "*"))


def numbered_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every pair, equal pairs alike, and the place of one pair of each number.

    `a` and `b` are numbers by frequency, so the tiles near the corner hold most pairs."""
    number, first, n = np.empty(len(a), np.int32), [], 0
    tile = np.where((a < 64 * TILE) & (b < 64 * TILE), a // TILE * 64 + b // TILE, 64 * 64).astype(np.int16)
    dense = np.flatnonzero(np.bincount(tile, minlength=64 * 64 + 1)[:-1] >= DENSE_PAIRS)
    for t in dense:
        at = np.flatnonzero(tile == t)
        cell = a[at] % TILE * TILE + b[at] % TILE
        cells = np.flatnonzero(np.bincount(cell, minlength=TILE * TILE))
        table = np.empty(TILE * TILE, np.int64)
        table[cells] = np.arange(n, n + len(cells))
        number[at] = table[cell]
        table[cell] = at
        first.append(table[cells])
        n += len(cells)
    at = np.flatnonzero(~np.isin(tile, dense))
    _, place, which = np.unique(a[at].astype(np.int64) << 32 | b[at], return_index=True, return_inverse=True)
    number[at] = n + which
    return number, np.concatenate([*first, at[place]])


def paired(slices: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """The slices one word up: `at` numbers the pairs of frequent neighbours, and `cells`
    has the distinct pairs (a and b) of each part with their counts."""
    cell = [("part", pa.int32()), ("first", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("n", pa.binary())]
    schema = pa.schema([("slice_id", pa.int64()), ("at", pa.binary()), ("cells", pa.list_(pa.struct(cell)))])

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        if not own.num_rows or not found.num_rows:
            return schema.empty_table()
        at = unpacked(own["at"][0].as_py())
        ids = np.full(at.max(initial=0) + 1, -1, np.int64)
        for old, new in zip(found["old"], found["new"]):
            ids[np.cumsum(unpacked(old.as_py())) + 1] = unpacked(new.as_py())
        at = ids[at]
        here = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
        if not len(here):
            return schema.empty_table()
        a, b = at[here], at[here + 1]
        number, place = numbered_pairs(a, b)
        n, a, b = np.bincount(number), a[place], b[place]
        order = np.argsort(a << 32 | b)
        part = (a + b) % parts
        order = order[np.argsort(part[order], kind="stable")]
        new = np.empty(len(order), np.int64)
        new[order] = np.arange(len(order))
        pairs = np.full(len(at), -1, np.int64)
        pairs[here] = new[number]
        pairs = pairs[(pairs >= 0) | (np.roll(pairs, 1) >= 0)]  # one -1 is enough between phrases
        n, a, b, part = n[order], a[order], b[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        cells = [{"part": int(part[i]), "first": int(i), "a": packed(np.diff(a[i:j], prepend=0)), "b": packed(b[i:j]), "n": packed(n[i:j])}
                 for i, j in zip(starts, [*starts[1:], len(part)])]
        return pa.Table.from_pylist([{"slice_id": own["slice_id"][0].as_py(), "at": packed(pairs + 1), "cells": cells}], schema)

    return (slices.select("slice_id", "at").groupBy("slice_id").cogroup(answers.groupBy("slice_id"))
            .applyInArrow(run, "slice_id long, at binary, cells array<struct<part int, first long, a binary, b binary, n binary>>"))


def counted(slices: DataFrame, parts: int, least: int) -> DataFrame:
    """The counts of every part added up over all slices. Rows with a slice_id answer that
    slice: which of its numbers (`old`) are frequent, and their numbers in all the text (`new`).
    The others list the frequent words (lang, word) or pairs (a, b) with id and count.

    The most frequent ones of each part get the lowest numbers."""
    of_words = "word" in slices.schema["cells"].dataType.elementType.names
    lists = {"id": pa.int64(), "count": pa.int64()} | (
        {"lang": pa.string(), "word": pa.string()} if of_words else {"a": pa.int64(), "b": pa.int64()})
    schema = pa.schema([("slice_id", pa.int64()), ("old", pa.binary()), ("new", pa.binary()), *((x, pa.list_(t)) for x, t in lists.items())])

    def run(cells: pa.Table) -> pa.Table:
        n = [unpacked(x.as_py()) for x in cells["n"]]
        if of_words:
            langs = cells["lang"].unique().to_pylist()
            words = []
            for lang, some in zip(cells["lang"].to_pylist(), cells["word"]):
                mark = b"%d " % langs.index(lang)
                words += (mark + some.as_py().replace(b"\n", b"\n" + mark)).split(b"\n")
            coded = pa.array(words, pa.binary()).dictionary_encode()
            code, known = coded.indices.to_numpy(), coded.dictionary
        else:
            known, code = np.unique(np.concatenate([np.cumsum(unpacked(a.as_py())) << 32 | unpacked(b.as_py())
                                                    for a, b in zip(cells["a"], cells["b"])]), return_inverse=True)
        total = np.bincount(code, np.concatenate(n)).astype(np.int64)
        often = np.flatnonzero(total >= least)
        often = often[np.argsort(-total[often], kind="stable")]
        ids = np.full(len(total), -1, np.int64)
        ids[often] = np.arange(len(often)) * parts + cells["part"][0].as_py()
        rows, start = [], 0
        for slice_id, first, size in zip(cells["slice_id"].to_pylist(), cells["first"].to_pylist(), map(len, n)):
            own = ids[code[start:start + size]]
            old, start = np.flatnonzero(own >= 0), start + size
            if len(old):
                rows.append({"slice_id": slice_id, "old": packed(np.diff(old + first, prepend=0)), "new": packed(own[old])})
        for i in range(0, len(often), ROW_PAIRS):
            some = often[i:i + ROW_PAIRS]
            row = {"id": ids[some], "count": total[some]}
            if of_words:
                marked = [x.split(b" ", 1) for x in known.take(pa.array(some)).to_pylist()]
                row |= {"lang": [langs[int(m)] for m, _ in marked], "word": [w.decode() for _, w in marked]}
            else:
                row |= {"a": known[some] >> 32, "b": known[some] & 0xFFFFFFFF}
            rows.append(row)
        return pa.Table.from_pylist(rows, schema)

    return (slices.select("slice_id", F.explode("cells").alias("cell")).select("slice_id", "cell.*").groupBy("part")
            .applyInArrow(run, "slice_id long, old binary, new binary, " + ", ".join(
                f"{x} array<{'string' if t == pa.string() else 'long'}>" for x, t in lists.items())))


def frequent_phrases(docs: DataFrame, most_words: int, least: int, space: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """For every number of words a table of all frequent phrases, and lang, total
    (number of all words).

    Columns: id, lang, phrase, count, and the counts of its beginnings (`lefts`, from
    one word up) and of what follows each of them (`rights`); a and b, the phrases
    without the last and without the first word."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // (WORD_BYTES * MERGED_WORDS) + 1
    slices = space.store(text_slices(docs, parts), "slices-1")
    totals = space.store(slices.select(F.explode("cells").alias("cell")).groupBy("cell.lang")
                         .agg(F.sum("cell.total").alias("total")), "totals")
    found = []
    for words in range(1, most_words + 1):
        answers = space.store(counted(slices, parts, least), f"answers-{words}")
        entry = ["id", "count", *(["lang", "word"] if words == 1 else ["a", "b"])]
        often = (answers.where("slice_id is null").select(F.explode(F.arrays_zip(*entry)).alias("entry"))
                 .select("entry.*"))
        if words == 1:
            none = F.array().cast("array<long>")
            own = often.select("id", "lang", F.col("word").alias("phrase"), "count", none.alias("lefts"), none.alias("rights"))
        else:
            own = longer(often, found[-1])
        found.append(space.store(own, f"phrases-{words}"))
        if words < most_words:
            slices = space.store(paired(slices, answers.where("slice_id is not null").select("slice_id", "old", "new"), parts),
                                 f"slices-{words + 1}")
        space.drop(f"slices-{words}")
        space.drop(f"answers-{words}")
    return found, totals


def longer(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases from `pairs` (id, a, b, count) of the phrases `parts`, which are one word shorter.

    A phrase is part of at most as many frequent ones as there are frequent words."""
    left = parts.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("begin"),
                        F.array_append("lefts", F.col("count")).alias("lefts"))
    right = parts.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("end"),
                         F.array_prepend("rights", F.col("count")).alias("rights"))
    return (pairs.join(left, "a").join(right, "b")
            .select("id", "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "count", "lefts", "rights", "a", "b"))


def lowest_cut(count: Column, total: Column, lefts: Column, rights: Column) -> Column:
    """score, k, l and r of the cut with the lowest score, of equal ones the first.
    Products may pass 64 bits, so they are taken as decimals, which are exact."""
    def number(c: Column) -> Column:
        return c.cast("decimal(16,0)")

    return F.array_min(F.zip_with(lefts, F.transform(rights, lambda r, k: F.struct(r.alias("r"), k.alias("k"))), lambda l, x: F.struct(
        F.call_function("div", F.lit(1000).cast("decimal(4,0)") * number(count) * number(total),
                        number(l) * number(x["r"])).alias("score"), x["k"].alias("k"), l.alias("l"), x["r"].alias("r"))))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The `most` phrases with the highest scores in every language of `docs` (lang, text).

    A phrase has 2 to `most_words` words of one piece and occurs at least `least`
    times. Its score compares how often it occurs with how often it would if its two
    parts met by chance; of all cuts into two parts the lowest score counts. A phrase
    that only ever occurs within a longer one is left out. All texts are read whole;
    NULL is an empty text, a NULL language is `und`, repeated rows count each.
    Without frequent phrases the result is empty. Other columns are not read."""
    found, totals = frequent_phrases(docs, most_words, least, Workspace(docs.sparkSession, "collocations"))
    kept = []
    for own, above in zip(found[1:], [*found[2:], None]):
        if above is not None:
            within = above.select(F.explode(F.array(
                F.when(F.col("count") == F.element_at("lefts", -1), F.col("a")),
                F.when(F.col("count") == F.col("rights")[0], F.col("b")))).alias("id")).where("id is not null").distinct()
            own = own.join(within, "id", "left_anti")
        kept.append(own.select("lang", "phrase", "count", "lefts", "rights"))
    rows = kept[0]
    for more in kept[1:]:
        rows = rows.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lookup_join(rows, totals, "lang", salt_source="phrase")
            .withColumn("cut", lowest_cut(F.col("count"), F.col("total"), F.col("lefts"), F.col("rights")))
            .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
