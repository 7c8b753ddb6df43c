"""Packing documents into training sequences of several permitted lengths.

Pieces are placed best fit, longest first: each goes to the open sequence that
it fills most closely. If none has room, a new one is opened at the length
that is cheapest per token, judged by how far the pieces still to come could
fill it. At the end every sequence shrinks to the shortest permitted length
that holds its contents."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace
from ..sources.tables import read_table
from .text import utf8_bytes

# Permitted sequence lengths in tokens.
CAPACITIES = (2_048, 4_096, 8_192, 16_384)
# Tokens packed together in one task; copies of a document that may be.
LOT_TOKENS, MOST_COPIES = 16 << 20, 1_000
# Tokens of the sequences that a task hands on at once.
HANDED_TOKENS = 1 << 20
# The tokens after a document and after a sequence, which no UTF-8 text holds.
END, PADDING = 0xFF, 0xFE
SEQUENCE = pa.schema([("sequence", pa.int64()), ("capacity", pa.int32()), ("tokens", pa.binary()), ("n_tokens", pa.int32()),
                      ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32()))])


def training_cost(capacity: int) -> float:
    """Relative cost of a sequence: linear work, plus attention, which is as
    costly as the linear work at 65,536 tokens."""
    return capacity * (1 + capacity / 65_536)


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = training_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every piece its bin, its offset there and the bin's capacity. No
    piece may be longer than the largest capacity. Ties go by position."""
    lengths, sizes = np.asarray(lengths, np.int64), sorted(capacities)
    costs = [cost(c) for c in sizes]
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, counts = np.unique(lengths, return_counts=True)
    left, counts = left.tolist(), dict(zip(left.tolist(), counts.tolist()))
    room: dict[int, list[int]] = {}  # free tokens -> bins
    rooms: list[int] = []  # its keys, ascending
    used: list[int] = []

    def filled(start: int, capacity: int) -> int:
        """Tokens in a new bin once the longest fitting pieces have followed."""
        total = start
        for _ in range(8):
            i = bisect_right(left, capacity - total) - 1
            if i < 0 or left[i] == 0:
                break
            total += left[i] * min(counts[left[i]], (capacity - total) // left[i])
        return total

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        counts[length] -= 1
        if not counts[length]:
            left.pop(bisect_left(left, length))
        i = bisect_left(rooms, length)
        if i < len(rooms):
            free = rooms[i]
            own = room[free].pop()
            if not room[free]:
                del room[free], rooms[i]
        else:
            fitting = range(bisect_left(sizes, length), len(sizes))
            best = min(fitting, key=lambda k: costs[k] / max(filled(length, sizes[k]), 1))
            free, own = sizes[best], len(used)
            used.append(0)
        bin_of[piece], offset[piece] = own, used[own]
        used[own] += length
        free -= length
        if free:
            if free not in room:
                room[free] = []
                insort(rooms, free)
            room[free].append(own)
    fit = np.array([sizes[bisect_left(sizes, u)] for u in used], np.int64)
    return bin_of, offset, fit[bin_of] if len(used) else bin_of


def text_pieces(docs: DataFrame, longest: int) -> DataFrame:
    """doc_id, copy, start and tokens: the tokens of every text, cut into pieces of
    at most `longest`. A text ends with a token of its own, so NULL and empty ones
    have one."""
    tokens = F.col("tokens")
    starts = F.sequence(F.lit(0), F.octet_length(tokens) - 1, F.lit(longest))
    pieces = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.substring(tokens, i + 1, F.lit(longest)).alias("tokens")))
    return (docs.select("doc_id", "copy", F.concat(F.coalesce("text", F.lit("")).cast("binary"), F.lit(bytes([END]))).alias("tokens"))
            .select("doc_id", "copy", F.explode(pieces).alias("piece")).select("doc_id", "copy", "piece.*"))


def separate_copies(docs: DataFrame, space: Workspace, most: int = MOST_COPIES) -> DataFrame:
    """doc_id, text and copy: a number that tells apart the rows of documents
    that occur more than `most` times, and 0 for all others.

    Such documents are counted, and made anew from one of their rows, so their
    copies can be dealt to many tasks and are dealt alike in every run."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("document", F.xxhash64("doc_id", "text"))
    many = space.store(rows.groupBy("document").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most), "many")
    if many.isEmpty():
        return rows.select("doc_id", "text", F.lit(0).cast("long").alias("copy"))
    few = rows.join(many, "document", "left_anti")
    one = rows.join(many, "document").groupBy("document").agg(
        F.first(F.struct("doc_id", "text")).alias("own"), F.first("n").alias("n"))
    copies = one.select("own.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy"))
    return few.select("doc_id", "text", F.lit(0).cast("long").alias("copy")).unionByName(copies)


def lot_sequences(batches: Iterator[pa.RecordBatch], capacities: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """The sequences of one lot of pieces (lot, doc_id, copy, start, print, tokens), a
    few at a time, so a task holds the texts of its lot once."""
    own = pa.Table.from_batches(batches)
    row = pc.sort_indices(own, sort_keys=[(c, "ascending") for c in ("doc_id", "copy", "start", "print")]).to_numpy()
    length = pc.binary_length(own["tokens"]).to_numpy()[row]
    sequence, offset, capacity = pack(length, capacities)
    order = np.lexsort((offset, sequence))
    row, length, offset = row[order], length[order], offset[order]
    bounds = np.r_[0, np.cumsum(np.bincount(sequence))]
    sizes = capacity[order][bounds[:-1]]
    # Texts are copied only into the few sequences that are handed on next.
    written = np.cumsum(sizes) // HANDED_TOKENS
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(written)) + 1):
        first, last = bounds[part[0]], bounds[part[-1] + 1]
        ends, counts = np.r_[0, np.cumsum(sizes[part])], np.diff(bounds[part[0]:part[-1] + 2])
        tokens = np.full(ends[-1], PADDING, np.uint8)
        places = np.repeat(ends[:-1], counts) + offset[first:last]
        for i, place, n in zip(row[first:last].tolist(), places.tolist(), length[first:last].tolist()):
            tokens[place:place + n] = np.frombuffer(own["tokens"][i].as_buffer(), np.uint8)
        starts = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
        pieces = own.select(["doc_id", "start"]).take(row[first:last]).combine_chunks()
        yield pa.record_batch([
            pa.array(own["lot"][0].as_py() * 2**32 + part), pa.array(sizes[part], pa.int32()),
            pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)]),
            pa.array(np.add.reduceat(length[first:last], np.cumsum(counts) - counts), pa.int32()),
            *[pa.ListArray.from_arrays(starts, pieces[c].combine_chunks().cast(pa.int64())) for c in ("doc_id", "start")],
            pa.ListArray.from_arrays(starts, pa.array(offset[first:last], pa.int32()))], schema=SEQUENCE)


def training_sequences(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """The texts of `docs` (doc_id, text) as training sequences.

    A token is a byte of the text in UTF-8, which never uses the bytes END and
    PADDING. Result: sequence (its number), capacity, tokens (one byte each, padded
    to the capacity), n_tokens (without padding), and for every piece in it, in
    order, doc_ids, starts (its place in the document) and offsets (its place in the
    sequence). Documents longer than the largest capacity are cut into pieces of
    that length and a rest.

    Pieces are dealt into lots at random but by their content, so the layout does
    not depend on how the table is split; each lot is packed by itself. Every token
    of every row is placed once, repeated rows each for themselves. An empty table
    gives an empty result; other columns are not read."""
    capacities = tuple(sorted(capacities))
    total = docs.agg(F.sum(utf8_bytes(F.col("text")) + 1)).first()[0] or 0
    lot = F.pmod(F.xxhash64("doc_id", "copy", "start", "print"), F.lit(-(-total // lot_tokens) or 1))
    pieces = text_pieces(separate_copies(docs, Workspace(docs.sparkSession, "packing")), capacities[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return lot_sequences(batches, capacities)

    return (pieces.withColumn("print", F.xxhash64("tokens")).withColumn("lot", lot).groupBy("lot").applyInArrow(
        run, "sequence long, capacity int, tokens binary, n_tokens int, doc_ids array<long>, starts array<long>, offsets array<int>"))


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """doc_id, start and tokens of every piece of `sequences`; the pieces of a
    document, in order of `start`, are its text and the token END."""
    piece = F.posexplode(F.arrays_zip("doc_ids", "starts", "offsets")).alias("i", "piece")
    end = F.coalesce(F.get("offsets", F.col("i") + 1), F.col("n_tokens"))
    return (sequences.select("tokens", "n_tokens", "offsets", piece)
            .select(F.col("piece.doc_ids").alias("doc_id"), F.col("piece.starts").alias("start"),
                    F.substring(F.col("tokens"), F.col("piece.offsets") + 1, end - F.col("piece.offsets")).alias("tokens")))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences."""
    return training_sequences(read_table(spark, folder, "documents"))
