"""WARC archives of web pages with a two-level capture index.

Tasks write compressed archives, one gzip member per record, straight to shared
storage. The index keeps one line per capture, sorted by reversed-host URL key,
in compressed blocks; a sparse directory holds the first key of each block. A
capture is found by a binary search in the directory, one in its block, and a
read of just its range of an archive."""

from __future__ import annotations

import base64
import gzip
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_group_totals
from ..session import Workspace
from ..sources.tables import read_table

# Bytes after which a task begins a new archive; payloads below this size are
# never replaced by a reference; most entries of the block directory, and
# captures of a block unless the directory would get too long.
ARCHIVE_BYTES, LEAST_REVISIT = 256 << 20, 100
DIRECTORY_ENTRIES, BLOCK_CAPTURES = 20_000, 2_000
CAPTURE = "key string, page_id long, archive string, start long, length long"


def url_key(url: str | None) -> str:
    """The host's parts in reverse order, then path and query; scheme, port,
    fragment and a leading www do not count. NULL gives an empty key."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL; kept under its own text
        return f"){url}"
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def whole_uri(spark: SparkSession, path: str) -> str:
    """`path` with its scheme and host, which a plain path takes from the cluster's
    default file system; tasks then open the same storage as Spark does."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(own).toString()


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as `whole_uri` returns it."""
    return (fs.LocalFileSystem(), uri.removeprefix("file:")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def _line(text: str | None) -> str:
    return " ".join((text or "").split())


def record(page_id: int, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no body, but names the record that has it."""
    body = b"" if refers_to is not None else payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": _line(url),
            "WARC-Payload-Digest": "sha256:" + base64.b32encode(digest).decode()}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "text/html", "Content-Length": str(len(body))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of a compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def payload_digest() -> Column:
    """SHA-256 of a page's payload; a NULL payload is empty."""
    return F.unhex(F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))


def revisits(pages: DataFrame, space: Workspace, least: int = LEAST_REVISIT) -> DataFrame:
    """page_id, digest, refers_to of the payloads that an earlier page has too. Only
    digests travel; groups of equal payloads are summed up before they do."""
    prints = space.store(pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least).select(
        "page_id", payload_digest().alias("digest")), "payloads")
    groups = prints.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (join_group_totals(prints, space.store(groups, "groups"), ["digest"], "n")
            .where("page_id != first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct())


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html, refers_to) as archives under `folder`
    and return a row of CAPTURE for each record. Store the result at once: a
    task that runs again writes archives with new names, and those that no row
    names are left over from lost tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = storage(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for pdf in batches:
                rows = []
                for page, url, html, ref in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["refers_to"]):
                    if out is None or at >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (html or "").encode()
                    member = gzip.compress(record(page, url, payload, sha256(payload).digest(),
                                                  None if ref is None else int(ref)), 6, mtime=0)
                    out.write(member)
                    rows.append((url_key(url), page, name, at, len(member)))
                    at += len(member)
                yield pd.DataFrame(rows, columns=["key", "page_id", "archive", "start", "length"])
        finally:
            if out is not None:
                out.close()

    # As text, since pandas would round a long number in a column with NULLs.
    return pages.select("page_id", "url", "html", F.col("refers_to").cast("string")).mapInPandas(run, CAPTURE)


def build_index(captures: DataFrame, space: Workspace) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """The blocks (block, lines) and the directory: key and page_id of the first
    capture of each block, and its number.

    The directory has at most about DIRECTORY_ENTRIES entries, since blocks grow
    with the number of captures, so it fits the driver and every task."""
    size = max(BLOCK_CAPTURES, -(-captures.count() // DIRECTORY_ENTRIES))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, nth, part = [], 0, None
        for pdf in batches:
            part = int(pdf["part"].iloc[0]) if len(pdf) else part
            held += pdf[["key", "page_id", "archive", "start", "length"]].values.tolist()
            rows = []
            while len(held) >= size:
                rows.append(block(held[:size], part, nth))
                held, nth = held[size:], nth + 1
            yield pd.DataFrame(rows, columns=["first_key", "first_page", "block", "lines"])
        if held:
            yield pd.DataFrame([block(held, part, nth)], columns=["first_key", "first_page", "block", "lines"])

    def block(lines: list, part: int, nth: int) -> tuple[str, int, int, bytes]:
        return lines[0][0], lines[0][1], part * 2**32 + nth, zlib.compress("\n".join(map(json.dumps, lines)).encode())

    order = ["key", "page_id", "archive", "start"]
    blocks = space.store(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("part", F.spark_partition_id())
                         .mapInPandas(run, "first_key string, first_page long, block long, lines binary"), "index")
    directory = sorted(map(tuple, blocks.select("first_key", "first_page", "block").collect()))
    return blocks, directory


def blocks_of(capture: tuple[str, int], directory: list[tuple[str, int, int]], firsts: list[tuple[str, int]]) -> list[int]:
    """Numbers of the blocks that may hold `capture` (key, page_id): the last that
    begins before it, and those that begin with it."""
    return [b for *_, b in directory[max(bisect_left(firsts, capture) - 1, 0):bisect_right(firsts, capture)]]


def find(lines: bytes, wanted: list[tuple[str, int]]) -> list[tuple]:
    """The captures in a block for each (key, page_id), by binary search."""
    rows = [tuple(json.loads(x)) for x in zlib.decompress(lines).decode().split("\n")]
    keys = [r[:2] for r in rows]
    return [r for w in wanted for r in rows[bisect_left(keys, w):bisect_right(keys, w)]]


def look_up(requests: DataFrame, blocks: DataFrame, directory: list[tuple[str, int, int]]) -> DataFrame:
    """The captures of `requests` (url, page_id), as rows of CAPTURE."""
    firsts = [first[:2] for first in directory]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(k, p, b) for k, p in zip(map(url_key, pdf["url"]), pdf["page_id"])
                    for b in blocks_of((k, p), directory, firsts)]
            yield pd.DataFrame(rows, columns=["key", "page_id", "block"])

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        wanted = sorted(set(zip(asked["key"], asked["page_id"].tolist()))) if len(held) else []
        found = find(held["lines"].iloc[0], wanted) if wanted else []
        return pd.DataFrame(found, columns=["key", "page_id", "archive", "start", "length"])

    asked = requests.select("url", "page_id").mapInPandas(route, "key string, page_id long, block long")
    return asked.groupBy("block").cogroup(blocks.groupBy("block")).applyInPandas(search, CAPTURE)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_bytes and payload_digest of each
    capture, from a read of its range alone. A revisit has no payload of its own,
    but names the digest of the one it stands for."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = storage(folder)
        name, source = None, None
        for pdf in batches:
            rows = []
            for page, archive, start, length in zip(pdf["page_id"], pdf["archive"], pdf["start"], pdf["length"]):
                if archive != name:
                    name, source = archive, system.open_input_file(f"{root}/{archive}")
                fields, body = read_record(source.read_at(int(length), int(start)))
                ref = fields.get("WARC-Refers-To")
                named = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha256:")).hex()
                rows.append((page, fields["WARC-Type"], int(ref[len("<urn:page:"):-1]) if ref else None,
                             None if ref else len(body), named if ref else sha256(body).hexdigest()))
            names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
            columns = dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())
            yield pd.DataFrame({name: pd.array(x, "object" if name in ("record_type", "payload_digest") else "Int64")
                                for name, x in columns.items()})

    # Ranges of an archive are read in order; large archives are dealt to several tasks.
    stretch = F.floor(F.col("start") / (32 << 20))
    return (captures.repartition("archive", stretch).sortWithinPartitions("archive", "start")
            .mapInPandas(run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"))


def archived(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Archive `pages` (page_id, url, html) and read every page back by its URL.

    Of equal payloads of at least `least` bytes, the smallest page_id has the
    record with the payload, and the others revisit it. A NULL payload is
    empty; a NULL URL is found under an empty key; a row without a page_id has no
    name to be asked for and is left out. A row that repeats another
    one's page_id and payload gets a record like it; one with another payload under
    the same page_id is archived like any other page. An empty table gives an
    empty result. Size and digest of a revisit are those of the record that it
    refers to."""
    space, pages = Workspace(pages.sparkSession, "warc"), pages.where("page_id is not null")
    again = space.store(revisits(pages, space, least), "revisits")
    folder = whole_uri(pages.sparkSession, f"{space.path}/archives")
    decided = (pages.select("page_id", "url", "html", payload_digest().alias("digest"))
               .join(again, ["page_id", "digest"], "left"))
    captures = space.store(write_archives(decided, folder), "captures")
    blocks, directory = build_index(captures, space)
    read = space.store(read_captures(look_up(pages, blocks, directory), folder), "read")
    own = read.where("refers_to is null")
    source = ["refers_to", "payload_digest"]
    sizes = read.where("refers_to is not null").groupBy(source).agg(F.count(F.lit(1)).alias("n"))
    origin = space.store(own.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
                         .join(sizes, source), "origins")
    revisited = join_group_totals(read.where("refers_to is not null").select("page_id", "record_type", *source),
                                  origin, source, "n")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(columns).unionByName(revisited.select(columns))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back through the capture index."""
    return archived(read_table(spark, folder, "pages"))
