"""WARC archives of web captures, and a two-level index over them.

Archives are real ``.warc.gz`` data: one gzip member per record, so a record
can be read alone from its offset and length.  A page whose payload equals
another's becomes a revisit record that refers to it.

The index sorts captures by reversed-host URL key (``org,example)/path``),
packs every 3000 lines into a compressed block, and keeps one directory row per
index part with the first key of each of its blocks.  A lookup picks the parts
that can hold the key, binary-searches their first keys, reads those blocks
only, and then reads just the record's bytes from its archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work

BLOCK_LINES = 3000
RECORDS_PER_FILE = 4000
# A gzip member ends in the top byte of its uncompressed size, which is zero below 16 MiB.
# Spark's text writer puts that last byte in place as its line separator.
MEMBER_BYTES = 8 << 20
# Page ids stay text inside Python, as pandas would round large whole numbers next to nulls.
CAPTURE = ("page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to string, file string, offset long, length long")
LINE_FIELDS = ["url", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
               "file", "offset", "length"]


def url_key(url: str | None) -> str:
    """The URL without scheme, port, user and fragment, its host reversed: ``com,example)/a?b``.

    A null or unparsable URL keeps its own text as the key.
    """
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _header_value(text: str) -> str:
    """Control characters and spaces would break the header line, so they are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _page_ids(captures: DataFrame, kind: str) -> DataFrame:
    return captures.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def record_bytes(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}"]).encode()
    return head + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _members(record: bytes) -> bytes:
    return b"".join(gzip.compress(record[i:i + MEMBER_BYTES], 6, mtime=0)
                    for i in range(0, len(record), MEMBER_BYTES))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record per page under ``path``.

    Among pages with equal payloads of at least ``min_bytes`` bytes the one with
    the largest id is the response; the others revisit it, those without an id
    included, unless none has one.  A null html is an empty payload.  Only the list of repeated payloads is joined to the pages,
    so html is not shuffled while that list is small enough to broadcast.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digest = F.unhex(F.sha1(html.cast("binary")))
    repeated = (pages.where(F.octet_length(html) >= min_bytes).groupBy(digest.alias("_digest"))
                .agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    rows = (pages.select("page_id", "url", html.alias("html"), digest.alias("_own"))
            .join(broadcast_if_small(repeated, 200_000), F.col("_own") == F.col("_digest"), "left")
            .select("page_id", "url", "html",
                    F.when(~F.col("_original").eqNullSafe(F.col("page_id")), F.col("_original")).alias("refers_to")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"member": [
                _members(record_bytes(i, u, h.encode(), r))[:-1]
                for i, u, h, r in zip(b["page_id"], b["url"], b["html"], b["refers_to"])]})

    (_page_ids(rows, "string").mapInPandas(encode, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\u0000").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, record) of each record of an archive file."""
    view, at = memoryview(data), 0
    while at < len(view):
        start, record, need = at, b"", None
        while need is None or len(record) < need:
            inflate, parts = zlib.decompressobj(31), []
            while not inflate.eof:
                piece = view[at:at + 65536]
                if not piece:
                    raise ValueError(f"the record at byte {start} is cut short")
                parts.append(inflate.decompress(piece))
                at += len(piece) - len(inflate.unused_data)
            record += b"".join(parts)
            if need is None:
                head = record.index(b"\r\n\r\n")
                need = head + 8 + int(re.search(rb"\r\nContent-Length: (\d+)", record[:head])[1])
        yield start, at - start, record


def parse_record(record: bytes) -> dict:
    """Headers by name, and ``payload``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields | {"payload": rest[:int(fields["Content-Length"])]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives under ``path``; a response's digest and length come from its payload."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda urn: urn.rpartition(":")[2].rstrip(">") or None
        for b in batches:
            for file, data in zip(b["path"], b["content"]):
                rows = []
                for offset, length, record in read_members(data):
                    r = parse_record(record)
                    response = r["WARC-Type"] == "response"
                    rows.append({
                        "page_id": number(r["WARC-Record-ID"]), "url": r.get("WARC-Target-URI"),
                        "payload_bytes": len(r["payload"]) if response else int(r["X-Payload-Length"]),
                        "payload_digest": base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode() if response
                        else r["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": r["WARC-Type"], "file": file, "offset": offset, "length": length,
                        "refers_to": None if response else number(r["WARC-Refers-To"])})
                if rows:
                    yield pd.DataFrame(rows)

    return _page_ids(spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(decode, CAPTURE), "long")


def build_index(captures: DataFrame, work: Work) -> tuple[DataFrame, DataFrame]:
    """(blocks, directory) of ``captures``, sorted by URL key and then by page.

    Parts are ranges of (key, page), so a host or URL that holds most captures
    is spread over many parts.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: list[str] = []
        keys: list[str] = []

        def block() -> pd.DataFrame:
            n = min(BLOCK_LINES, len(lines))
            out = pd.DataFrame({"first_key": [keys[0]], "last_key": [keys[n - 1]],
                                "data": [zlib.compress("\n".join(lines[:n]).encode())]})
            del lines[:n], keys[:n]
            return out

        for b in batches:
            keys += b["key"].tolist()
            lines += b["line"].tolist()
            while len(lines) >= BLOCK_LINES:
                yield block()
        if lines:
            yield block()

    def with_line(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = b[LINE_FIELDS].astype(object).where(b[LINE_FIELDS].notna(), None).values.tolist()
            yield pd.DataFrame({"key": [url_key(u) for u in b["url"]], "page_id": b["page_id"],
                                "line": [json.dumps(r, default=int) for r in rows]})

    ranged = (_page_ids(captures, "string").mapInPandas(with_line, "key string, page_id string, line string")
              .withColumn("page_id", F.col("page_id").cast("long"))
              .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    blocks = work.keep(ranged.mapInPandas(pack, "first_key string, last_key string, data binary")
                       .withColumn("id", F.monotonically_increasing_id()), "blocks")
    directory = work.keep(
        blocks.groupBy(F.shiftright("id", 33).alias("part"))
        .agg(F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"),
             F.sort_array(F.collect_list(F.struct("id", "first_key", "last_key"))).alias("blocks")), "directory")
    return blocks, directory


def unpack(blocks: DataFrame) -> DataFrame:
    """The captures in index blocks."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for data in b["data"]:
                yield pd.DataFrame([json.loads(x) for x in zlib.decompress(data).decode().split("\n")], columns=LINE_FIELDS)

    return _page_ids(blocks.select("data").mapInPandas(lines, CAPTURE), "long")


def lookup(blocks: DataFrame, directory: DataFrame, url: str) -> DataFrame:
    """All captures of ``url``, from the blocks that can hold its key."""
    key = url_key(url)
    ids = []
    for part in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        rows = part["blocks"]
        for row in rows[bisect.bisect_left(rows, key, key=lambda r: r["last_key"]):]:
            if row["first_key"] > key:
                break
            ids.append(row["id"])
    found = blocks.where(F.col("id").isin(ids)) if ids else blocks.limit(0)
    return unpack(found).where(F.col("url") == _header_value(url))


def read_payload(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """One record's payload, reading only its bytes of the archive."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
    return parse_record(next(read_members(data))[2])["payload"]


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive every page, read the archives back, index them, and return what the index lists.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``url`` and the place of its record.  Rows
    that repeat a page id and payload are all responses or all revisits.  Other
    columns are ignored; an empty table gives an empty result.
    """
    work = Work(pages.sparkSession, "archive")
    path = os.path.join(work.path, "archives")
    write_archives(pages, path, min_bytes)
    blocks, _ = build_index(read_archives(pages.sparkSession, path), work)
    return unpack(blocks).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                 "url", "file", "offset", "length")
