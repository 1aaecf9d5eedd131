"""WARC archives of web pages, compressed record by record with a shared dictionary.

A Zstandard dictionary is built from a sample of the records and stands in
a skippable frame at the head of each archive; every record is a frame of
its own, so any of them can be read alone. Pages with the same payload are
stored once and revisited by the others.

Archives are written by Spark's text writer, which reaches every file system
of the cluster and commits only whole tasks. It ends each row with a line
feed; the frame before makes that byte the content of a skippable frame, so
that a file is nothing but valid frames.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from boundshift.session import shared_folder, written

# Records that the dictionary is built from, and its size in bytes.
SAMPLE_RECORDS = 1000
DICTIONARY_BYTES = 112_640

# Skippable frames: the number of one that holds a dictionary, and of one that holds a line feed.
DICTIONARY_FRAME, LINE_FRAME = 0x184D2A5D, 0x184D2A50
LINE_END = struct.pack("<II", LINE_FRAME, 1)

# Bytes given to the decompressor at a time.
CHUNK = 1 << 16


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample records; too few to train one are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def first_copies(pages: DataFrame, id_col: str, payload: F.Column, least_bytes: int) -> DataFrame:
    """(page, digest, refers_to) of the pages whose payload a page with a smaller id has too."""
    seen = written(pages.select(F.col(id_col).alias("page"), F.sha1(payload).alias("digest"), F.length(payload).alias("size")), "payloads")
    firsts = seen.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("last"))
    copied = firsts.where("refers_to < last").drop("last")
    return seen.join(copied, "digest").where("page <> refers_to").select("page", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str | None = None) -> None:
    """Write every row of ``pages`` as a record to archives in the new ``folder``.

    The payload is the html in UTF-8, empty if null. Of pages with equal
    payloads of ``least_bytes`` or more, the one with the smallest id is a
    response and the others revisit it. Rows that repeat an id and its payload
    are alike; a page without an id is always a response.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    drawn = rows.select("page").orderBy(F.xxhash64("page"), "page").limit(SAMPLE_RECORDS)  # few enough to broadcast
    sample = rows.join(F.broadcast(drawn), "page").limit(SAMPLE_RECORDS).collect()
    dictionary = build_dictionary([record(r["page"], r["url"], bytes(r["payload"]), None, date) for r in sample])
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches):
        known = zstandard.ZstdCompressionDict(shared.value)
        packer = zstandard.ZstdCompressor(dict_data=known)
        head = struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value + LINE_END
        for batch in batches:
            if head and batch.num_rows:
                yield pa.record_batch([pa.array([head], pa.binary())], ["value"])
                head = b""
            for begin in range(0, batch.num_rows, 256):
                rows = zip(*(c.slice(begin, 256).to_pylist() for c in batch.columns))
                yield pa.record_batch([pa.array([packer.compress(record(p, u, x, r, date)) + LINE_END for p, u, x, r in rows], pa.binary())], ["value"])

    copies = first_copies(pages, id_col, payload, least_bytes)
    routed = rows.withColumn("digest", F.sha1("payload")).join(copies, ["page", "digest"], "left").select("page", "url", "payload", "refers_to")
    routed.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("compression", "none").text(folder)


def frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    view, at, packed = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        kind, size = struct.unpack_from("<II", view, at)
        if DICTIONARY_FRAME & ~15 == kind & ~15:
            if kind == DICTIONARY_FRAME:
                packed = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, out = packed.decompressobj(), []
        while not frame.eof:
            chunk = view[at : at + CHUNK]
            out.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(out)


def parsed(data: bytes) -> tuple[str, str | None, int, str, str, str | None, bytes | None]:
    """(page, url, payload_bytes, payload_digest, record_type, refers_to, payload) of a record."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size, name = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload), digest(payload)) != (size, name):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page, refers = (fields[k][len("<urn:page:") : -1] if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return page, fields.get("WARC-Target-URI"), size, name, fields["WARC-Type"], refers, payload if whole else None


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record in ``folder``: page, url, payload_bytes, payload_digest, record_type, refers_to and, if asked for, payload.

    Ids are strings, empty for a page without one. A payload that doesn't
    match its digest is an error. A revisit's payload is null.
    """
    names = ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payloads]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    kind = files.limit(0).select(*[F.lit(None).cast(LongType() if n == "payload_bytes" else BinaryType() if n == "payload" else StringType()).alias(n) for n in names]).schema

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                some = []
                for one in frames(data.as_buffer()):
                    some.append(parsed(one)[: len(names)])
                    if len(some) == 256:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], names)
                        some = []
                if some:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], names)

    arrow = [pa.field(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names]
    return files.mapInArrow(run, kind)


def new_archive_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
