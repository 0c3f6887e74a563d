"""WARC archives compressed with Zstandard: writing pages and reading them back.

An archive starts with a skippable frame that holds the compression dictionary;
every record after it is one frame of its own, so a reader needs no more memory
than the largest record.  A payload that occurs more than once is stored once,
as a response; the other records revisit it.  Archives are written by the tasks
that hold the pages, straight to the shared storage.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of the dictionary, and the pages it is trained on, about; pages longer than LONGEST_SAMPLE are left out.
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_PAGES = 500
LONGEST_SAMPLE = 20_000
CHUNK = 1 << 20
END = b"\r\n"


@dataclass
class Record:
    """One page's record: ``payload`` is None where an earlier record holds it."""

    name: str
    kind: str
    uri: str | None
    digest: str
    length: int
    payload: bytes | None
    refers_to: str | None = None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(record: Record, date: str) -> bytes:
    """The record's bytes: named fields, an HTTP response head, and the payload if it is held here."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.length}\r\n\r\n").encode()
    block = head + (record.payload or b"")
    fields = {"WARC-Type": record.kind, "WARC-Record-ID": f"<{record.name}>", "WARC-Date": date,
              "WARC-Target-URI": record.uri and quote(record.uri, safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{record.digest}",
              "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
              "WARC-Profile": REVISIT_PROFILE if record.refers_to else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v not in (None, ""))]
    return END.join([*(x.encode() for x in lines), b"", block, b"", b""])


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    line, *rest = head.split(END)
    if not line.startswith(first):
        raise ValueError(f"expected {first!r}, found {line[:40]!r}")
    pairs = [x.decode().partition(":") for x in rest if x]
    if any(not colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {k.lower(): v.strip() for k, _, v in pairs}


def unpack_record(data: bytes) -> Record:
    """Read one record and check its lengths, and its digest where it holds the payload."""
    head, gap, rest = data.partition(END * 2)
    fields = _fields(head, b"WARC/1.")
    length = int(fields["content-length"])
    if not gap or len(rest) != length + 4 or rest[length:] != END * 2:
        raise ValueError(f"{fields.get('warc-record-id')}: the record is {len(rest) - 4} bytes long, not {length}")
    http, gap, payload = rest[:length].partition(END * 2)
    size = int(_fields(http, b"HTTP/1.")["content-length"])
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    return Record(fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), digest, size,
                  payload if kind == "response" else None, fields.get("warc-refers-to", "").strip("<>") or None)


def write_archive(out: BinaryIO, records: Iterable[Record], dictionary: bytes, date: str) -> int:
    """Write the dictionary frame and one frame a record; returns the number of records."""
    if dictionary:
        packed = zstandard.compress(dictionary)
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
    n = 0
    for n, record in enumerate(records, 1):
        out.write(compressor.compress(pack_record(record, date)))
    return n


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive one by one."""
    data = source.read(8)
    shared = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise ValueError("the dictionary frame is cut off")
        if dictionary.startswith(ZSTD_MAGIC):
            dictionary = zstandard.decompress(dictionary)
        shared, data = zstandard.ZstdCompressionDict(dictionary), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    data = data or source.read(CHUNK)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(CHUNK)):
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield unpack_record(b"".join(parts))
        data = data or source.read(CHUNK)


def train_dictionary(pages: DataFrame, html: str = "html", size: int = DICTIONARY_BYTES) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if they are too few."""
    texts = pages.select(F.col(html).alias("html")).where(F.length("html").between(1, LONGEST_SAMPLE))
    share = min(1.0, 2 * DICTIONARY_PAGES / max(1, texts.count()))
    found = [r.html.encode() for r in texts.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))
             .limit(DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(size, found).as_bytes() if len(found) >= 20 else b""
    except zstandard.ZstdError:  # the sample has too little in common
        return b""


def with_revisits(pages: DataFrame, html: str = "html", id_column: str = "page_id", least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id among those of equal payload, null for that page itself.

    Payloads under ``least_bytes`` are never referred to.
    """
    rows = pages.withColumn("_sha", F.sha2(F.coalesce(F.col(html), F.lit("")), 256))
    large = F.octet_length(F.coalesce(F.col(html), F.lit(""))) >= least_bytes
    shared = (rows.where(large).groupBy("_sha").agg(F.max(id_column).alias("_holder"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    other = ~F.col(id_column).eqNullSafe(F.col("_holder"))
    return rows.join(shared, "_sha", "left").withColumn("refers_to", F.when(other, F.col("_holder"))).drop("_sha", "_holder")


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", html: str = "html", url: str = "url",
                   id_column: str = "page_id", least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write every page to an archive under ``folder``; returns ``(path, records)`` of the archives.

    ``folder`` is a URI on storage that all executors share.  A task that runs
    again writes a new file; only the files of the tasks that counted are
    listed, and the list is checkpointed before it is returned.  A null html
    has an empty payload.  Pages with a null id are responses or revisits named
    ``urn:page:``.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    prefix = f"{folder.rstrip('/')}/pages"

    def record(row) -> Record:
        payload = (row.html or "").encode()
        name = f"urn:page:{'' if row.id is None else row.id}"
        revisit = row.refers_to is not None
        return Record(name, "revisit" if revisit else "response", row.url, payload_digest(payload), len(payload),
                      None if revisit else payload, f"urn:page:{row.refers_to}" if revisit else None)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(frames, None)
        if first is None:
            return
        frames = (f.astype(object).where(f.notna(), None) for f in chain([first], frames))
        rows = (record(row) for frame in frames for row in frame.itertuples())
        system, path = fs.FileSystem.from_uri(f"{prefix}-{uuid.uuid4().hex}.warc.zst")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out:
            n = write_archive(out, rows, dictionary, date)
        yield pd.DataFrame({"path": [f"{prefix}-{path.rpartition('/pages-')[2]}"], "records": [n]})

    marked = with_revisits(pages, html, id_column, least_bytes)
    return (marked.select(F.col(id_column).cast("string").alias("id"), F.col(url).cast("string").alias("url"),
                          F.col(html).alias("html"), F.col("refers_to").cast("string").alias("refers_to"))
            .mapInPandas(write, "path string, records long").checkpoint())


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the listed archives: ``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)``.

    A record that is cut off, or does not match its lengths or digest, fails
    the read, as does an archive with fewer records than listed.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for frame in frames:
            for uri, records in zip(frame.path, frame.records):
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_stream(path) as source:
                    rows, held, n = [], 0, 0
                    for r in read_archive(source):
                        rows.append((r.name.removeprefix("urn:page:") or None, r.length, r.digest, r.kind,
                                     r.refers_to and r.refers_to.removeprefix("urn:page:"), r.payload))
                        held, n = held + r.length, n + 1
                        if held > 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    if n != records:
                        raise ValueError(f"{uri} has {n} records, not {records}")
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to string, payload binary")
