"""WARC archives of pages, compressed record by record with a dictionary the archive carries.

An archive (``.warc.zst``) starts with a skippable Zstandard frame that holds a
dictionary built from its own first records; then each WARC record is a frame of
its own, compressed with that dictionary, so a record can be read alone and
small pages still compress well.  A page whose payload equals an earlier one is
written as a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import keep, read_columns, spread
from tabulon.session import new_output_dir

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 << 10
#: Records at the start of an archive that its dictionary is built from hold about so many bytes.
SAMPLE_BYTES = 2 << 20
_CHUNK = 64 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    kind = "response" if refers_to is None else "revisit"
    uri = quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """Zstandard dictionary of some records; empty if they are too few or too small to build one from."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    if len(records) < 8 or size < 1024:
        return b""
    try:
        # Set values for the segment length and hash size build one dictionary instead of comparing many.
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(sink, records: Iterator[bytes]) -> int:
    """Write ``records`` to ``sink`` with their dictionary in front; returns how many there are."""
    sample, size, n = [], 0, 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    # The dictionary builder takes short samples best.
    words = build_dictionary([r[: 32 << 10] for r in sample])
    sink.write(DICTIONARY_MAGIC + len(words).to_bytes(4, "little") + words)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None, write_checksum=True)
    for n, record in enumerate(chain(sample, records), 1):
        sink.write(packer.compress(record))
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, read in small chunks."""
    head = source.read(8)
    if head[:4] != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    words = source.read(int.from_bytes(head[4:], "little"))
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    data = source.read(_CHUNK)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(_CHUNK)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[: int(headers["Content-Length"])]
        data = data or source.read(_CHUNK)


def revisited_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the ``pages`` (page_id, digest, size) whose payload a smaller page_id has too.

    Only ids and digests are shuffled, and those of one payload are summed up
    before they meet, however many copies there are.
    """
    slim = pages.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where("last > refers_to").drop("last")
    return slim.join(shared, "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder``, a URI or path that all executors share.

    The payload is the html in UTF-8 (a null one is empty).  Of pages with equal
    payloads of at least ``least_revisit_bytes``, the one with the smallest
    page_id is written in full and the others refer to it; a page without
    page_id, and rows that repeat the smallest page_id, are written in full.
    Returns the archives: path and n_records.  A repeated task writes an archive
    of its own; only those of finished tasks are listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    again = revisited_pages(rows.withColumn("size", F.octet_length("html")), least_revisit_bytes)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        columns = ("page_id", "url", "html", "refers_to")
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in columns), strict=True))
        records = (page_record(p.as_py(), u.as_py(), h.as_py().encode(), r.as_py(), date) for p, u, h, r in rows)
        with store.open_output_stream(inner) as sink:
            n = write_archive(sink, records)
        yield pa.record_batch({"path": [path], "n_records": pa.array([n], pa.int64())})

    joined = rows.join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return keep(joined.mapInArrow(archive, "path string, n_records long"), "warc_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed ``archives``: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
        schema = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
        ])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(inner) as source:
                    for headers, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                            raise ValueError(f"{path}: a payload differs from its digest")
                        rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"]))
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return spread(archives.select("path"), "path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return what the archives say of each."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    return read_archives(write_archives(pages, new_output_dir(spark, "llm/warc")))
