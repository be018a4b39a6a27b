"""Web pages in WARC files, compressed record by record with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.session import broadcast_if_small, ensure_importable, new_run_dir, stored, table_path
from emotide.sources.shared_files import create, open_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 4_000_000
#: A file's dictionary is built from its first records up to this size.

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, html: str | None, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page that holds the same payload, if another does."""
    payload = (html or "").encode("utf-8", "replace")
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = first is not None and first != page_id
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name[1:-1],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for these records; empty if they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(path: str, records: Iterator[bytes]) -> int:
    """Write records as frames of their own behind a frame that holds the dictionary."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    words = _dictionary(samples)
    shared = zstandard.ZstdCompressionDict(words) if words else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    count = 0
    with create(path) as out:
        if words:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        for record in chain(samples, records):
            out.write(packer.compress(record))
            count += 1
    return count


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an archive."""
    with open_file(path) as source:
        magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
        shared = None
        if magic == DICTIONARY_FRAME:
            shared = zstandard.ZstdCompressionDict(source.read(size))
        else:
            source.seek(0)
        unpacker, rest = zstandard.ZstdDecompressor(dict_data=shared), b""
        while True:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                packed = rest or source.read(1 << 16)
                if not packed:
                    return
                parts.append(frame.decompress(packed))
                rest = b""
            rest = frame.unused_data
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Write a record for every page, a file per partition, and list the files (path, records).

    Of pages with equal payloads of at least ``min_payload`` bytes, the one with
    the least page_id is written in full and the others refer to it. Rows that
    repeat that page_id with the same payload are written in full too, as are
    pages without an id if no equal page has one. A null payload is an empty one.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    folder = new_run_dir(spark, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn(
        "digest", F.when(F.octet_length(html) >= min_payload, F.sha1(html.cast("binary")))
    )
    firsts = (
        pages.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    firsts = broadcast_if_small(stored(firsts, "repeated-payloads"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), 64) for row in batch[start : start + 64].to_pylist())
        start = next(rows, None)
        if start is not None:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            records = (_record(r["page_id"], r["url"], r["html"], r["first"], date) for r in chain([start], rows))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [write_archive(path, records)]})

    joined = pages.join(firsts, "digest", "left").select("page_id", "url", "html", "first")
    return stored(joined.mapInArrow(write, "path string, records long"), "archive-index")


def read_archives(files: DataFrame) -> DataFrame:
    """Describe every record of the listed archives.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1, both of the
    full payload), record_type and refers_to.
    """
    ensure_importable(files.sparkSession)

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def describe(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
        if fields["WARC-Type"] == "revisit":
            size = int(http.rsplit(b"Content-Length: ", 1)[1])
        elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        return {
            "page_id": number(fields["WARC-Record-ID"]),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To")),
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = [describe(*record) for record in read_archive(path)]
                yield pa.RecordBatch.from_pylist(rows, types)

    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(read, RESULT)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe the records from the files."""
    return read_archives(write_archives(spark.read.parquet(table_path(folder, "pages"))))
