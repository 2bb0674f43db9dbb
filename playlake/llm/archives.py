"""Web archives packed in ZIP files: written from pages, and read record by record through byte ranges.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, whose WARC records
are compressed one by one, and ``indexes/index.cdx``, a line of JSON for each record with its offset and
length.  The reader finds members by the central directory (also the ZIP64 one) and
fetches only the ranges of the records, so nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


# ---- writing ----


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, payload, its size and SHA-1, and refers_to for pages that repeat another's payload.

    Of equal payloads of at least ``least_bytes`` the page with the largest id keeps its payload;
    the others refer to it and carry none.  A null page has an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeats = F.col("holder") != F.col("page_id")
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload_bytes", "payload_digest", F.when(repeats, F.col("holder")).alias("refers_to"), F.when(F.coalesce(repeats, F.lit(False)), F.lit("")).otherwise(F.col("payload")).alias("payload")
    )


def warc_record(page_id: int, url: str | None, size: int, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Payload-Length": size,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


def pack(records: list[bytes], index: list[dict]) -> bytes:
    """A ZIP file of the two members, without the line feed that its comment consists of."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(DATA, b"".join(records))
        z.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in index))
        z.comment = b"\n"
    return out.getvalue()[:-1]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 8 << 20, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as archives of about ``archive_bytes`` below the new folder ``path``.

    Each archive is one row of Spark's text writer, which works on every file system
    and publishes only the files of tasks that succeeded.  The writer ends a row with a line feed;
    it becomes the ZIP file's comment.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[bytes] = []
        index: list[dict] = []
        size = 0
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, length, digest, refers_to, payload = (batch.column(k)[row].as_py() for k in range(6))
                record = gzip.compress(warc_record(page_id, url, length, digest, refers_to, payload.encode(), date), 4, mtime=0)
                index.append({"page_id": page_id, "offset": size, "length": len(record)})
                records.append(record)
                size += len(record)
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(records, index)], pa.binary())], ["archive"])
                    records, index, size = [], [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([pack(records, index)], pa.binary())], ["archive"])

    packed = plan_records(pages).mapInArrow(archive, "archive binary")
    packed.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


# ---- reading ----


@dataclass
class Ranges:
    """A file read by byte ranges, on any file system that Arrow can open."""

    path: str

    def __post_init__(self) -> None:
        from pyarrow import fs

        system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", self.path))
        self.file = system.open_input_file(name)
        self.size = self.file.size()

    def read(self, offset: int, length: int) -> bytes:
        return self.file.read_at(length, offset)


def members(source: Ranges) -> dict[str, tuple[int, int]]:
    """Offset and length of the stored data of each member of a ZIP file; ``source`` has size and read(offset, length).

    Compressed members can't be read by range and are left out.
    """
    tail_at = max(0, source.size - 65_557)
    tail = source.read(tail_at, source.size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    size, offset = struct.unpack("<12x2L", tail[at : at + 20])
    count = struct.unpack("<10xH", tail[at : at + 12])[0]
    if 0xFFFFFFFF in (size, offset) or count == 0xFFFF:
        locator = source.read(tail_at + at - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            size, offset = struct.unpack("<40x2Q", source.read(struct.unpack("<8xQ4x", locator)[0], 56))
    directory, at, found = source.read(offset, size), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, plain, name_size, extra_size, comment_size, local = struct.unpack("<10xH8x2L3H8xL", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + length :]
        if method == 0:
            found[name] = local, packed
        at += 46 + name_size + extra_size + comment_size
    for name, (local, length) in found.items():
        name_size, extra_size = struct.unpack("<26x2H", source.read(local, 30))
        found[name] = local + 30 + name_size + extra_size, length
    return found


def parse_record(raw: bytes) -> dict:
    """The fields of RECORD from one compressed WARC record.

    Size and digest of a response are those of the payload as read; a payload that its headers don't describe is an error.
    A revisit has no payload, so its headers tell them.
    """
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    block = rest[: int(fields["Content-Length"])]
    size, digest = int(fields["Payload-Length"]), base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = None
    if fields["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        told, size, digest = (size, digest), len(payload), hashlib.sha1(payload).hexdigest()
        if told != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: payload of {size} bytes with SHA-1 {digest}, but its headers say {told[0]} and {told[1]}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, with the payload of responses; revisits have none.

    First the archives' indexes are read, then the records, spread evenly over the tasks in runs of
    neighbours.  A folder without archives gives no rows.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                source = Ranges(name)
                inside = members(source)
                start = inside[DATA][0]
                rows = [json.loads(line) for line in source.read(*inside[INDEX]).splitlines()]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array([start + x["offset"] for x in rows], pa.int64()), pa.array([x["length"] for x in rows], pa.int64())], ["path", "offset", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = None
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for x in batch.slice(at, 500).to_pylist():
                    if source is None or source.path != x["path"]:
                        source = Ranges(x["path"])
                    rows.append(parse_record(source.read(x["offset"], x["length"])))
                yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").load(path).select("path")
    places = files.mapInArrow(locate, "path string, offset long, length long")
    return places.repartition("path", F.expr("offset div 1048576")).sortWithinPartitions("path", "offset").mapInArrow(fetch, RECORD)
