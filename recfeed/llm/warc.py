"""WARC archives in seekable Zstandard bundles.

Records are grouped into independently compressed frames. A footer in the
seekable format (a skippable frame that plain decompressors pass over) lists
the frames' sizes, and an index maps every record to its frame and its offset
there, so one record can be read without the rest of a bundle.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.shared import shared_folder, written

#: Bytes of records in a frame before it is closed; one larger record fills a frame alone.
FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id long, path string, frame long, offset long, length long"
RECORDS = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that refers to the record holding an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record at a position as a row of ``RECORDS``, and where the next one begins."""

    def fields(begin: int) -> tuple[dict[str, str], int]:
        end = data.index(b"\r\n\r\n", begin)
        lines = data[begin:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    def page(uri: str) -> int | None:
        number = uri.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    head, body = fields(at)
    end = body + int(head["Content-Length"])
    http, begin = fields(body)
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = data[begin:end] if head["WARC-Type"] == "response" else None
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
    refers_to = page(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
    row = (page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], refers_to, int(http["Content-Length"]), digest, payload)
    return row, end + 4


class BundleWriter:
    """Writes records to one bundle and remembers where they are."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.path = path
        self.file = system.open_output_stream(inner, compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.held: list[bytes] = []
        self.size = 0

    def add(self, record_id: int | None, record: bytes) -> tuple:
        """The record's row of ``INDEX``."""
        if self.held and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        place = (record_id, self.path, len(self.frames), self.size, len(record))
        self.held.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads frames of a bundle by its seek table."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)

    def records(self) -> Iterator[tuple]:
        for number in range(len(self.frames)):
            data, at = self.frame(number), 0
            while at < len(data):
                row, at = parse_record(data, at)
                yield row


def read_record(path: str, frame: int, offset: int) -> tuple:
    """One record as a row of ``RECORDS``, from its place in the index."""
    return parse_record(BundleReader(path).frame(frame), offset)[0]


def with_first_copies(pages: DataFrame, record_id: str, payload: str) -> DataFrame:
    """Add ``refers_to``: the smallest id among equal payloads, or null for that row itself.

    Ids and digests alone are compared; payloads only meet the ids and digests
    of revisits, as an id may repeat with another payload.
    """
    pages = pages.drop("refers_to", "copy", "digest").withColumn("digest", F.sha1(F.coalesce(payload, F.lit(""))))
    digests = pages.select(F.col(record_id).alias("copy"), "digest").where("copy is not null")
    first = digests.groupBy("digest").agg(F.min("copy").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Written first, so that Spark can split the pages of a very common payload over several tasks.
    first = written(first, "repeated-payloads")
    revisits = digests.join(first, "digest").where("copy <> refers_to").select(F.col("copy").alias(record_id), "digest", "refers_to").distinct()
    return pages.join(revisits, [record_id, "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record per row to bundles in ``folder``; returns the index of all records.

    A null payload is written as an empty one. Of records with equal payloads
    the one with the smallest id holds it and the others are revisits; a row
    without an id holds its own. Each attempt of a task writes a file of its
    own name, and only files of successful attempts are in the index.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_first_copies(pages.select(record_id, url, payload), record_id, payload).select(record_id, url, payload, "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            bundle = bundle or BundleWriter(f"{folder}/bundles/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst")
            places = []
            for page, address, text, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                places.append(bundle.add(page, format_record(page, address, (text or "").encode(), refers_to, date)))
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*places, strict=True))], names=["record_id", "path", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return written(rows.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles that an index names, read frame by frame in as many tasks as there are bundles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in BundleReader(path).records():
                    held.append(row if payloads else (*row[:-1], None))
                    size += row[4] if payloads else 100
                    if size > FRAME_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)

    paths = index.select("path").distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write every page to archives and list the records read back from them."""
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), shared_folder(spark, "archives"))
    return read_archives(index, payloads=False).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
