"""Compressed files of token ids in document order.

A file holds blocks of ids coded by :mod:`recfeed.llm.range_coder`, each with a
checksum, and a footer with the block sizes and its documents' ids and lengths:

    blocks | block table (coded bytes, crc32) | document table (doc_id, has an id, tokens)
           | blocks, documents, ids, bits per id | magic

All numbers are little-endian. A manifest table names the files in order and
counts the ids before each.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recfeed.llm.bpe import IDS, encode_column, tokenizer_file
from recfeed.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from recfeed.llm.shared import shared_folder, written

MAGIC = b"TOKIDS01"
#: Blocks coded side by side, which bounds a task's memory.
LANES = 512
#: Documents whose ids are held at once before they are added to a file.
ENCODED_ROWS = 512
BLOCK_TABLE = np.dtype([("size", "<u4"), ("crc32", "<u4")])
DOCUMENT_TABLE = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("tokens", "<u8")])
FOOTER = struct.Struct("<QQQB")


class TokenFileWriter:
    """Writes documents' ids one after another."""

    def __init__(self, path: str, id_bits: int) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(inner, compression=None)
        self.id_bits, self.count = id_bits, 0
        self.waiting = [np.zeros(0, IDS)]
        self.held = 0
        self.blocks: list[tuple[int, int]] = []
        self.documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.count += len(ids)
        if self.held >= LANES * BLOCK_IDS:
            self.code(whole=True)

    def code(self, whole: bool) -> None:
        """Write the waiting ids; ``whole`` leaves those that do not fill a block."""
        ids = np.concatenate(self.waiting)
        upto = len(ids) // BLOCK_IDS * BLOCK_IDS if whole else len(ids)
        for at in range(0, upto, LANES * BLOCK_IDS):
            part = ids[at : min(at + LANES * BLOCK_IDS, upto)]
            blocks = np.zeros((-(-len(part) // BLOCK_IDS), BLOCK_IDS), IDS)
            blocks.ravel()[: len(part)] = part
            for coded in encode_blocks(blocks, self.id_bits):
                self.file.write(coded)
                self.blocks.append((len(coded), zlib.crc32(coded)))
        self.waiting, self.held = [ids[upto:].copy()], len(ids) - upto

    def close(self) -> None:
        self.code(whole=False)
        self.file.write(np.array(self.blocks, BLOCK_TABLE).tobytes() + np.array(self.documents, DOCUMENT_TABLE).tobytes())
        self.file.write(FOOTER.pack(len(self.blocks), len(self.documents), self.count, self.id_bits) + MAGIC)
        self.file.close()


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of a file and its ids; a block that does not match its checksum is an error."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_file(inner) as file:
        end = file.size() - len(MAGIC)
        if file.read_at(len(MAGIC), end) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n_blocks, n_documents, count, id_bits = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
        begin = end - FOOTER.size - n_documents * DOCUMENT_TABLE.itemsize
        documents = np.frombuffer(file.read_at(n_documents * DOCUMENT_TABLE.itemsize, begin), DOCUMENT_TABLE)
        begin -= n_blocks * BLOCK_TABLE.itemsize
        table = np.frombuffer(file.read_at(n_blocks * BLOCK_TABLE.itemsize, begin), BLOCK_TABLE)
        begins = np.cumsum(table["size"], dtype=np.int64) - table["size"]
        held, block = np.zeros(0, IDS), 0
        for doc_id, has_id, tokens in documents.tolist():
            parts, size = [held], len(held)
            while size < tokens:
                lanes = slice(block, block + LANES)
                data = file.read_at(int(table["size"][lanes].sum()), int(begins[block]))
                coded = [data[a : a + n] for a, n in zip((begins[lanes] - begins[block]).tolist(), table["size"][lanes].tolist(), strict=True)]
                if [zlib.crc32(one) for one in coded] != table["crc32"][lanes].tolist():
                    raise ValueError(f"{path} has a damaged block from number {block} on")
                ids = np.ascontiguousarray(decode_blocks(coded, BLOCK_IDS, id_bits), IDS)
                parts.append(ids.ravel())
                size += ids.size
                block += len(coded)
            ids = np.concatenate(parts) if len(parts) > 1 else held
            yield (doc_id if has_id else None), ids[:tokens]
            held = ids[tokens:]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, id_bits: int = 16) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; returns the manifest: file, path, start, tokens.

    Every document ends in ``end_id``, and a null text is only that. Documents
    without an id come first. ``id_bits`` is the length of the largest id. Texts
    are encoded where they are written, so that a task needs one Python process.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, out = TaskContext.get().partitionId(), None
        path = f"{folder}/{number:06d}-{uuid.uuid4().hex}.tokens"
        for rows in (batch.slice(at, ENCODED_ROWS) for batch in batches for at in range(0, batch.num_rows, ENCODED_ROWS)):
            out = out or TokenFileWriter(path, id_bits)
            for doc_id, ids in zip(rows.column("doc_id"), encode_column(rows.column("text"), vocabulary, end_id), strict=True):
                out.add(doc_id.as_py(), np.frombuffer(ids.as_py(), IDS))
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([path]), pa.array([out.count], pa.int64())], names=["file", "path", "tokens"])

    files = written(docs.select("doc_id", "text").sort("doc_id").mapInArrow(write, "file long, path string, tokens long"), "token-files")
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    return files.select("file", "path", before.alias("start"), "tokens")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the files: doc_id, start (ids before it in all files) and ids (binary). Each file is a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "start", "ids"])

        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows, size = [], 0
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, start, ids.tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size > LANES * BLOCK_IDS:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return manifest.select("path", "start").repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_ids(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from compressed files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    manifest = write_token_files(docs, shared_folder(spark, "tokens"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
