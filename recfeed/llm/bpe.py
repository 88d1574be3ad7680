"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split by :mod:`recfeed.llm.pretokens`; each distinct piece is merged
once per worker and cached, and whole batches are assembled and decoded by
array gathers over retained offsets. Token ids travel as binary columns of
little-endian unsigned 32-bit integers, which Spark's ``crc32``, ``sha2`` and
``length`` read directly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recfeed.llm.pretokens import split_texts

#: Distinct pieces a worker remembers before it starts afresh, which bounds its memory.
CACHE_PIECES = 300_000
#: Characters encoded in one go; a longer single text is encoded alone.
CHUNK_CHARS = 500_000

#: Pieces that the tokenizers library encodes as one text.
PIECES_PER_TEXT = 200
#: How byte-level vocabularies write a blank.
BLANK = "\u0120"

IDS = np.dtype("<u4")


class PieceCache(dict):
    """Piece -> slot; unseen pieces get the next slot and wait in ``fresh`` to be encoded."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.fresh.append(piece)
        return slot


class BatchEncoder:
    """Encodes lists of texts, remembering the ids of pieces seen before."""

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """``encode_pieces`` gives the ids of pieces in any order, and where each piece's ids begin and how many it has."""
        self.encode_pieces = encode_pieces
        self._reset()

    def _reset(self) -> None:
        self.slots = PieceCache()
        self.ids = np.zeros(0, IDS)
        self.begins = self.sizes = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the offset of each text's ids (one more than texts)."""
        if len(self.slots) > CACHE_PIECES:
            self._reset()
        pieces, per_text = split_texts(texts)
        slots = self.slots
        found = np.fromiter((slots[p] for p in pieces), np.int64, len(pieces))
        if slots.fresh:
            ids, begins, sizes = self.encode_pieces(slots.fresh)
            self.begins = np.concatenate([self.begins, len(self.ids) + begins])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            slots.fresh = []
        begins, sizes = self.begins[found], self.sizes[found]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[gather(begins, sizes, upto)]
        return ids, upto[np.concatenate([[0], np.cumsum(per_text)])]


def gather(begins: np.ndarray, sizes: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``begins`` and have ``sizes`` elements, one after another."""
    return np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the adjacent pair of lowest rank until no pair has one.

    Pairs wait in a heap, so that a word of very many letters takes little more
    than linear time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Tokens begin at the offsets that are left; each knows where its neighbours begin.
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at : at + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, at, end = heappop(waiting)
        middle = after[at]
        # A pair is out of date once one of its tokens has been joined to another.
        if middle >= size or after[middle] != end:
            continue
        after[at], after[middle] = end, size
        if end < size:
            before[end] = at
            add_pair(waiting, ranks, piece, at, after[end])
        if before[at] >= 0:
            add_pair(waiting, ranks, piece, before[at], end)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def add_pair(waiting: list[tuple[int, int, int]], ranks: dict[bytes, int], piece: bytes, begin: int, end: int) -> None:
    """Queue the two tokens that span ``begin`` to ``end`` if they join to a known one; the leftmost of equal rank comes first."""
    if (rank := ranks.get(piece[begin:end])) is not None:
        heappush(waiting, (rank, begin, end))


def merged_pieces(ranks: dict[bytes, int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, begins and sizes of pieces by :func:`merge_piece`."""
    found = [merge_piece(p.encode(), ranks) for p in pieces]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for ids in found for i in ids), IDS, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes


def library_pieces(library, with_blank: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, begins and sizes of pieces by the tokenizers library.

    A blank before a non-space always begins a piece, so pieces that begin so
    can share a text, which saves most of the cost of a call: there, the ids
    whose token begins with a blank (``with_blank``) begin the pieces. The
    other pieces are encoded one by one.
    """
    joins = np.fromiter((p[0] == " " and len(p) > 1 and not p[1].isspace() for p in pieces), bool, len(pieces))
    shared = [p for p, join in zip(pieces, joins.tolist(), strict=True) if join]
    texts = ["".join(shared[i : i + PIECES_PER_TEXT]) for i in range(0, len(shared), PIECES_PER_TEXT)]
    together = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    alone = [e.ids for e in library.encode_batch_fast([p for p, join in zip(pieces, joins.tolist(), strict=True) if not join], add_special_tokens=False)]
    ids = np.array([i for part in together for i in part], IDS)
    starts = np.flatnonzero(with_blank[ids])
    single = np.fromiter(map(len, alone), np.int64, len(alone))
    begins = np.empty(len(pieces), np.int64)
    begins[joins] = starts
    begins[~joins] = len(ids) + np.cumsum(single) - single
    sizes = np.empty(len(pieces), np.int64)
    sizes[joins] = np.diff(starts, append=len(ids))
    sizes[~joins] = single
    return np.concatenate([ids, np.array([i for part in alone for i in part], IDS)]), begins, sizes


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """The encoder of a vocabulary file, kept by a worker across tasks.

    A ``.tiktoken`` rank file is merged here. A ``.json`` file is a tokenizers
    vocabulary; that library encodes the distinct pieces, and strings of
    special tokens within a text count as ordinary text.
    """
    if path.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        library.encode_special_tokens = True
        with_blank = np.array([(library.id_to_token(i) or "").startswith(BLANK) for i in range(library.get_vocab_size())])
        return BatchEncoder(partial(library_pieces, library, with_blank))
    ranks = read_ranks(path)
    return BatchEncoder(partial(merged_pieces, ranks))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each id's bytes begin (one more than ids)."""
    tokens = sorted(read_ranks(path).items(), key=lambda kv: kv[1])
    sizes = np.zeros(tokens[-1][1] + 1, np.int64)
    for token, rank in tokens:
        sizes[rank] = len(token)
    return np.frombuffer(b"".join(t for t, _ in tokens), np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def chunks(texts: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``chars`` characters; a longer text is alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of slices of ``flat``; offsets count elements."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * flat.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(flat))]).cast(pa.binary())


def encode_column(texts: pa.Array, path: str, end_id: int | None = None) -> pa.Array:
    """Ids of every text as binary; a null text counts as empty, ``end_id`` closes each one if given."""
    coder, columns = encoder(path), []
    for part in chunks([t or "" for t in texts.to_pylist()]):
        ids, offsets = coder.encode(part)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        columns.append(binary_array(ids, offsets))
    return pa.concat_arrays(columns) if columns else pa.array([], pa.binary())


def decode_column(ids: pa.Array, path: str) -> pa.Array:
    """The bytes that every binary column of ids stands for."""
    flat, begins = token_bytes(path)
    columns = []
    for value in ids:
        tokens = np.frombuffer(value.as_py() or b"", IDS)
        sizes = begins[tokens + 1] - begins[tokens]
        columns.append(flat[gather(begins[tokens], sizes, np.concatenate([[0], np.cumsum(sizes)]))].tobytes())
    return pa.array(columns, pa.binary())


def with_column(df: DataFrame, source: str, name: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with binary column ``name`` computed from ``source`` in Arrow batches."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(batch.column(source))], names=[*batch.schema.names, name])

    rest = df.drop(name)
    return rest.mapInArrow(batches, T.StructType([*rest.schema.fields, T.StructField(name, T.BinaryType())]))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", end_id: int | None = None) -> DataFrame:
    """Add the token ids of column ``text`` as binary column ``ids``.

    Null and empty texts get no ids (only ``end_id`` where one is asked for).
    Rows are kept as they are, repeated ones included; a column already named
    ``ids`` is replaced.
    """
    return with_column(df, text, ids, lambda column: encode_column(column, vocabulary, end_id))


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of column ``ids`` stand for; null ids decode to no bytes."""
    return with_column(df, ids, decoded, lambda column: decode_column(column, vocabulary))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
