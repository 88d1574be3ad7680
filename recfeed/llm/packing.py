"""Sum-of-squares packing of token pieces into fixed-length training sequences.

A piece goes where the sum of squared counts of open sequences per remaining
gap becomes smallest. This keeps every gap size rare, so that later pieces
find a sequence they fill exactly. Pieces are dealt evenly over tasks of
bounded size and packed there, each task numbering its own sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recfeed.llm.bpe import encode_texts, tokenizer_file

#: Pieces packed together; each such set wastes about 25 sequences, however many it fills.
PIECES_PER_TASK = 131_072


class OpenSequences:
    """Sequences with room left, by the size of their gap."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def take(self, gap: int) -> int:
        """An open sequence with this gap; the whole capacity stands for a new one."""
        if gap == self.capacity:
            self.made += 1
            return self.made - 1
        self.counts[gap] -= 1
        return self.by_gap[gap].pop()

    def put(self, sequence: int, gap: int) -> None:
        if gap:
            self.counts[gap] += 1
            self.by_gap[gap].append(sequence)

    def least_squares_gap(self, size: int) -> int:
        """The gap for which placing a piece of this size gives the smallest sum of squares."""
        open_now = self.counts[size : self.capacity]
        change = 2 * (self.counts[: self.capacity - size] - open_now) + 2
        if len(change):
            change[0] = 1 - 2 * open_now[0]
            change[open_now == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * self.counts[self.capacity - size] + 1:
                return size + best
        return self.capacity

    def tightest_gap(self, size: int) -> int:
        fits = np.flatnonzero(self.counts[size : self.capacity])
        return size + int(fits[0]) if len(fits) else self.capacity


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; sizes are between 0 and ``capacity``.

    Larger pieces are placed in their order and small ones last, largest
    first, to fill gaps. The pieces of sequences still open at the end are then
    placed once more, largest first into the tightest gap. Pieces without
    tokens stay at the start of the first sequence.
    """
    sequence = np.zeros(len(sizes), np.int64)
    small = np.flatnonzero((sizes > 0) & (sizes <= capacity // 8))
    order = np.concatenate([np.flatnonzero(sizes > capacity // 8), small[np.argsort(-sizes[small], kind="stable")]])
    state = OpenSequences(capacity)
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        gap = state.least_squares_gap(size)
        sequence[i] = state.take(gap)
        state.put(sequence[i], gap - size)
    unfilled = np.zeros(max(state.made, 1), bool)
    for waiting in state.by_gap:
        unfilled[waiting] = True
    again = order[unfilled[sequence[order]]]
    final = OpenSequences(capacity)
    for i in again[np.argsort(-sizes[again], kind="stable")].tolist():
        gap = final.tightest_gap(int(sizes[i]))
        sequence[i] = state.made + final.take(gap)
        final.put(sequence[i] - state.made, gap - int(sizes[i]))
    _, sequence[order] = np.unique(sequence[order], return_inverse=True)
    by_sequence = np.lexsort((sizes > 0, sequence))
    before = np.cumsum(sizes[by_sequence]) - sizes[by_sequence]
    first = np.searchsorted(sequence[by_sequence], sequence[by_sequence])
    offset = np.empty(len(sizes), np.int64)
    offset[by_sequence] = before - before[first]
    return sequence, offset


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of every row in a sequence of ``capacity`` tokens.

    ``n_pieces`` is about how many rows there are and sets how many tasks pack
    them. Offsets within a sequence leave no gap. A null length counts as 0; a
    length over the capacity is an error. Repeated rows are placed one by one,
    and columns already named like the added ones are replaced.
    """
    rest = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*rest.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        sizes = np.concatenate([b.column(length).fill_null(0).to_numpy(zero_copy_only=False) for b in held]).astype(np.int64)
        if sizes.max() > capacity or sizes.min() < 0:
            raise ValueError(f"piece lengths must be between 0 and {capacity}")
        sequence, offset = pack_sizes(sizes, capacity)
        sequence += TaskContext.get().partitionId() << 32
        at = 0
        for b in held:
            upto = at + b.num_rows
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sequence[at:upto]), pa.array(offset[at:upto])], names=schema.names)
            at = upto

    return rest.repartition(max(1, -(-n_pieces // PIECES_PER_TASK))).mapInArrow(pack, schema)


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Documents as pieces of token ids: doc_id, piece, start, length, ids (binary).

    Every document ends in ``end_id``; a null text is only that id. A document
    over the capacity is cut into full pieces after a first one that holds the
    rest.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary, end_id=end_id)
    total = (F.length("ids") / 4).cast("int")
    first = F.when(total % capacity == 0, capacity).otherwise(total % capacity)
    counted = encoded.select("doc_id", "ids", first.alias("first"), F.ceil(total / capacity).cast("int").alias("pieces"))

    def cut(piece):
        start = F.when(piece == 0, 0).otherwise(F.col("first") + (piece - 1) * capacity)
        size = F.when(piece == 0, F.col("first")).otherwise(capacity)
        return F.struct(
            piece.alias("piece"), start.cast("long").alias("start"), size.cast("long").alias("length"), F.substring("ids", 4 * start + 1, 4 * size).alias("ids")
        )

    return counted.select("doc_id", F.inline(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), cut)))


def estimated_pieces(docs: DataFrame, capacity: int = 1024) -> int:
    """About how many pieces the documents make, at four bytes of text a token."""
    rows, size = docs.select(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return rows + size // (4 * capacity)


def packed_documents(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document piece in sequences of at most 1024 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = document_pieces(docs, vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), estimated_pieces(docs))
