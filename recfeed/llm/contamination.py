"""Test passages in training documents, found with a positional inverted index.

The index is stored in segments. A segment numbers the words of some documents
and lists, for every different word, the places where it stands. Segments are
batches of Arrow files, which tasks read one at a time. A phrase is looked up
from its rarest word: that word's places, moved back to where the phrase would
begin, are intersected with those of the next rarest word, and so on. Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks
from recfeed.llm.shared import shared_folder, written
from recfeed.llm.words import BYTE_VALUES, LOWER_ASCII, run_hashes

#: Characters of text in a segment; a longer text has one of its own.
SEGMENT_CHARS = 4_000_000
#: Segments that one task searches.
TASK_SEGMENTS = 8
#: Words between two documents of a segment, so that no phrase spans both.
GAP = 64
#: Test words that are looked up at once, in pieces of texts of at most so many.
BLOCK_WORDS, PIECE_WORDS = 1 << 20, 1024
#: Places that are intersected at once.
PLACES = 1 << 17

LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
SEGMENT = "doc_ids array<long>, n_words array<long>, path string, batch int"
STORED = pa.schema([("terms", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())), ("begins", pa.list_(pa.int64()))])
MATCH = "segment long, document int, item_id long, begin long, length int"


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and words per text.

    Words are runs of letters and digits after A-Z are lower-cased; every character beyond ASCII counts as a letter.
    """
    encoded = [t.encode() for t in texts]
    data = LOWER_ASCII[np.frombuffer(b" ".join(encoded) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], LETTERS[data]]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    return run_hashes(BYTE_VALUES[data], begins, ends).view(np.int64), np.diff(np.searchsorted(begins, text_ends), prepend=0)


def one_row(lists: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in lists], names=names)


class SegmentFile:
    """An Arrow file that gets a batch per segment."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(inner, compression=None)
        self.batches = pa.ipc.new_file(self.stream, STORED, options=pa.ipc.IpcWriteOptions(compression="zstd"))
        self.count = 0

    def add(self, lists: list[np.ndarray]) -> int:
        """Write a segment; returns its batch."""
        self.batches.write(one_row([pa.array(x, k.type.value_type) for x, k in zip(lists, STORED, strict=True)], STORED.names))
        self.count += 1
        return self.count - 1

    def close(self) -> None:
        self.batches.close()
        self.stream.close()


def positional_index(docs: DataFrame) -> DataFrame:
    """Store where every word of ``text`` stands, in segments of whole documents.

    Returns where each segment is and what it holds: segment, doc_ids, n_words,
    path, batch. Documents may have missing or repeated ids; each row is a
    document. A null text has no words.
    """
    folder = shared_folder(docs.sparkSession, "positional-index")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = f"{folder}/{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            at = 0
            for texts in chunks((t.as_py() or "" for t in batch.column("text")), SEGMENT_CHARS):
                terms, n_words = term_hashes(texts)
                begins = np.concatenate([[0], np.cumsum(n_words + GAP)[:-1]])
                places = np.arange(len(terms)) + np.repeat(np.arange(len(texts)) * GAP, n_words)
                order = np.argsort(terms, kind="stable")
                distinct, firsts = np.unique(terms[order], return_index=True)
                file = file or SegmentFile(path)
                number = file.add([distinct, firsts.astype(np.int32), places[order].astype(np.int32), begins])
                held = one_row([batch.column("doc_id").slice(at, len(texts)), pa.array(n_words)], ["doc_ids", "n_words"])
                yield held.append_column("path", pa.array([path])).append_column("batch", pa.array([number], pa.int32()))
                at += len(texts)
        if file:
            file.close()

    segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SEGMENT)
    return written(segments.select(F.monotonically_increasing_id().alias("segment"), "*"), "segments")


@dataclass
class Segment:
    """One segment, with its words in ascending order of hash and each word's places ascending."""

    terms: np.ndarray
    firsts: np.ndarray
    places: np.ndarray
    begins: np.ndarray

    @classmethod
    def read(cls, path: str, batch: int) -> Segment:
        system, inner = fs.FileSystem.from_uri(path)
        with system.open_input_file(inner) as file:
            stored = pa.ipc.open_file(file).get_batch(batch)
            return cls(*(column.values.to_numpy() for column in stored.columns))

    def __post_init__(self) -> None:
        self.counts = np.diff(self.firsts, append=len(self.places))
        self.keys = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.places

    def look_up(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word in the segment, and how often it occurs, 0 if never."""
        if not len(self.terms):
            return np.zeros(phrases.shape, np.int64), np.zeros(phrases.shape, np.int64)
        number = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        return number, np.where(self.terms[number] == phrases, self.counts[number], 0)

    def rarest(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases whose words all occur, at every place of the rarest one.

        Yields phrase, place, and per phrase the words' numbers and offsets from the rarest to the most frequent.
        """
        number, count = self.look_up(phrases)
        alive = np.flatnonzero(count.all(axis=1))
        offset = np.argsort(count[alive], axis=1, kind="stable")
        number = np.take_along_axis(number[alive], offset, axis=1)
        sizes = self.counts[number[:, 0]] if len(alive) else np.zeros(0, np.int64)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        for at in range(0, upto[-1], PLACES):
            entry = np.arange(at, min(at + PLACES, upto[-1]))
            row = np.searchsorted(upto, entry, side="right") - 1
            place = self.places[self.firsts[number[row, 0]] + entry - upto[row]].astype(np.int64)
            yield alive[row], place, number[row], offset[row]

    def exact(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every phrase and place where its words stand one after the other."""
        found = [np.zeros((2, 0), np.int64)]
        for phrase, place, number, offset in self.rarest(phrases):
            begin = place - offset[:, 0]
            for k in range(1, phrases.shape[1]):
                key = (number[:, k] << 32) + begin + offset[:, k]
                stands = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key
                phrase, begin, number, offset = phrase[stands], begin[stands], number[stands], offset[stands]
            found.append(np.stack([phrase, begin]))
        return tuple(np.concatenate(found, axis=1))

    def near(self, phrases: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every phrase, begin and end of a run of at most ``within`` words that holds all its words in any order.

        Of the runs around one place of the rarest word, the first is given. A
        word that a phrase holds twice need stand there only once.
        """
        found = [np.zeros((3, 0), np.int64)]
        for phrase, place, number, _ in self.rarest(phrases):
            for back in range(within - 1, -1, -1):
                keys = (number << 32) + (place - back)[:, None]
                first = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                stands = np.where(self.keys[first] >> 32 == number, self.keys[first] & 0xFFFFFFFF, 1 << 40)
                begin, end = np.minimum(stands.min(1), place), np.maximum(stands.max(1), place) + 1
                fits = end - begin <= within
                found.append(np.stack([phrase, begin, end])[:, fits])
                phrase, place, number = phrase[~fits], place[~fits], number[~fits]
        return tuple(np.concatenate(found, axis=1))


@dataclass
class Phrases:
    """Different phrases of one length, and the items that hold each: item ``items[owners[n]:owners[n + 1]]``."""

    words: np.ndarray
    owners: np.ndarray
    items: np.ndarray


def phrases_of(pieces: pa.Table, size: int) -> list[Phrases]:
    """Every run of ``size`` words of the pieces, and shorter pieces whole, by length."""
    by_length: dict[int, tuple[list, list]] = {}
    for item, terms in zip(pieces.column("item").to_pylist(), pieces.column("terms"), strict=True):
        terms = terms.values.to_numpy()
        rows = np.lib.stride_tricks.sliding_window_view(terms, min(size, len(terms)))
        words, items = by_length.setdefault(rows.shape[1], ([], []))
        words.append(rows)
        items.append(np.full(len(rows), item))
    found = []
    for words, items in by_length.values():
        distinct, number = np.unique(np.concatenate(words), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), np.concatenate(items)], axis=1), axis=0)
        found.append(Phrases(distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return found


def item_pieces(items: DataFrame, size: int) -> DataFrame:
    """Word hashes of every item, long ones in pieces that overlap so that no phrase is lost: item, item_id, terms."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, item_id, text in zip(*(batch.column(c).to_pylist() for c in ("item", "item_id", "text")), strict=True):
                terms = term_hashes([text or ""])[0]
                step = PIECE_WORDS - size + 1
                parts = [terms[at : at + PIECE_WORDS] for at in range(0, max(len(terms) - size + 1, min(1, len(terms))), step)]
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(parts), pa.int64()), pa.array([item_id] * len(parts), pa.int64()), pa.array(parts, pa.list_(pa.int64()))], names=["item", "item_id", "terms"])

    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), "text")
    pieces = rows.mapInArrow(cut, "item long, item_id long, terms array<long>")
    return written(pieces.withColumn("piece", F.monotonically_increasing_id()), "test-items")


def passage_matches(index: DataFrame, items: DataFrame, size: int = 10, within: int | None = None) -> DataFrame:
    """Where documents of the index hold phrases of the items: segment, document, item_id, begin, length.

    A phrase is ``size`` words of an item's ``text`` in a row, or all its words if
    it has fewer. Phrases that overlap or touch in a document are one match.
    With ``within``, the words may stand in any order among so many words.
    ``document`` is the document's place in its segment, ``begin`` the number of
    words before the match. Items are looked up in blocks of bounded size.
    """
    if within is not None and not size <= within <= GAP:
        raise ValueError(f"within must be from {size} to {GAP}")
    pieces = item_pieces(items, size)
    blocks = max(1, -(-pieces.count() * PIECE_WORDS // BLOCK_WORDS))
    segments = index.select("segment", "path", "batch")
    segments = segments.repartition(max(1, -(-segments.count() // TASK_SEGMENTS)))
    found = []
    for block in range(blocks):
        part = pieces.where(F.pmod("piece", F.lit(blocks)) == block).toArrow()
        names = dict(zip(part.column("item").to_pylist(), part.column("item_id").to_pylist(), strict=True))
        found.append(written(segments.mapInArrow(segment_search(phrases_of(part, size), names, within), MATCH), "passage-matches"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def segment_search(phrases: list[Phrases], names: dict[int, int | None], within: int | None):
    """A function that finds the phrases in batches of segments."""

    def find(segment: Segment) -> Iterator[np.ndarray]:
        for group in phrases:
            if within is None:
                phrase, begin = segment.exact(group.words)
                end = begin + group.words.shape[1]
            else:
                phrase, begin, end = segment.near(group.words, within)
            owners = group.owners[phrase + 1] - group.owners[phrase]
            row = np.repeat(np.arange(len(phrase)), owners)
            place = np.arange(len(row)) - np.repeat(np.cumsum(owners) - owners, owners)
            yield np.stack([group.items[group.owners[phrase[row]] + place], begin[row], end[row]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                segment = Segment.read(batch.column("path")[n].as_py(), batch.column("batch")[n].as_py())
                item, begin, end = np.concatenate([np.zeros((3, 0), np.int64), *find(segment)], axis=1)
                order = np.lexsort((begin, item))
                item, begin, end = item[order], begin[order], end[order]
                apart = np.ones(len(item), bool)
                apart[1:] = item[1:] != item[:-1]
                shift = np.cumsum(apart) << 40
                apart[1:] |= (begin + shift)[1:] > np.maximum.accumulate(end + shift)[:-1]
                first = np.flatnonzero(apart)
                last = np.maximum.reduceat(end, first) if len(first) else end
                document = np.searchsorted(segment.begins, begin[first], side="right") - 1
                columns = [
                    pa.array(np.full(len(first), batch.column("segment")[n].as_py())),
                    pa.array(document.astype(np.int32)),
                    pa.array([names[i] for i in item[first].tolist()], pa.int64()),
                    pa.array(begin[first] - segment.begins[document]),
                    pa.array((last - begin[first]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in MATCH.split(", ")])

    return search


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: n_words, n_hit (words within test phrases), n_items, items_sha256 and contaminated.

    ``items_sha256`` is the digest of the ids of the items found, sorted as text
    and joined by commas. An item without an id marks words but is not listed, and
    an id counts once. Each row of ``docs`` gives a row, whatever its id.
    """
    index = positional_index(docs)
    matches = passage_matches(index, items, size)
    spans = F.array_sort(F.collect_set(F.struct("begin", (F.col("begin") + F.col("length")).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))

    def covered(sofar, span):
        more = F.greatest(span["end"] - F.greatest(span["begin"], sofar["end"]), F.lit(0))
        return F.struct((sofar["hit"] + more).alias("hit"), F.greatest(sofar["end"], span["end"]).alias("end"))

    hits = matches.groupBy("segment", "document").agg(F.aggregate(spans, start, covered)["hit"].alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("document", "of")).select("segment", "document", "of.doc_ids", "of.n_words")
    found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, ["segment", "document"], "left").select(
        F.col("doc_ids").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark text."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(docs, items)
