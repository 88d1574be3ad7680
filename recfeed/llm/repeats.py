"""Removal of long repeated passages by a run-length suffix index.

A byte is removed if a string of ``length`` bytes around it also starts
anywhere else. Every such string is assigned to the smallest of its k-gram
hashes, its anchor, so equal strings always have equal anchors. Passages around
anchors that occur more than once are gathered by anchor and indexed there: a
suffix array gives the run-length compressed Burrows-Wheeler transform, match
lengths are measured at the ends of its runs only, and all others follow while
streaming over the text, each at least the one before less one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks
from recfeed.llm.shared import written
from recfeed.llm.words import BASE, BYTE_VALUES, INVERSE, mixed, powers, run_hashes, words_of

#: Length of strings that may occur only once, and of the k-grams that anchor them.
LENGTH, ANCHOR = 400, 128
#: Bytes that stand for a word where passages are measured in words.
WORD_BYTES = 4
#: Bytes indexed together.
INDEX_BYTES = 1 << 19
#: Distinct passages of an anchor indexed together; more are indexed block by block.
BLOCK = 2048
#: Ends a passage in the index; no UTF-8 text has this byte.
SEPARATOR = b"\xff"
POSITION_BITS = np.uint64(31)

Encoder = Callable[[list[str]], list[bytes]]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchored_passages(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Passages that hold all strings of ``length`` bytes with one anchor.

    Returns each passage's text, its start and size there, and the hashes of its
    anchor and content. A string lies in exactly one passage of its text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    values = BYTE_VALUES[data]
    sums = np.concatenate([np.zeros(1, np.uint64), (values * powers(BASE, len(values))).cumsum()])
    grams = mixed((sums[anchor:] - sums[:-anchor]) * powers(INVERSE, len(values) - anchor + 1))
    places = np.arange(len(grams), dtype=np.uint64)
    smallest = window_minima(grams >> POSITION_BITS << POSITION_BITS | places, length - anchor + 1) & np.uint64((1 << 31) - 1)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(smallest)]
    inside = np.flatnonzero(np.arange(length, length + len(smallest)) <= ends[text])
    smallest, text = smallest[inside].astype(np.int64), text[inside]
    first = np.flatnonzero((np.diff(smallest, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(inside)) - 1
    begin, end = inside[first], inside[last] + length if len(inside) else inside[last]
    content = run_hashes(values, begin, end)
    starts = np.concatenate([[0], ends[:-1]])
    return text[first], begin - starts[text[first]], end - begin, grams[smallest[first]], mixed(content + (smallest[first] - begin).astype(np.uint64))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length among those still equal."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(size, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + size]
    order = np.argsort(keys)
    group = np.zeros(size + 1, np.int64)
    new = np.concatenate([[True], np.diff(keys[order]) != 0])
    heads = np.flatnonzero(new)
    group[order] = heads[np.cumsum(new) - 1] + 1
    compared = 8
    open_at = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_at):
        suffixes = order[open_at]
        keys = group[suffixes] << 32 | group[np.minimum(suffixes + compared, size)]
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[open_at] = suffixes
        new = np.concatenate([[True], np.diff(keys) != 0])
        group[suffixes] = open_at[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        open_at = open_at[~(new & np.append(new[1:], True))]
        compared *= 2
    return order


def common_lengths(sums: np.ndarray, inverse: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many bytes each pair of suffixes has in common, by binary search over hashes."""
    size = len(sums) - 1
    found = np.zeros(len(one), np.int64)
    step = 1 << (size.bit_length() - 1)
    while step:
        a, b = one + found, two + found
        fits = np.maximum(a, b) + step <= size
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        ends_a, ends_b = np.minimum(a + step, size), np.minimum(b + step, size)
        same = fits & ((sums[ends_a] - sums[a]) * inverse[a] == (sums[ends_b] - sums[b]) * inverse[b])
        found += np.where(same, step, 0)
        step >>= 1
    return found


def longest_matches(data: np.ndarray, least: int) -> np.ndarray:
    """Length of the longest string from each position on that also starts elsewhere.

    Lengths from ``least`` on are exact; shorter ones may come out smaller,
    which saves measuring them.
    """
    order = suffix_array(data)
    transform = data[order - 1]
    values = BYTE_VALUES[data]
    sums = np.concatenate([np.zeros(1, np.uint64), (values * powers(BASE, len(values))).cumsum()])
    inverse = powers(INVERSE, len(values) + 1)
    run_starts = np.flatnonzero((transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0)) + 1
    before, after = order[run_starts - 1], order[run_starts]
    long = np.flatnonzero(np.maximum(before, after) + least <= len(data))
    long = long[(sums[before[long] + least] - sums[before[long]]) * inverse[before[long]] == (sums[after[long] + least] - sums[after[long]]) * inverse[after[long]]]
    sampled = np.zeros(len(run_starts), np.int64)
    sampled[long] = common_lengths(sums, inverse, before[long], after[long])
    longest = np.zeros(len(data), np.int64)
    places = np.arange(len(data))
    for suffixes, edge in ((after, order[0]), (before, order[-1])):
        reach = np.full(len(data), -1, np.int64)
        reach[suffixes] = sampled + suffixes
        reach[edge] = edge
        known = np.maximum.accumulate(np.where(reach >= 0, places, 0))
        longest = np.maximum(longest, reach[known] - places)
    return longest


def repeated_runs(passages: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts of repeated strings: the passage, its first and last start.

    A passage with more than one copy stands in the index once and repeats as a
    whole; in the transform its copies would only lengthen runs.
    """
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    data = np.frombuffer(SEPARATOR.join(passages) + SEPARATOR, np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    left = (begins + sizes)[owner] - np.arange(len(data))
    repeats = ((longest_matches(data, length) >= length) | (copies[owner] > 1)) & (left >= length)
    edges = np.flatnonzero(np.diff(repeats, prepend=False, append=False))
    first, last = edges[::2], edges[1::2] - 1
    return owner[first], first - begins[owner[first]], last - begins[owner[first]]


def utf8(texts: list[str]) -> list[bytes]:
    return [text.encode() for text in texts]


def word_codes(texts: list[str]) -> list[bytes]:
    """Each text with one four-byte character for every word and nothing between them.

    There are 786,432 such characters. Two words may share one, but hardly two
    passages of many words.
    """
    words = words_of(texts)
    codes = np.empty((len(words.hashes), WORD_BYTES), np.uint8)
    codes[:, 0] = 0xF1 + words.hashes % np.uint64(3)
    for k in range(1, WORD_BYTES):
        codes[:, k] = 0x80 | words.hashes >> np.uint64(16 * k) & np.uint64(63)
    data, ends = codes.tobytes(), np.cumsum(words.per_text) * WORD_BYTES
    return [data[end - n * WORD_BYTES : end] for end, n in zip(ends.tolist(), words.per_text.tolist(), strict=True)]


def find_passages(docs: DataFrame, length: int, anchor: int, encode: Encoder) -> DataFrame:
    """The passages of all documents: doc_id, version, start, size, anchor, content."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(t.as_py() for t in batch.column("text")):
                text, start, size, anchors, contents = anchored_passages(encode(texts), length, anchor)
                own = pa.array(at + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(own), batch.column("version").take(own), *(pa.array(x.astype(np.int32)) for x in (start, size)), *(pa.array(x.view(np.int64)) for x in (anchors, contents))],
                    names=["doc_id", "version", "start", "size", "anchor", "content"],
                )
                at += len(texts)

    return docs.mapInArrow(find, "doc_id long, version int, start int, size int, anchor long, content long")


def cut_passages(docs: DataFrame, examples: DataFrame, encode: Encoder) -> DataFrame:
    """Add the bytes of one example of every distinct passage: anchor, content, copies, i, j, passage."""
    wanted = examples.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "size", "anchor", "content", "copies", "i", "j")).alias("passages"))
    names = ["anchor", "content", "copies", "i", "j", "passage"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, passages in zip(batch.column("text"), batch.column("passages"), strict=True):
                if passages.is_valid:
                    data, rows = encode([text.as_py()])[0], pa.RecordBatch.from_struct_array(passages.values)
                    spans = zip(rows.column("start").to_pylist(), rows.column("size").to_pylist(), strict=True)
                    yield pa.RecordBatch.from_arrays([*rows.select(names[:-1]).columns, pa.array([data[a : a + n] for a, n in spans], pa.binary())], names=names)

    return docs.join(wanted, ["doc_id", "version"], "left").mapInArrow(cut, "anchor long, content long, copies long, i int, j int, passage binary")


def index_passages(passages: DataFrame, length: int) -> DataFrame:
    """Runs of repeated starts per distinct passage: anchor, content, first, last.

    Passages with equal ``anchor``, ``i`` and ``j`` are indexed together.
    """
    place = ["anchor", "i", "j"]

    def index(rows: pa.Table) -> pa.RecordBatch:
        owner, first, last = repeated_runs(rows.column("passage").to_pylist(), rows.column("copies").to_numpy(), length)
        own = pa.array(owner)
        columns = [rows.column(c).take(own).combine_chunks() for c in ("anchor", "content")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["anchor", "content", "first", "last"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = pa.Table.from_batches([batch.slice(at, BLOCK)])
                held = part if held is None else pa.concat_tables([held, part])
                if held.nbytes < INDEX_BYTES:
                    continue
                keys = [held.column(c).to_numpy() for c in place]
                changes = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
                if len(changes):
                    yield index(held.slice(0, changes[-1]))
                    held = held.slice(changes[-1]).combine_chunks()
        if held is not None and held.num_rows:
            yield index(held)

    return passages.repartition(*place).sortWithinPartitions(*place).mapInArrow(grouped, "anchor long, content long, first int, last int")


def repeated_strings(texts: DataFrame, length: int, anchor: int, encode: Encoder = utf8) -> DataFrame:
    """Where strings of ``length`` bytes stand in the encoded texts that also start anywhere else: doc_id, version, begin, end."""
    passages = written(find_passages(texts.select("doc_id", "text", "version"), length, anchor, encode), "passages")
    # Written first, so that Spark can split the passages of a very common anchor over several tasks.
    again = written(passages.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    repeated = written(passages.join(again, "anchor"), "repeated-passages")
    distinct = written(repeated.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "start", "size")).alias("example")), "distinct-passages")
    blocks = distinct.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, "anchor").withColumn("block", F.pmod("content", "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    examples = dealt.select("example.*", "anchor", "content", "copies", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    runs = index_passages(cut_passages(texts, examples, encode), length)
    return repeated.join(runs, ["anchor", "content"]).select("doc_id", "version", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))


def byte_spans(text: str, spans: list[dict], words: int) -> list[tuple[int, int]]:
    """Sorted byte spans of a text; those in word codes become the whole words in them, if these are enough."""
    found = [(s["begin"], s["end"]) for s in spans if not s["coded"]]
    if len(found) < len(spans):
        places = words_of([text])
        for s in spans:
            first, last = -(-s["begin"] // WORD_BYTES), s["end"] // WORD_BYTES
            if s["coded"] and last - first >= words:
                found.append((int(places.begins[first]), int(places.ends[last - 1])))
    return sorted(found)


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, words: int = 0) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else in ``docs``.

    Replaces ``text`` by n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the remaining bytes joined; other columns stay, except any named like
    these. All strings are judged on the input, within one document or across
    several, and every copy is removed. Null texts count as empty. Repeated rows
    are copies of each other. With ``words``, passages of that many words that
    occur again are removed too, however short they are in bytes.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept")]
    text = F.coalesce("text", F.lit(""))
    # Joins never match a null id, so such a row goes by its text's hash.
    key = F.coalesce("doc_id", F.xxhash64(text))
    texts = docs.select(key.alias("doc_id"), text.alias("text"), F.hash(text).alias("version"), F.struct("doc_id", *others).alias("others"))
    spans = repeated_strings(texts, length, anchor).withColumn("coded", F.lit(False))
    if words:
        coded = repeated_strings(texts, words * WORD_BYTES, -(-words // 3) * WORD_BYTES, word_codes)
        spans = spans.union(coded.withColumn("coded", F.lit(True)))
    found = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("begin", "end", "coded")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, merged = text.as_py().encode(), []
                for span in byte_spans(text.as_py(), own.as_py() or [], words):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(merged), kept))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if rows else [pa.array([], k) for k in [pa.int64()] * 3 + [pa.binary()]]
            yield pa.RecordBatch.from_arrays([batch.column("others"), *columns], names=["others", "n_bytes", "n_removed", "n_spans", "kept"])

    # All joins take the same columns of the documents, so that these are shuffled once.
    joined = texts.join(found, ["doc_id", "version"], "left")
    schema = f"others {texts.schema['others'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(remove, schema).select(*(F.col("others")[c].alias(c) for c in ["doc_id", *others]), "n_bytes", "n_removed", "n_spans", "kept")


def whole_characters(data: str) -> Column:
    """UTF-8 bytes as text, without characters that are cut off."""
    return F.replace(F.make_valid_utf8(F.col(data).cast("string")), F.lit("\ufffd"), F.lit(""))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur again are removed.

    ``text`` is the rest as text, without characters that a cut splits.
    """
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), whole_characters("kept").alias("text"))
