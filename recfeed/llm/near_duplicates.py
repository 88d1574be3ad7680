"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document's shingles are XORed into parity sketches. One token changes one
bit, so the Hamming distance of two sketches is never more than the symmetric
difference of the sets. For the join, the shingles are dealt into more bands
than sets of that size may differ in, and each band's hashes are XORed: two
similar sets agree in at least one band. Sets that meet in a band are compared
by sketch, which gives clusters that no similar pair lies across, and within
these by their shingles. Sets of many thousand shingles fill a sketch so that
all look alike; large clusters of them are first split by longer sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks, gather
from recfeed.llm.components import connected_components
from recfeed.llm.shared import written
from recfeed.llm.words import Words, mixed, text_windows, words_of

SKETCH_WORDS = 32
#: Length of the second sketch, for sets of at least ``LONG_SET`` shingles.
LONG_SKETCH_WORDS = 8 * SKETCH_WORDS
LONG_SET = 1024
#: Sets compared in one task; larger groups are compared block by block.
BLOCK = 2048
#: Shingles that a set may have on average in a block of texts; with more, a block holds fewer sets.
SET_SHINGLES = 256
#: Buckets of join keys per shuffle partition. With one each, hashing leaves half of the partitions empty.
BUCKETS = 4
#: Characters sketched in one go.
SKETCHED_CHARS = 250_000
#: Words per shingle, and least similarity in percent.
SHINGLE, SIMILARITY = 5, 80


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text and hash, and the text of each.

    A text with fewer words than ``size`` has its whole sequence as one shingle.
    """
    hashes, first = text_windows(words, size)
    text = words.text_of[first]
    begin = np.cumsum(words.per_text) - words.per_text
    for short in range(1, size):
        texts = np.flatnonzero(words.per_text == short)
        whole = np.full(len(texts), short, np.uint64)
        for k in range(short):
            whole = mixed(whole * np.uint64(31) + words.hashes[begin[texts] + k])
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, texts])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


@lru_cache(maxsize=4)
def size_classes(similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least size of each class, how many tokens two similar sets there may differ in at most, and spare bands.

    Spare bands outnumber those that a set of the least size usually leaves empty.
    """
    least = [1]
    while least[-1] < 1 << 40:
        least.append(least[-1] + max(1, least[-1] // 2))
    edges = np.array(least)
    difference = most_difference(2 * (edges[1:] - 1), similarity)
    spare = np.zeros(len(difference))
    for _ in range(9):
        bands = difference + 1 + spare
        spare = np.ceil(3 + 1.5 * bands * np.exp(-edges[:-1] / bands))
    return edges[:-1], difference, spare.astype(np.int64)


def most_difference(sizes: np.ndarray, similarity: int) -> np.ndarray:
    """Largest symmetric difference of similar sets whose sizes add up to ``sizes``."""
    return sizes * (100 - similarity) // (100 + similarity)


def parity_sketches(hashes: np.ndarray, text: np.ndarray, texts: int, words: int = SKETCH_WORDS) -> np.ndarray:
    """The bytes of ``words`` 64-bit words per text: the parity of tokens per bit."""
    bits = words * 64
    counts = np.bincount(text * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=texts * bits)
    return np.packbits(counts & 1, bitorder="little").reshape(texts, words * 8)


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per text's set, equal for equal sets."""
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(7)))])
    ends = np.cumsum(sizes)
    return mixed(upto[ends] - upto[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def band_keys(hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of every text, and the text of each.

    A text takes part in its own size class and, if a set of the next class can
    still be similar, in that one. There are more bands than differences, plus
    spare ones that may be empty; only a text with more empty bands than those
    uses the empty ones as keys too.
    """
    least, difference, spares = size_classes(similarity)
    own = np.searchsorted(least, sizes, side="right") - 1
    keys, owners = [], []
    for step in (0, 1):
        size_class = own + step
        joins = (sizes > 0) & (difference[size_class] > 0)
        if step:
            joins &= 100 * sizes >= similarity * least[size_class]
        spare = spares[size_class]
        bands = np.where(joins, difference[size_class] + 1 + spare, 0)
        begin = np.cumsum(bands) - bands
        used = joins[text]
        tokens, of = hashes[used], text[used]
        slot = begin[of] + (mixed(tokens) % np.maximum(bands[of], 1).astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot = slot[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        values = np.zeros(int(bands.sum()), np.uint64)
        if len(first):
            values[slot[first]] = np.bitwise_xor.reduceat(tokens[order], first)
        filled = np.zeros(len(values), bool)
        filled[slot[first]] = True
        owner = np.repeat(np.arange(len(sizes)), bands)
        empty = np.bincount(owner[~filled], minlength=len(sizes))
        filled |= (empty > spare)[owner]
        place = (np.arange(len(values)) - begin[owner] + (size_class[owner] << 40)).astype(np.uint64)
        keys.append(mixed(mixed(values) + mixed(place))[filled])
        owners.append(owner[filled])
    return np.concatenate(keys), np.concatenate(owners)


def from_shingles(docs: DataFrame, shingle: int, schema: str, convert: Callable[..., list[pa.Array]]) -> DataFrame:
    """Rows that ``convert`` makes from the doc_ids, shingles, their texts and the set sizes of a batch."""
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks((t.as_py() or "" for t in batch.column("text")), SKETCHED_CHARS):
                hashes, text = shingles(words_of(texts, lower=True), shingle)
                doc_ids = batch.column("doc_id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(convert(doc_ids, hashes, text, np.bincount(text, minlength=len(texts))), names=names)
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(read, schema)


def sketch_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, digest and parity sketches of every document's set; ``id`` is the digest. Only long sets have a long sketch."""

    def sketch(doc_ids: pa.Array, hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
        sketches = parity_sketches(hashes, text, len(sizes))
        long = sizes >= LONG_SET
        used = long[text]
        longer = iter(parity_sketches(hashes[used], (np.cumsum(long) - 1)[text[used]], int(long.sum()), LONG_SKETCH_WORDS))
        both = [[row.tobytes() for row in sketches], [next(longer).tobytes() if one else None for one in long]]
        return [doc_ids, pa.array(sizes), pa.array(set_digests(hashes, sizes)), *(pa.array(column, pa.binary()) for column in both)]

    return from_shingles(docs, shingle, "doc_id long, n_shingles long, id long, sketch binary, long_sketch binary", sketch)


def band_rows(docs: DataFrame, shingle: int, similarity: int, buckets: int) -> DataFrame:
    """Join keys of every set, dealt into buckets by key: bucket, id, keys.

    A row holds all keys of a set in one bucket, which takes far less room in a
    shuffle than a row per key. Half of a key's bits choose the bucket. Equal
    sets that come together are joined once.
    """

    def deal(doc_ids: pa.Array, hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
        keys, owner = band_keys(hashes, text, sizes, similarity)
        digests = set_digests(hashes, sizes)
        once = np.isin(np.arange(len(sizes)), np.unique(digests, return_index=True)[1])[owner]
        keys, owner = keys[once], owner[once]
        place = owner * buckets + ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), pa.array(keys[order].astype(np.uint32).view(np.int32)))
        return [pa.array((place[first] % buckets).astype(np.int32)), pa.array(digests[place[first] // buckets]), lists]

    return from_shingles(docs, shingle, "bucket int, id long, keys array<int>", deal)


def in_blocks(groups: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the ids of large groups into blocks and make every pair of blocks a task's work: adds i and j."""
    blocks = F.ceil(F.col(size) / BLOCK)
    dealt = groups.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id", group), "blocks"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return other.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "block", "other", size)


def shared_bands(rows: DataFrame) -> DataFrame:
    """Groups of sets that meet in a band: band, size, id. Bands with the same sets are one group.

    The keys of a bucket are compared as arrays, which take a small part of the room of a row per key.
    """

    def meet(bucket: pa.Table) -> pa.Table:
        ids, once = np.unique(bucket.column("id").to_numpy(), return_index=True)
        lists = bucket.column("keys").combine_chunks().take(pa.array(once))
        keys = lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
        met = np.unique(keys << np.uint64(32) | owner)
        owner = (met & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.diff(met >> np.uint64(32), prepend=np.uint64(1 << 32)))
        sizes = np.diff(begins, append=len(met))
        begins, sizes = begins[sizes > 1], sizes[sizes > 1]
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(ids.view(np.uint64) + np.uint64(7))[owner])])
        bands, first = np.unique(mixed(upto[begins + sizes] - upto[begins] + sizes.astype(np.uint64)), return_index=True)
        begins, sizes = begins[first], sizes[first]
        members = owner[gather(begins, sizes, np.concatenate([[0], np.cumsum(sizes)]))]
        return pa.table({"band": np.repeat(bands, sizes).view(np.int64), "size": np.repeat(sizes, sizes), "id": ids[members]})

    return rows.groupBy("bucket").applyInArrow(meet, "band long, size long, id long").distinct()


def spanning_pairs(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """As few pairs as connect all that are similar; ``similar`` tells which of the given rows are similar to one."""
    waiting = np.ones(count, bool)
    found = []
    for start in range(count):
        if not waiting[start]:
            continue
        waiting[start] = False
        frontier = [start]
        while frontier and waiting.any():
            row = frontier.pop()
            others = np.flatnonzero(waiting)
            near = others[similar(row, others)]
            waiting[near] = False
            found += [(row, other) for other in near.tolist()]
            frontier += near.tolist()
    return np.array(found, np.int64).reshape(-1, 2)


def pairs_of(ids: np.ndarray, pairs: np.ndarray) -> pa.Table:
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def possible_pairs(groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs that connect all sets of each block whose sizes and sketches do not rule out that they are similar.

    A set without a sketch is judged by its size alone.
    """

    def connect(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        sizes = rows.column("n_shingles").to_numpy()
        given = rows.column("sketch").to_pylist()
        known = np.array([sketch is not None for sketch in given])
        width = max((len(sketch) for sketch in given if sketch), default=8)
        sketches = np.frombuffer(b"".join(sketch or bytes(width) for sketch in given), np.uint64).reshape(len(sizes), -1)

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            size = sizes[others]
            near = 100 * np.minimum(size, sizes[row]) >= similarity * np.maximum(size, sizes[row])
            if known[row]:
                judged = np.flatnonzero(near & known[others])
                distance = np.bitwise_count(sketches[others[judged]] ^ sketches[row]).sum(1, dtype=np.int64)
                near[judged] = distance <= most_difference(size[judged] + sizes[row], similarity)
            return near

        return pairs_of(rows.column("id").to_numpy(), spanning_pairs(len(sizes), similar))

    return groups.groupBy("band", "i", "j").applyInArrow(connect, "a long, b long")


def similar_pairs(clusters: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Pairs that connect all similar sets of each block, compared by their shingles."""

    def connect(rows: pa.Table) -> pa.Table:
        hashes, text = shingles(words_of(rows.column("text").to_pylist(), lower=True), shingle)
        sizes = np.bincount(text, minlength=rows.num_rows)
        ids = rows.column("id").to_numpy()
        own = set_digests(hashes, sizes) == ids  # a repeated doc_id may bring another text along
        token = np.unique(hashes, return_inverse=True)[1]
        users = text[np.argsort(token, kind="stable")]
        upto = np.concatenate([[0], np.cumsum(np.bincount(token))])
        begin = np.concatenate([[0], np.cumsum(sizes)])

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            tokens = token[begin[row] : begin[row + 1]]
            shared = np.bincount(np.concatenate([users[upto[t] : upto[t + 1]] for t in tokens.tolist()]), minlength=len(sizes))[others]
            return own[others] & own[row] & (100 * shared >= similarity * (sizes[others] + sizes[row] - shared))

        return pairs_of(ids, spanning_pairs(len(sizes), similar))

    return clusters.groupBy("component", "i", "j").applyInArrow(connect, "a long, b long")


def split_long_clusters(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Compare the sets of large clusters by their long sketches, where sets are long on average; the other clusters stay."""
    totals = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
    large = totals.where((F.col("shingles") > BLOCK * SET_SHINGLES) & (F.col("shingles") >= 2 * LONG_SET * F.col("size"))).select("component", "size")
    sketches = sets.where("long_sketch is not null").groupBy("id").agg(F.min("long_sketch").alias("sketch"))
    compared = in_blocks(members.drop("doc_id").join(large, "component").withColumnRenamed("component", "band"), "band", "size").join(sketches, "id", "left")
    parts = connected_components(possible_pairs(compared, similarity))
    others = members.join(large, "component", "left_anti")
    return others.unionByName(members.drop("component").join(parts, "id"))


def near_duplicate_components(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that are linked by similar shingle sets: doc_id, n_shingles, component_id.

    Words are compared without regard to the case of A-Z. Two documents link
    when their sets' Jaccard similarity is at least ``similarity`` percent;
    ``component_id`` is the smallest id that links lead to. A document without
    words, or without an id, is linked with nothing. Repeated rows are kept.
    """
    sets = written(sketch_sets(docs, shingle), "shingle-sets")
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    distinct = usable.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = in_blocks(shared_bands(band_rows(docs.where("doc_id is not null"), shingle, similarity, buckets)), "band", "size")
    clusters = written(connected_components(possible_pairs(groups.join(distinct.drop("doc_id"), "id"), similarity)), "clusters")
    found = written(clusters.join(distinct.select("id", "doc_id", "n_shingles"), "id"), "cluster-members")
    members = written(split_long_clusters(found, usable, similarity), "cluster-members")
    size = F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / SET_SHINGLES))
    dealt = in_blocks(members.drop("n_shingles").join(members.groupBy("component").agg(size.alias("size")), "component"), "component", "size")
    # How many documents are in clusters has no bound, so their ids are joined by sorting at every size and never broadcast.
    texts = docs.select("doc_id", "text").join(dealt.hint("merge"), "doc_id")
    links = connected_components(similar_pairs(texts.select("component", "i", "j", "id", "text"), shingle, similarity))
    linked = distinct.select("id", "doc_id").join(links, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = linked.join(smallest, "component").select("id", "component_id")
    label = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.drop("sketch", "long_sketch").join(labels, "id", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), label).alias("component_id"))


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % similar."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, similarity=90)
