"""What each document filter removes, alone and after every order of the others.

Each filter's failing rows are kept as sorted lists of row ids, one per part of
the corpus and range of ids. Within a range the lists are merged: every id of the
shorter list is searched in the longer one. The sizes of the unions and
differences add up over the ranges, so no task ever holds a whole part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks
from recfeed.llm.shared import written
from recfeed.llm.words import words_of

#: Ids that one list covers.
RANGE = 1 << 16
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))

SIZES = ("removed", "redundant", "good_lost", "toxic_lost")


def text_filters(texts: list[str]) -> list[np.ndarray]:
    """Whether each text fails A, B, C and D.

    A: fewer than 50 words. B: under 65 % of the words are different. C: over 5 %
    of the characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    words = words_of(texts)
    text_of = words.text_of
    order = np.lexsort((words.hashes, text_of))
    hashes, ordered = words.hashes[order], text_of[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (ordered[1:] != ordered[:-1])
    distinct = np.bincount(ordered[new], minlength=len(texts))
    begins = np.concatenate([[0], words.text_ends[:-1] + 1])

    def within(marks: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(marks)])
        return upto[words.text_ends] - upto[begins]

    capitals, symbols = within(CAPITALS[words.data]), within(SYMBOLS[words.data])
    chars = within(words.data & 0xC0 != 0x80)
    return [words.per_text < 50, 100 * distinct < 65 * words.per_text, 100 * capitals > 5 * chars, symbols > 0]


def failing_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: part, doc_id, whether it fails A to E, and whether it is labelled good or toxic.

    E: the text equals that of a document with a smaller id. A document without an
    id is not compared in E and has no labels.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text").to_pylist()):
                rest = batch.select(["part", "doc_id", "digest"]).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, text_filters(texts))], names=[*rest.schema.names, *"ABCD"])
                at += len(texts)

    text = F.coalesce("text", F.lit(""))
    given = docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    judged = written(given.mapInArrow(judge, "part string, doc_id long, digest binary, A boolean, B boolean, C boolean, D boolean"), "judged-documents")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = written(first.where("first < last").select("digest", "first"), "repeated-texts")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = judged.join(repeated, "digest", "left").join(marks, "doc_id", "left")
    yes = lambda column: F.coalesce(column, F.lit(False))
    return rows.select("part", "doc_id", *"ABCD", yes(F.col("first") < F.col("doc_id")).alias("E"), yes(F.col("good")).alias("good"), yes(F.col("toxic")).alias("toxic"))


def posting_lists(rows: DataFrame, lists: list[str]) -> DataFrame:
    """Sorted row ids for which each of the boolean columns holds, per part and range of ids, with the number of rows.

    Rows are numbered by part and document, so a large part fills many ranges and
    a small one few. Repeated and missing document ids have row ids of their own.
    """
    ordered = rows.repartitionByRange("part", "doc_id", F.xxhash64(*lists)).sortWithinPartitions("part", "doc_id")
    numbered = written(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    ids = [F.array_sort(F.collect_list(F.when(F.col(c), F.col("row")))).alias(c) for c in lists]
    return numbered.groupBy("part", F.floor(F.col("row") / RANGE).alias("range")).agg(F.count("*").alias("rows"), *ids)


def held(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each id is in the sorted list ``others``, and the place where it is or would be."""
    places = np.searchsorted(others, ids)
    if not len(others):
        return np.zeros(len(ids), bool), places
    return others[np.minimum(places, len(others) - 1)] == ids, places


def merged_sizes(lists: dict[str, np.ndarray], marks: list[np.ndarray]) -> Iterator[tuple[str, str, int, int, list[int]]]:
    """For each set of filters and each further one: how many ids only the further one adds, shares, and adds per mark."""
    unions = {"": np.zeros(0, np.int64)}
    for size in range(len(lists)):
        for before in map("".join, combinations(lists, size)):
            union = unions[before]
            for name, ids in lists.items():
                if name in before:
                    continue
                known, places = held(ids, union)
                added = ids[~known]
                yield before, name, len(added), len(ids) - len(added), [int(held(added, mark)[0].sum()) for mark in marks]
                merged = "".join(sorted(before + name))
                if merged not in unions:
                    unions[merged] = np.insert(union, places[~known], added)


def interaction_sizes(postings: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """Per part, set of earlier filters and next filter: ids removed, ids already gone, and marked ids removed."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, part in enumerate(batch.column("part").to_pylist()):
                ids = {c: batch.column(c)[n].values.to_numpy() for c in [*filters, *marks]}
                sizes = merged_sizes({c: ids[c] for c in filters}, [ids[m] for m in marks])
                before, name, removed, redundant, lost = zip(*sizes, strict=True)
                columns = [[part] * len(name), before, name, removed, redundant, *zip(*lost, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "before", "filter", *SIZES])

    sizes = postings.select("part", *filters, *marks).mapInArrow(merge, f"part string, before string, filter string, {', '.join(f'{s} long' for s in SIZES)}")
    return sizes.groupBy("part", "before", "filter").agg(*(F.sum(s).alias(s) for s in SIZES))


def filter_orders(spark: SparkSession, filters: str) -> DataFrame:
    """Every order of the filters, one row per step: filter_order, step, filter, and the earlier filters sorted."""
    steps = [("".join(order), n + 1, name, "".join(sorted(order[:n]))) for order in permutations(filters) for n, name in enumerate(order)]
    return spark.createDataFrame(steps, "filter_order string, step int, filter string, before string")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of all their orders, per value of ``source``.

    Returns part, filter_order, step, kept, removed, redundant (failing, but
    removed earlier), unique_fails (failing this filter alone), good_lost and
    toxic_lost (removed, and so labelled) and shapley (what the filter removes,
    summed over all orders). ``text_filters`` and ``failing_rows`` say what the
    filters A to E are. A null text is empty and a null source the part ''. Every
    row counts, also where ids are missing or repeat.
    """
    filters, marks = "ABCDE", ["good", "toxic"]
    postings = written(posting_lists(failing_rows(docs, labels), [*filters, *marks]), "posting-lists")
    sizes = written(interaction_sizes(postings, filters, marks), "interaction-sizes")
    steps = F.broadcast(filter_orders(docs.sparkSession, filters))
    taken = sizes.join(steps, ["before", "filter"])
    shapley = taken.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    alone = sizes.where(F.length("before") == len(filters) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    total = postings.groupBy("part").agg(F.sum("rows").alias("rows"))
    gone = taken.groupBy("part", "filter_order").agg(F.array_sort(F.collect_list(F.struct("step", "removed"))).alias("steps"))
    upto = F.aggregate(F.slice("steps", F.lit(1), F.col("step")), F.lit(0).cast("long"), lambda sum_, s: sum_ + s["removed"])
    whole = taken.join(gone, ["part", "filter_order"]).join(total, "part").join(alone, ["part", "filter"]).join(shapley, ["part", "filter"])
    return whole.select("part", "filter_order", "step", (F.col("rows") - upto).alias("kept"), "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark, sf_dir: str) -> DataFrame:
    """Filter interactions over all documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(docs, labels)
