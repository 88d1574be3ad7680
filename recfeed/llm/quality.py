"""Quality rules for documents and a hashed n-gram log-likelihood ratio.

Words and word pairs are hashed into buckets, whose number doubles with every
eightfold of the corpus. A document's score is the mean, over its words and pairs, of the logarithm of how much more
likely their buckets are in trusted documents than in the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks
from recfeed.llm.sampling import hashed_sample
from recfeed.llm.words import BYTE_VALUES, Words, mixed, run_hashes, text_windows, words_of

#: Labelled documents that the trusted model and the threshold are fitted on, half each.
LABELLED_DOCUMENTS = 20_000
#: Buckets per cube root of the corpus's characters.
BUCKETS = 512
#: Weight of the corpus distribution, in n-grams, when the trusted one is smoothed.
SMOOTHING = 100_000.0
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

RULE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class QualityModel:
    """Log-likelihood ratio of every bucket, and the least mean ratio of a document to keep."""

    ratios: np.ndarray
    threshold: float


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def rule_counts(words: Words) -> list[np.ndarray]:
    """The columns of ``RULE_COLUMNS`` for every text of a batch."""
    texts = len(words.per_text)
    text_begins = np.concatenate([[0], words.text_ends[:-1] + 1])

    def per_text(marks: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(marks)])
        return upto[words.text_ends] - upto[text_begins]

    inside = np.repeat(np.tile([False, True], len(words.begins)), np.diff(np.stack([words.begins, words.ends], 1).ravel(), prepend=0))
    inside = np.pad(inside, (0, len(words.data) - len(inside)))
    breaks = np.flatnonzero(words.data == 0x0A)
    line_begins = np.concatenate([[0], breaks[:-1] + 1])
    worded = np.searchsorted(words.begins, breaks) > np.searchsorted(words.begins, line_begins)
    line_begins, breaks = line_begins[worded], breaks[worded]
    line_text = np.searchsorted(words.text_ends, line_begins)
    lines = mixed(run_hashes(BYTE_VALUES[words.data], line_begins, breaks) + line_text.astype(np.uint64))
    distinct = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=texts) - np.bincount(line_text[distinct], minlength=texts)

    text_of = words.text_of
    triples, first = text_windows(words, 3)
    again = first[repeated(mixed(triples + text_of[first].astype(np.uint64)))]
    covered = np.zeros(len(text_of), bool)
    for k in range(3):
        covered[again + k] = True
    return [
        words.per_text,
        per_text(inside & (words.data & 0xC0 != 0x80)),
        per_text(SYMBOLS[words.data]),
        dup_lines,
        np.bincount(text_of[covered], minlength=texts),
    ]


def bucket_count(docs: DataFrame) -> int:
    """Buckets for a corpus: the power of two from ``BUCKETS`` times the cube root of its characters on.

    Distinct words and pairs grow more slowly than a corpus. With the cube
    root, the buckets of 100 TB still fit the memory of every task.
    """
    characters = docs.select(F.sum(F.length("text"))).first()[0] or 1
    return 1 << math.ceil(math.log2(BUCKETS * math.cbrt(characters)))


def buckets(words: Words, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``count`` buckets, a power of two, every word and word pair is in, and the text it is in."""
    pairs, first = text_windows(words, 2)
    text_of = words.text_of
    hashes = np.concatenate([words.hashes, pairs]) >> np.uint64(65 - count.bit_length())
    return hashes.astype(np.int64), np.concatenate([text_of, text_of[first]])


def mean_ratios(words: Words, ratios: np.ndarray) -> np.ndarray:
    bucket, text = buckets(words, len(ratios))
    texts = len(words.per_text)
    return np.bincount(text, ratios[bucket], texts) / np.maximum(np.bincount(text, minlength=texts), 1)


def bucket_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams per bucket in all documents and in those where ``trusted`` is true.

    Every task counts before anything is shuffled, and only the sums per bucket
    are collected.
    """
    size = bucket_count(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros((2, size), np.int64)
        for batch in batches:
            trusted = np.array(batch.column("trusted").to_pylist(), bool)
            at = 0
            for texts in chunks(t.as_py() or "" for t in batch.column("text")):
                bucket, text = buckets(words_of(texts), size)
                corpus += np.bincount(bucket, minlength=len(corpus))
                target += np.bincount(bucket[trusted[at + text]], minlength=len(target))
                at += len(texts)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, corpus[used], target[used])], names=["bucket", "corpus", "target"])

    counted = docs.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, target long")
    summed = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.zeros((2, size))
    bucket = summed.column("bucket").to_numpy()
    corpus[bucket], target[bucket] = summed.column("corpus").to_numpy(), summed.column("target").to_numpy()
    return corpus, target


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The score at which keeping documents from there on makes the fewest errors; minus infinity without both kinds."""
    if not good.any() or good.all():
        return float("-inf")
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    cut = int(errors.argmin())
    if cut == 0:
        return float("-inf")
    return float(scores[cut - 1] + scores[min(cut, len(scores) - 1)]) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Learn bucket ratios and the threshold.

    Corpus counts come from all of ``docs``. Of at most ``labelled`` labelled
    documents, half give the trusted counts (quality 1, not toxic) and half
    place the threshold. Without such labels every ratio is 0 and nothing is
    rejected.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"), F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic"))
    sample = F.broadcast(hashed_sample(marks, "doc_id", labelled).select("doc_id", "good", "toxic", (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("fits")))
    known = docs.select("doc_id", "text").join(sample, "doc_id", "left")
    corpus, target = bucket_counts(known.withColumn("trusted", F.coalesce(F.expr("good and fits and toxic = 0"), F.lit(False))))
    if not target.any():
        return QualityModel(np.zeros(len(corpus)), float("-inf"))
    share = (corpus + 0.5) / (corpus + 0.5).sum()
    ratios = np.log((target + SMOOTHING * share) / (target.sum() + SMOOTHING) / share)
    judged = quality_columns(known.where("not fits").select("good", "text"), QualityModel(ratios, 0.0)).where("not base_failed").select("good", "quality_score").collect()
    return QualityModel(ratios, best_threshold(np.array([r[1] for r in judged], float), np.array([r[0] for r in judged], bool)))


def quality_columns(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by rule counts, ``quality_score``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or with over half
    of them in repeated three-word windows. A null text has no words. Other
    columns stay, except any named like the added ones. With ``keep_text`` so does
    ``text``, which then needs a name of its own.
    """
    added = [part.split()[0] for part in RULE_COLUMNS.split(", ")] + ["quality_score", "base_failed", "kept"]
    rest = docs.drop(*(c for c in added if c != text))
    names = [c for c in rest.columns if keep_text or c != text]
    ratios = model.ratios.astype(np.float32)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(t.as_py() or "" for t in batch.column(text)):
                words = words_of(texts)
                others = batch.select(names).slice(at, len(texts)).columns
                counts = [pa.array(c.astype(np.int64)) for c in rule_counts(words)]
                yield pa.RecordBatch.from_arrays([*others, *counts, pa.array(mean_ratios(words, ratios))], names=[*names, *added[:-2]])
                at += len(texts)

    schema = ", ".join([*(f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in names), RULE_COLUMNS, "quality_score double"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = rest.select(*dict.fromkeys([*names, text])).mapInArrow(measure, schema).withColumn("base_failed", failed)
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= model.threshold))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Rule counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return quality_columns(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
