"""Language identification by word frequencies, backing off to character n-grams.

A word seen in training is scored by the logarithm of its frequency in each
language. An unseen word is scored by its character n-grams, trying the longest
first and going to shorter ones until some of them are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.bpe import chunks, gather
from recfeed.llm.pretokens import LETTER, codepoint_classes
from recfeed.llm.sampling import hashed_sample
from recfeed.llm.words import mixed, run_hashes

#: Labelled documents that the frequencies are learned from.
TRAINING_DOCUMENTS = 20_000
LONGEST_NGRAM = 5
WORD = 0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Sorted feature hashes and, per feature, each language's log frequency among features of its kind."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of every key and whether the model knows it."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return rows, self.keys[rows] == keys


@dataclass
class LetterRuns:
    """Lower-case letter runs of a batch of texts."""

    values: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def features(self, size: int, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words, or of their n-grams of ``size`` letters, and the word each belongs to."""
        if words is None:
            words = np.arange(len(self.begins))
        begins, ends = self.begins[words], self.ends[words]
        if size != WORD:
            count = np.maximum(ends - begins - size + 1, 0)
            begins = gather(begins, count, np.concatenate([[0], np.cumsum(count)]))
            ends, words = begins + size, np.repeat(words, count)
        return mixed(run_hashes(self.values, begins, ends) + np.uint64(size)), words


def letter_runs(texts: list[str]) -> LetterRuns:
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\0".join(lowered) + "\0").encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(np.diff(codepoint_classes()[points] == LETTER, prepend=False))
    text_ends = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
    return LetterRuns(mixed(points.astype(np.uint64) + np.uint64(1)), edges[::2], edges[1::2], np.searchsorted(text_ends, edges[::2], side="right"))


def feature_counts(docs: DataFrame) -> DataFrame:
    """How often each language uses each word and n-gram: size, feature, lang, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, at = np.array(batch.column("lang").to_pylist(), object), 0
            for texts in chunks(t.as_py() for t in batch.column("text")):
                runs = letter_runs(texts)
                spoken, lang_of = np.unique(langs[at : at + len(texts)].astype(str), return_inverse=True)
                at += len(texts)
                for size in range(LONGEST_NGRAM + 1):
                    keys, words = runs.features(size)
                    for lang, name in enumerate(spoken):
                        found, n = np.unique(keys[lang_of[runs.text[words]] == lang], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), size)), pa.array(found.view(np.int64)), pa.array([str(name)] * len(found), pa.string()), pa.array(n)], names=["size", "feature", "lang", "n"]
                        )

    counted = docs.select("text", "lang").mapInArrow(count, "size long, feature long, lang string, n long")
    return counted.groupBy("size", "feature", "lang").agg(F.sum("n").alias("n"))


def fit_language(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every word and n-gram that occurs more than once in at most ``documents`` documents with a text and a lang."""
    usable = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = F.broadcast(hashed_sample(usable.select("doc_id"), "doc_id", documents))
    counts = feature_counts(usable.join(sample, "doc_id", "left_semi"))
    per_feature = counts.groupBy("size", "feature").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    table = per_feature.where("total > 1").drop("total").toArrow()
    keys, sizes = (table.column(c).to_numpy() for c in ("feature", "size"))
    by_lang = table.column("by_lang").combine_chunks()
    names = by_lang.keys.dictionary_encode()
    languages, rank = np.unique(np.array(names.dictionary.to_pylist(), str), return_inverse=True)
    lang = rank[names.indices.to_numpy()]
    counted = np.zeros((len(keys), len(languages)))
    counted[np.repeat(np.arange(len(keys)), np.diff(by_lang.offsets.to_numpy())), lang] = by_lang.items.to_numpy()
    scores = np.zeros_like(counted)
    for size in np.unique(sizes):
        kind = sizes == size
        scores[kind] = np.log((counted[kind] + 0.1) / (counted[kind].sum(0) + 0.1 * kind.sum()))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return LanguageModel(languages.tolist(), keys[order], scores[order].astype(np.float32))


def classify(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of every text's language (-1 without letters) and the probability the model gives it."""
    runs = letter_runs(texts)
    letters = np.bincount(runs.text, minlength=len(texts)) > 0
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    totals = np.zeros((len(texts), len(model.languages)))

    def add(words: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> None:
        for lang in range(len(model.languages)):
            totals[:, lang] += np.bincount(runs.text[words], model.scores[rows, lang] * weights, len(texts))

    keys, words = runs.features(WORD)
    rows, known = model.find(keys)
    add(words[known], rows[known], np.ones(int(known.sum())))
    unseen = words[~known]
    for size in range(LONGEST_NGRAM, 0, -1):
        keys, words = runs.features(size, unseen)
        rows, known = model.find(keys)
        rows, words = rows[known], words[known]
        per_word = np.bincount(words, minlength=len(runs.begins))
        add(words, rows, 1 / per_word[words])
        unseen = unseen[per_word[unseen] == 0]
    odds = np.exp(totals - totals.max(1, keepdims=True))
    best = totals.argmax(1)
    return np.where(letters, best, -1), np.where(letters, odds[np.arange(len(texts)), best] / odds.sum(1), 0.0)


def language_columns(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the model's probability for that language.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if nothing was learned. Other columns stay, except any named like the
    added ones. With ``keep_text`` so does ``text``, which then needs a name of its own.
    """
    rest = docs.drop(*({"lang_pred", "score"} - {text}))
    names = [c for c in rest.columns if keep_text or c != text]
    labels = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(t.as_py() or "" for t in batch.column(text)):
                best, score = classify(texts, model)
                others = batch.select(names).slice(at, len(texts)).columns
                yield pa.RecordBatch.from_arrays([*others, pa.array(labels[best].tolist(), pa.string()), pa.array(score)], names=[*names, "lang_pred", "score"])
                at += len(texts)

    schema = ", ".join([*(f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in names), "lang_pred string", "score double"])
    return rest.select(*dict.fromkeys([*names, text])).mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out())
    return language_columns(docs.select("doc_id", "held_out", "text"), fit_language(docs.where("not held_out")))
