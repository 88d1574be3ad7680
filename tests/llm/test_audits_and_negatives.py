"""Filter audits, test passages in documents and hard negatives against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recfeed.llm import contamination, hard_negatives
from recfeed.llm.contamination import contaminated_documents, passage_matches, positional_index
from recfeed.llm.filter_audit import filter_interactions

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def wanted_hits(texts, items, size):
    """Per text: words, words within a phrase, and the ids of the items found."""
    for words in map(terms, texts):
        hit, found = set(), set()
        for item_id, text in items:
            item = terms(text)
            n = min(size, len(item))
            phrases = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in phrases:
                    hit.update(range(k, k + n))
                    found |= {str(item_id)} - {"None"}
        yield len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1 << 20, 3072])
def test_contamination_matches_brute_force(spark, documents, odd_texts, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(contamination, "PIECE_WORDS", 16)
    monkeypatch.setattr(contamination, "PLACES", 50)
    pick = random.Random(4)

    def say(n):
        return " ".join(pick.choice("the a É-tude b2 c_d e'f 漢字 Z").strip() or "x" for _ in range(n))

    items = [(n, say(pick.choice([2, 5, 6, 40]))) for n in range(12)] + [(3, "x"), (None, say(9)), (50, None), (51, "..."), (52, "long long long")]
    texts = [t for t in odd_texts if len(t or "") < 10_000] + ["long " * 300] + [f"{say(9)} {pick.choice(items)[1]}! {say(20)} {(pick.choice(items)[1] or '').upper()}" for _ in range(40)]
    docs = documents(texts).withColumn("segment", F.lit("clash")).withColumn("n_hit", F.col("doc_id"))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("begin", F.lit(0))
    rows = {r.doc_id: r for r in contaminated_documents(docs.repartition(3), benchmark, 6).collect()}
    for n, (n_words, n_hit, found) in enumerate(wanted_hits(texts, items, 6)):
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(rows[n]) == (n, n_words, n_hit, len(found), digest, n_hit > 0)


def test_contamination_with_repeated_and_missing_ids_and_empty_tables(spark, documents):
    docs = documents(["one two three", "one two three", "four"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.lit(7)))
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert sorted(((r.doc_id, r.n_hit) for r in contaminated_documents(docs, items).collect()), key=str) == [(7, 0), (7, 2), (None, 2)]
    assert {r.n_hit for r in contaminated_documents(docs, items.limit(0)).collect()} == {0}
    assert contaminated_documents(docs.limit(0), items).count() == 0


def test_index_rows_do_not_grow_with_the_words_of_a_segment(documents):
    index = positional_index(documents(["some words " * 50_000]))
    assert index.select(F.explode("n_words")).first()[0] == 100_000
    assert index.toArrow().nbytes < 1_000


def test_words_near_each_other_match_in_any_order(spark, documents):
    pick = random.Random(8)
    texts = [" ".join(pick.choice("abcdefgh") for _ in range(30)) for _ in range(25)] + ["a x b", "c"]
    items = [(0, "a b c"), (1, "h g"), (2, "e e d")]
    found = passage_matches(positional_index(documents(texts)), spark.createDataFrame(items, "item_id long, text string"), size=3, within=5)
    places = positional_index(documents(texts)).select("segment", F.posexplode("doc_ids").alias("document", "doc_id"))
    got = {(r.doc_id, r.item_id) for r in found.join(places, ["segment", "document"]).collect()}
    want = {(n, item) for n, text in enumerate(texts) for item, words in items for k in range(30) if set(words.split()) <= set(text.split()[k : k + 5])}
    assert got == want
    with pytest.raises(ValueError, match="within"):
        passage_matches(found, found, size=10, within=3)


def failing(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), doc_id is not None and first[text] < doc_id]
    return {f for f, fail in zip("ABCDE", fails, strict=True) if fail}


def test_filter_interactions_match_brute_force(spark, odd_texts):
    pick = random.Random(9)

    def say():
        return " ".join(pick.choice(["Word", "é", "a%", f"w{pick.randrange(90)}", f"v{pick.randrange(900)}"]) for _ in range(pick.choice([9, 49, 50, 80])))

    texts = [*odd_texts, *(say() for _ in range(60))]
    texts += pick.choices(texts, k=40)
    ids = [*range(len(texts) - 3), 5, None, None]
    sources = [pick.choice(["hot", "hot", "hot", "b", None, ""]) for _ in texts]
    labels = [(n, pick.choice([0, 1, None]), pick.choice([0, 1])) for n in range(0, 100, 2)] + [(None, 1, 1)]
    docs = spark.createDataFrame(list(zip(ids, texts, sources, strict=True)), "doc_id long, text string, source string").withColumn("part", F.lit(1)).withColumn("A", F.lit("x"))
    marks = {n: (quality == 1, toxic == 1) for n, quality, toxic in labels if n is not None}
    first = {}
    for n, text in zip(ids, texts, strict=True):
        if n is not None:
            first[text or ""] = min(n, first.get(text or "", n))
    parts = {}
    for n, text, source in zip(ids, texts, sources, strict=True):
        parts.setdefault(source or "", []).append((failing(text or "", n, first), *marks.get(n, (False, False))))
    want = set()
    for part, rows in parts.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                sizes = len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)
                steps.append((name, (part, "".join(order), step + 1, *sizes)))
        want |= {(*row, total[name]) for name, row in steps}
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_interactions(docs.repartition(5), marks).collect()]
    assert len(found) == len(want) and set(found) == want
    assert filter_interactions(docs.limit(0), marks.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 1 << 24])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    for name, value in {"BLOCK": 100, "QUERY_BLOCK": 7, "LEAF": 16, "SAMPLE": 40, "CELLS": 6}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    pick = np.random.default_rng(6)
    centers = pick.integers(-20, 20, (5, 8))
    vectors = [((centers[pick.integers(5)] + pick.integers(-3, 4, 8)) * scale).tolist() for _ in range(700)]
    vectors[10:200] = [vectors[3]] * 190
    vectors[300] = [0] * 8
    vectors[301] = vectors[301][:5]
    labels = pick.integers(0, 4, 700).tolist()
    odd = [(1000, 1, None), (1001, None, vectors[0]), (1002, 1, [1, None]), (None, 1, vectors[0]), (5, labels[5], vectors[5])]
    table = spark.createDataFrame([*zip(range(700), labels, vectors, strict=True), *odd], "vec_id long, label int, vector array<long>").withColumn("cell", F.lit("x"))
    matrix = np.array([v + [0] * (8 - len(v)) for v in vectors], object)
    want = []
    for anchor in range(0, 700, 20):
        scores = matrix @ matrix[anchor]
        order = [j for j in sorted(range(700), key=lambda j: (-scores[j], j)) if j != anchor]
        for positive in [j for j in order if labels[j] == labels[anchor]][:3]:
            near = [j for j in order if labels[j] != labels[anchor] and 30 * scores[positive] <= 100 * scores[j] <= 90 * scores[positive]]
            want += [(anchor, positive, rank + 1, j, scores[positive], scores[j]) for rank, j in enumerate(near[:4])]
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 0"), positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table.where("vec_id = 1"), table).count() == 0
