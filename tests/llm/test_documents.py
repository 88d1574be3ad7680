"""Language, quality, near duplicates, repeats and the whole pipeline on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from recfeed.llm import near_duplicates, quality
from recfeed.llm.components import connected_components
from recfeed.llm.language import fit_language, language_columns
from recfeed.llm.near_duplicates import near_duplicate_components
from recfeed.llm.quality import fit_quality, quality_columns
from recfeed.llm.repeats import longest_matches, remove_repeats, suffix_array

WORDS = {"en": "the of and to in house garden water green stone", "de": "der die und das nicht haus garten wasser stein gruen"}


def prose(lang, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang].split()) + pick.choice(["", "", "", "s", "er"]) for _ in range(n))


def test_language_of_seen_and_unseen_words(documents, odd_texts):
    known = documents([prose("en", 60, n) for n in range(20)], "en").union(documents([prose("de", 60, n) for n in range(20)], "de").withColumn("doc_id", F.col("doc_id") + 100))
    model = fit_language(known)
    texts = [prose("en", 30, 99), prose("de", 30, 99), "greenhouses", "wasserstein", None, "12 .,", ""]
    rows = sorted(language_columns(documents(texts).withColumn("score", F.lit("replaced")), model).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_columns(documents(odd_texts), model).count() == len(odd_texts)
    nothing = fit_language(known.where("lang is null"))
    assert {r.lang_pred for r in language_columns(documents(texts), nothing).collect()} == {"und"}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, dup_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    triples = list(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup_lines, len(covered)


def test_quality_counts_and_verdict(spark, documents, odd_texts):
    good = [prose("en", 80, n) for n in range(40)]
    bad = [re.sub(r"(\w+)", r"\1***", prose("de", 80, n)) for n in range(40)]
    odd = [t for t in odd_texts if len(t or "") < 10_000] + ["a b c\na b c\nd a b c", "été x y\vz\n\n\n"]
    docs = documents(good + bad + odd)
    labels = spark.createDataFrame([(n, int(n < 40), 0) for n in range(80)] * 2, "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality_columns(docs, fit_quality(docs, labels)).collect()}
    for n, text in enumerate(good + bad + odd):
        r = rows[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
    assert np.mean([rows[n].kept for n in range(40)]) > 0.9
    assert not any(rows[n].kept for n in range(40, 80))
    unlabelled = quality_columns(docs, fit_quality(docs, labels.limit(0))).where("kept = base_failed")
    assert unlabelled.count() == 0


def test_quality_buckets_follow_the_corpus(documents):
    assert quality.bucket_count(documents(["x" * 1000])) == 8192
    assert quality.bucket_count(documents(["x" * 1000] * 8 + [None])) == 16_384
    assert quality.bucket_count(documents([None, ""])) == quality.BUCKETS


def test_language_keeps_every_repeated_word(documents):
    small, large = (fit_language(documents([f"{chr(97 + n % 26) * 3}{chr(97 + n // 26) * 3} " * 2 for n in range(count)])) for count in (10, 300))
    assert len(large.keys) > 5 * len(small.keys)


def brute_components(texts, size, similarity):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


@pytest.mark.parametrize(("size", "similarity"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(documents, odd_texts, size, similarity):
    pick, texts = random.Random(size), list(odd_texts)
    for base in range(6):
        words = [f"w{pick.randrange(10_000)}" for _ in range(pick.choice([4, 12, 40, 150]))]
        for _ in range(25):
            copy = list(words)
            for _ in range(pick.randrange(max(2, len(words) // 20))):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(10_000)}"
            texts.append(" ".join(copy) if pick.random() < 0.8 else " ".join(copy).upper())
    rows = sorted(near_duplicate_components(documents(texts), size, similarity).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_components(texts, size, similarity)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{n: 0 for n in range(61)}, 100: 100, 101: 100}


@settings(max_examples=100, deadline=None)
@given(st.text("ab", min_size=2, max_size=40))
def test_suffix_index_matches_brute_force(text):
    data = np.frombuffer(text.encode(), np.uint8)
    assert suffix_array(data).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    want = [max(n for n in range(len(text)) for j in range(len(text)) if i != j and text[i : i + n] == text[j : j + n] and max(i, j) + n <= len(text)) for i in range(len(text))]
    assert longest_matches(data, 1).tolist() == want


def test_repeats_match_brute_force(documents, odd_texts):
    pick = random.Random(3)

    def noise(n):
        return "".join(pick.choice("abcdé ") for _ in range(n))

    passages = [noise(90) for _ in range(3)]
    texts = [t for t in odd_texts if len(t or "") < 10_000] + [noise(pick.randrange(60)) + pick.choice(passages) + noise(20) + pick.choice(passages)[pick.randrange(40) :] for _ in range(30)]
    length, data = 50, [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    docs = documents(texts).withColumn("kept", F.lit("replaced")).withColumn("n", F.col("doc_id"))
    docs = docs.withColumn("doc_id", F.when(~F.col("n").isin(len(texts) - 1, len(texts) - 2), F.col("n")))
    rows = {r.n: r for r in remove_repeats(docs, length, 16).collect()}
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        r = rows[n]
        assert (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) == (len(d), int(gone.sum()), spans, hashlib.sha256(kept).digest())
        assert (r.source, r.doc_id) == ("made up", n if n < len(texts) - 2 else None)


def test_repeated_passages_of_over_50_words_go(spark, documents):
    def own(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    short, long, fewer = own("é", 51), own("passage", 51), own("w", 50)
    assert len(short.encode()) < 400
    texts = [f"{own('a', 60)} {short}\n{own('b', 9)}", f"{own('c', 7)}\t{short} {own('d', 60)}", f"{own('e', 60)} {long}", f" {long}\n", f"{own('f', 60)} {fewer}", f"{fewer} {own('g', 60)}"]
    kept = {r.doc_id: r.text.split() for r in corpus_pipeline.drop_repeated_passages(spark, documents(texts), "").collect()}
    want = {n: t.replace(short, "").replace(long, "").split() for n, t in enumerate(texts)}
    assert kept == {n: t for n, t in want.items() if t}


def test_pipeline_packs_what_every_stage_keeps(spark, tmp_path, documents):
    clean = [" ".join(f"{w}{n}x{i}" for i, w in enumerate(prose("en", 80, n).split())) for n in range(12)]
    documents([*clean, clean[0], None, "", "12 34", "the the the"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(12))


def test_pipeline_keeps_one_of_repeated_rows(spark, tmp_path, documents):
    texts = [" ".join(f"{w}{n}x{i}" for i, w in enumerate(prose("en", 80, n).split())) for n in range(6)]
    # Row 1 comes twice; id 2 has a text of its own and a copy of row 0; the last text comes twice without an id.
    ids = [0, 1, 1, 2, 2, None, None, 3, None]
    rows = documents([texts[n] for n in (0, 1, 1, 2, 0, 3, 3, 4, 4)]).withColumn("doc_id", F.element_at(F.array(*map(F.lit, ids)), (F.col("doc_id") + 1).cast("int")).cast("long"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(zip([0, 1, 2, None, 3], texts, strict=False), key=str)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 3, None}


def test_pipeline_returns_columns_that_clash_with_its_own(spark, documents, tmp_path):
    texts = [" ".join(f"{w}{n}x{i}" for i, w in enumerate(prose("en", 80, n).split())) for n in range(4)]
    names = ["judged", "row", "score", "lang_pred", "kept", "n_words", "n_removed", "rest", "document_0", "a.b c"]
    docs = documents([*texts, texts[0]]).withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names})
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    rows = docs.collect()
    assert docs.columns[-len(names) :] == names and sorted(r.text for r in rows) == sorted(texts)
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)


def test_pipeline_runs_on_an_empty_table(spark, documents, tmp_path):
    documents(["x"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sets_meet_in_bands_without_a_row_per_key(spark):
    rows = [(0, 1, [5, 6]), (0, 2, [5, 7]), (0, 2, [5, 7]), (0, 3, [8, 8]), (1, 1, [-9, 4]), (1, 2, [-9, 4]), (1, 3, [-9, 4])]
    met = near_duplicates.shared_bands(spark.createDataFrame(rows, "bucket int, id long, keys array<int>"))
    assert "Generate" not in met._jdf.queryExecution().optimizedPlan().toString()
    groups = {}
    for r in met.collect():
        groups.setdefault((r.band, r["size"]), []).append(r.id)
    assert sorted((size, sorted(ids)) for (_, size), ids in groups.items()) == [(2, [1, 2]), (3, [1, 2, 3])]


def test_long_texts_of_a_cluster_are_compared_block_by_block(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SET_SHINGLES", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    texts = [" ".join(f"{n // 20}w{i}" for i in range(60)) + f" end{n}" for n in range(60)]
    rows = near_duplicates.near_duplicate_components(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {n: n // 20 * 20 for n in range(60)}


def test_clusters_of_long_sets_are_split_by_longer_sketches(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    common = " ".join(f"c{i}" for i in range(600))
    texts = [f"{common} {' '.join(f'{n // 2}w{i}' for i in range(6000))} end{n}" for n in range(12)]
    docs = documents([*texts, "a short text of a few words"])
    sets = near_duplicates.sketch_sets(docs, 5)
    cluster = sets.select(F.lit(1).cast("long").alias("component"), "id", "doc_id", "n_shingles")
    assert near_duplicates.possible_pairs(sets.where("n_shingles > 9").selectExpr("1 band", "0 i", "0 j", "id", "n_shingles", "sketch"), 80).count() == 11
    parts = {}
    for r in near_duplicates.split_long_clusters(cluster, sets, 80).collect():
        parts.setdefault(r.component, set()).add(r.doc_id)
    assert sorted(map(sorted, parts.values())) == [[n, n + 1] for n in range(0, 12, 2)]
    assert {r.doc_id: r.component_id for r in near_duplicate_components(docs).collect()} == {12: 12} | {n: n // 2 * 2 for n in range(12)}


def test_document_operators_accept_empty_tables(spark, documents):
    none = documents(["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language_columns(none, fit_language(none)).count() == 0
    assert quality_columns(none, fit_quality(none, labels)).count() == 0
    assert near_duplicate_components(none).count() == 0
    assert remove_repeats(none).count() == 0
