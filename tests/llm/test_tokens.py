"""Encoding, packing and storing of token ids against the tokenizer libraries."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recfeed.llm import token_files
from recfeed.llm.bpe import decode_ids, encode_texts, merge_piece, read_ranks
from recfeed.llm.packing import document_pieces, pack_pieces, pack_sizes
from recfeed.llm.pretokens import split_texts
from recfeed.llm.range_coder import decode_blocks, encode_blocks
from recfeed.llm.shared import shared_folder
from recfeed.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'stremvld  \n\t12é.!€漢\0 "), max_size=40), max_size=5))
def test_scan_splits_like_the_pattern(texts):
    pieces, per_text = split_texts(texts)
    want = [regex.findall(PATTERN, text) for text in texts]
    assert per_text.tolist() == [len(w) for w in want]
    assert pieces == [piece for w in want for piece in w]


def library_ids(path):
    if path.endswith(".json"):
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = True
        return lambda text: library.encode(text, add_special_tokens=False).ids
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(documents, odd_texts, vocabulary, name):
    texts = [*odd_texts, "<|endoftext|> is text here"]
    docs = documents(texts).withColumn("ids", F.lit("replaced"))
    encoded = encode_texts(docs, vocabulary(name))
    rows = encoded.collect() if name.endswith(".json") else decode_ids(encoded, vocabulary(name)).collect()
    want = library_ids(vocabulary(name))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == want(text)
        if "decoded" in row:
            assert row.decoded == text.encode()


def test_very_long_words_equal_the_library(vocabulary):
    ranks = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    library = library_ids(vocabulary("byte_bpe_50k.tiktoken"))
    letters = np.random.default_rng(3).choice(list("etaoinshrdlu"), 200_000)
    for word in ["".join(letters), "ab" * 50_000, "a" * 100_001]:
        assert merge_piece(word.encode(), ranks) == library(word)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 32), max_size=60))
def test_packed_sequences_have_no_gap_and_fit(sizes):
    sizes = np.array(sizes, np.int64)
    sequence, offset = pack_sizes(sizes, 32)
    for number in set(sequence.tolist()):
        own = sorted(zip(offset[sequence == number].tolist(), sizes[sequence == number].tolist(), strict=True))
        assert [o for o, _ in own] == [sum(s for _, s in own[:i]) for i in range(len(own))]
        assert sum(s for _, s in own) <= 32


def test_packing_documents_wastes_few_sequences():
    # Lengths spread like those of documents: many short ones and a long tail.
    sizes = np.random.default_rng(1).lognormal(6, 1.2, 20_000).astype(int) % 1024 + 1
    sequence, _ = pack_sizes(sizes, 1024)
    assert len(np.unique(sequence)) <= 1.01 * sizes.sum() / 1024


def test_documents_are_cut_after_a_shorter_first_piece(documents, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    want = library_ids(path)
    pieces = document_pieces(documents(odd_texts), path, capacity=64)
    packed = pack_pieces(pieces.withColumn("offset", F.lit("replaced")), 100, capacity=64).orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(odd_texts):
        own = [r for r in packed if r.doc_id == doc_id]
        ids = [*want(text or ""), 2]
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 4), st.integers(1, 80), st.sampled_from([1, 2, 300, 50_257, 2**32 - 1]), st.integers(0, 9))
def test_range_coder_round_trip(lanes, length, most, seed):
    blocks = np.random.default_rng(seed).integers(0, most, (lanes, length), dtype=np.uint32)
    coded = encode_blocks(blocks, 32)
    assert (decode_blocks(coded, length, 32) == blocks).all()
    assert (decode_blocks(coded[-1:], length, 32) == blocks[-1:]).all()


def test_token_files_keep_order_and_ids(spark, documents, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    want, start = library_ids(path), 0
    manifest = write_token_files(documents(odd_texts).repartition(3), shared_folder(spark, "tokens"), path)
    assert read_token_files(manifest.union(manifest)).rdd.getNumPartitions() == 2 * manifest.count()
    rows = sorted(read_token_files(manifest).collect())
    assert [r.doc_id for r in rows] == list(range(len(odd_texts)))
    for row in rows:
        ids = [*want(odd_texts[row.doc_id] or ""), 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_token_files_are_encoded_and_written_in_one_process(spark, documents, vocabulary, monkeypatch):
    plans = []
    monkeypatch.setattr(token_files, "written", lambda df, job: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    write_token_files(documents(["some text"]), shared_folder(spark, "tokens"), vocabulary("byte_bpe_50k.json"))
    assert [plan.count("MapInArrow") for plan in plans] == [1]


def test_damaged_token_file_is_reported(spark, documents, vocabulary):
    manifest = write_token_files(documents(["some text"]), shared_folder(spark, "tokens"), vocabulary("byte_bpe_50k.json"))
    path = manifest.first().path.removeprefix("file://")
    with open(path, "r+b") as file:
        first = file.read(1)[0]
        file.seek(0)
        file.write(bytes([first ^ 0x55]))
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(manifest).collect()


def test_empty_tables_give_empty_results(spark, documents, vocabulary):
    none = documents(["x"]).limit(0)
    path = vocabulary("byte_bpe_50k.json")
    assert encode_texts(none, path).count() == 0
    assert pack_pieces(document_pieces(none, path), 0).count() == 0
    assert read_token_files(write_token_files(none, shared_folder(spark, "tokens"), path)).count() == 0
    assert zlib.crc32(b"") == 0
