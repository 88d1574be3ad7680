"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written and read back, so that a lost executor costs no more than a stage's own
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.llm.bpe import tokenizer_file
from recfeed.llm.language import UNKNOWN, fit_language, language_columns
from recfeed.llm.near_duplicates import near_duplicate_components
from recfeed.llm.packing import document_pieces, estimated_pieces, pack_pieces
from recfeed.llm.quality import fit_quality, quality_columns
from recfeed.llm.repeats import remove_repeats, whole_characters
from recfeed.llm.shared import written

#: Least probability of a document's language.
LANGUAGE_SCORE = 0.5
#: Words of a passage that may occur only once.
PASSAGE_WORDS = 51


def place(docs: DataFrame, column: str) -> str:
    """The name that :func:`numbered` gives a column."""
    return f"document_{docs.columns.index(column)}"


def numbered(docs: DataFrame, *used: str) -> DataFrame:
    """All columns under names of their own, so that none clashes with a result, and copies of those ``used``."""
    return docs.select(*(F.col(f"`{c}`").alias(f"document_{n}") for n, c in enumerate(docs.columns)), *used)


def named(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` back under their names, with some of them changed."""
    return rows.select(*(changed.get(c, F.col(f"document_{n}")).alias(c) for n, c in enumerate(docs.columns)))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of doubtful language; fill in a missing lang."""
    judged = language_columns(numbered(docs, "lang"), fit_language(docs), place(docs, "text"), keep_text=True)
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
    return named(kept, docs, lang=F.coalesce("lang", "lang_pred"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or score below the threshold."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return named(quality_columns(numbered(docs), model, place(docs, "text"), keep_text=True).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of each repeated row.

    Ids may be missing or repeat with other texts, so rows go by a hash of both.
    """
    rows = numbered(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    linked = near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "text")).where("component_id <> doc_id")
    links = written(linked.select("component_id", F.col("doc_id").alias("row")), "near-duplicate-rows")
    members = links.union(links.select("component_id", F.col("component_id").alias("row"))).distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    surplus = members.select("row").join(first, "row", "left_anti")
    # Joined by sorting at every size, which leaves equal rows side by side.
    kept = rows.drop("text").join(surplus.hint("merge"), "row", "left_anti").dropDuplicates(["row", "doc_id"])
    return named(kept, docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur more than once; documents of nothing else go.

    Characters that a cut splits are left out.
    """
    rows = numbered(docs, "doc_id", "text").drop(place(docs, "text"))
    cut = remove_repeats(rows, words=PASSAGE_WORDS).withColumn("rest", whole_characters("kept"))
    left = cut.where(F.col("rest").rlike(r"\S") | (F.col("n_removed") == 0))
    return named(left, docs, text=F.col("rest"), n_chars=F.length("rest").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024."""
    pieces = document_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), estimated_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
