"""Candidate lists expanded into vectors, kept from one refresh to the next.

Every distinct list is stored once under a digest of its items and of their
vectors, whoever it is offered to. A later refresh finds unchanged lists by that
digest and expands only lists that are new or hold an item whose vector changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeed.operators.features import expand_candidate_vectors
from recfeed.sources.storage import staged_table

STORED_SCHEMA = "list_key string, features array<double>, n_missing int"


def digest(*columns: str) -> Column:
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def list_keys(candidates: DataFrame, table: DataFrame, items: str = "items") -> DataFrame:
    """Each distinct list once: (list, items, list_key), where ``list`` digests the items and ``list_key`` their vectors too.

    Only digests of the vectors are shuffled. An item without a vector counts as
    such, so a list is expanded again once the item gets one.
    """
    lists = candidates.select(digest(items).alias("list"), F.col(items).alias("items")).dropDuplicates(["list"])
    lists = staged_table(lists, "candidate_lists")
    vectors = table.select("item_id", digest("vec").alias("vector"))
    positions = lists.select("list", F.posexplode("items").alias("pos", "item_id")).join(vectors, "item_id", "left")
    entry = F.struct("pos", F.coalesce("vector", F.lit("none")).alias("vector"))
    found = positions.groupBy("list").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    key = F.sha2(F.concat_ws(" ", "list", F.col("entries.vector")), 256)
    return lists.join(found, "list", "left").select("list", "items", key.alias("list_key"))


def stored_expansions(candidates: DataFrame, table: DataFrame, path: str, user: str = "user_id", items: str = "items") -> DataFrame:
    """Each candidate row as ``(user, features, n_missing)``, with the lists' vectors taken from the store at ``path``.

    Rows equal those of ``expand_candidate_vectors`` with ``on_missing="skip"``.
    Lists missing from the store are expanded and appended to it first. A run that
    stops while appending leaves whole lists or none, and the next one adds the
    rest. Lists that are no longer offered stay in the store.
    """
    spark = candidates.sparkSession
    keys = staged_table(list_keys(candidates, table, items), "list_keys")
    try:
        known = spark.read.schema(STORED_SCHEMA).parquet(path).select("list_key")
        new = keys.join(known, "list_key", "left_anti")
    except AnalysisException:  # nothing is stored yet
        new = keys
    expanded = expand_candidate_vectors(new.select("list_key", "items"), table, on_missing="skip", user="list_key")
    expanded.write.mode("append").parquet(path)
    # Written, so that a list offered to very many users can be split over several tasks.
    offered = staged_table(candidates.select(user, digest(items).alias("list")).join(keys.select("list", "list_key"), "list"), "offered_lists")
    return offered.join(spark.read.schema(STORED_SCHEMA).parquet(path), "list_key").select(user, "features", "n_missing")
