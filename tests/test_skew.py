"""One subscriber holding a third of all rows: results stay exact and no step funnels that user into one task."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recfeed.operators.cohorts import join_user_cohort, keep_active_users, rows_of_frequent_users, user_activity, users_with_few_items
from recfeed.operators.kcore import k_core
from recfeed.operators.orders import latest_item_per_user, latest_per_user_item
from recfeed.operators.splits import align_train_test, keep_common_users, restrict_to_users_of, sort_by_user
from recfeed.plans.scoring import hit_rate
from recfeed.sources import tables

TRIPLE = "user_id string, item_id string, dt bigint"
HOT = "10999999999"


def skewed_rows():
    rows = [(f"u{n:04d}", f"i{(n * 7 + k) % 50}", 20180101 + (n + k) % 28) for n in range(1000) for k in range(2)]
    rows += [(HOT, f"i{k % 40}", 20180101 + k % 300) for k in range(1000)]
    return rows


def test_hot_user_counts_and_latest(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, TRIPLE).repartition(8)
    counts = {r.user_id: r.n_rows for r in user_activity(df).collect()}
    assert counts == dict(Counter(r[0] for r in rows))
    pairs = latest_per_user_item(df)
    latest = {r.user_id: (r.item_id, r.dt) for r in latest_item_per_user(pairs).collect()}
    best = max(((dt, item) for u, item, dt in rows if u == HOT))
    hot_pairs = {}
    for u, item, dt in rows:
        if u == HOT:
            hot_pairs[item] = max(hot_pairs.get(item, 0), dt)
    top_dt = max(hot_pairs.values())
    assert latest[HOT] == (max(i for i, d in hot_pairs.items() if d == top_dt), top_dt)
    assert best[0] == top_dt
    frequent = rows_of_frequent_users(pairs, 5).where(F.col("user_id") == HOT).count()
    assert frequent == 40


def test_sorted_export_spreads_hot_user(spark):
    df = spark.createDataFrame(skewed_rows(), TRIPLE).repartition(8)
    ordered = sort_by_user(df)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    # Small test data would otherwise be coalesced into one partition, hiding the range split.
    spark.conf.set(key, "false")
    try:
        tagged = ordered.withColumn("p", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, before)
    assert len({r.p for r in tagged if r.user_id == HOT}) > 1
    users = [r.user_id for r in ordered.select("user_id").collect()]
    assert users == sorted(users)


def test_few_item_lists_built_from_counts(spark):
    rows = [(HOT, "b", k) for k in range(3000)] + [(HOT, "a", 1), ("v", "c", 1)]
    df = spark.createDataFrame(rows, TRIPLE).repartition(8)
    got = {r.user_id: r for r in users_with_few_items(df, 3).collect()}
    assert got[HOT].n_items == 2 and got[HOT].items == ["a"] + ["b"] * 3000
    assert got["v"].items == ["c"]


@pytest.fixture
def shuffled_joins(spark):
    """No broadcast joins, and partitions small enough that the hot user's counts as skewed."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize(
    "join",
    [
        lambda df: keep_active_users(df, 3),
        lambda df: rows_of_frequent_users(df, 2),
        lambda df: join_user_cohort(df, user_activity(df, 2)),
        lambda df: align_train_test(df, df.dropDuplicates(["user_id"]))[0],
        lambda df: keep_common_users(df, df.dropDuplicates(["user_id"]))[0],
        lambda df: keep_common_users(df.dropDuplicates(["user_id"]), df)[1],
        lambda df: restrict_to_users_of(df, df),
        lambda df: k_core(df, 2),
    ],
    ids=["active", "frequent", "cohort", "aligned", "common", "common, other side", "known", "k-core"],
)
def test_joins_split_the_hot_user(spark, shuffled_joins, tmp_path, join):
    spark.createDataFrame(skewed_rows() * 4, TRIPLE).repartition(12).write.parquet(str(tmp_path / "rows"))
    joined = join(spark.read.parquet(str(tmp_path / "rows")))
    assert joined.where(F.col("user_id") == HOT).count() == 4000
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_plans_do_not_depend_on_the_number_of_files(spark, tmp_path):
    rows = [(f"ord_2018010{k % 9 + 1}_00.csv", k, f'"o","p","c","u{k}","t","i","n","s","20180101"') for k in range(400)]
    export = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    export.coalesce(1).write.parquet(str(tmp_path / "one/order_export.parquet"))
    export.repartition(16).write.parquet(str(tmp_path / "many/order_export.parquet"))
    plans = [tables.order_export(spark, str(tmp_path / d))._jdf.queryExecution().executedPlan().toString() for d in ("one", "many")]
    assert not any("Exchange" in plan for plan in plans)
