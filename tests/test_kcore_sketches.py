"""Dense core and approximate statistics, checked against brute-force answers."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from recfeed.operators.kcore import k_core
from recfeed.plans import activity, ingest

TRIPLE = "user_id string, item_id string, dt bigint"


def brute_core(rows, k):
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    while True:
        users = Counter(r[0] for r in rows)
        items = Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= k and items[r[1]] >= k]
        if len(kept) == len(rows):
            return kept
        rows = kept


def test_k_core_small_chain(spark):
    # A user with exactly k rows loses one item, which then drops below k and so on.
    rows = [(f"u{u}", f"i{(u + j) % 6}", j) for u in range(6) for j in range(3)]
    rows += [("u0", "i0", 9), ("solo", "i1", 1), ("u1", None, 2)]
    df = spark.createDataFrame(rows, TRIPLE)
    got = sorted((tuple(r) for r in k_core(df, 3, job="k_core_test").collect()), key=repr)
    assert got == sorted(brute_core(rows, 3), key=repr)


def test_k_core_empty_when_nothing_qualifies(spark):
    df = spark.createDataFrame([("u", "a", 1), ("u", "b", 1)], TRIPLE)
    got = k_core(df, 4, job="k_core_test")
    assert got.count() == 0 and got.columns == ["user_id", "item_id", "dt"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_train_kcore_matches_brute_force(spark, data_dir, scale):
    folder = data_dir / scale
    rows = [tuple(r) for r in spark.read.parquet(str(folder / "train_rows.parquet")).select("user_id", "item_id", "dt").collect()]
    got = sorted((tuple(r) for r in activity.train_kcore(spark, str(folder)).collect()), key=repr)
    assert got == sorted(brute_core(rows, 4), key=repr)
    users = Counter(r[0] for r in got)
    items = Counter(r[1] for r in got)
    assert all(n >= 4 for n in users.values()) and all(n >= 4 for n in items.values())


def exact_item_counts(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM '{folder}/order_export.parquet'")
    return dict(con.execute(ingest.PRODUCT_ORDER_COUNTS_SQL).fetchall()), con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_products_bounds(spark, data_dir, scale):
    folder = data_dir / scale
    exact, con = exact_item_counts(folder)
    total = sum(exact.values())
    got = {r.item_id: r.n_orders_approx for r in ingest.approx_heavy_products(spark, str(folder)).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got
        if n < 0.005 * total:
            assert item not in got
    for item, n in got.items():
        assert abs(n - exact[item]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_user_count_within_five_percent(spark, data_dir, scale):
    folder = data_dir / scale
    _, con = exact_item_counts(folder)
    exact = con.execute(ingest.ORDER_USER_COUNT_SQL).fetchall()[0][0]
    got = ingest.approx_order_user_count(spark, str(folder)).first()["n_users_approx"]
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_activity_quantiles_rank_bound(spark, data_dir, scale):
    folder = data_dir / scale
    rows = spark.read.parquet(str(folder / "train_rows.parquet")).select("user_id").collect()
    counts = sorted(Counter(r.user_id for r in rows).values())
    m = len(counts)
    got = {r.p: r.n_rows_at for r in activity.train_activity_quantiles(spark, str(folder)).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks, v
        assert min(abs(r - p * m) for r in ranks) <= 0.001 * m
