"""Sampled products, learnt vectors and stored user sketches against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recfeed.operators.factors import factors, packed_entries, times
from recfeed.operators.sampling import draw_missing
from recfeed.plans import alignment, holdout, vectors
from recfeed.streaming import jobs as streaming

from .conftest import bag, duck_for

TRIPLE = "user_id string, item_id string, dt bigint"


def test_every_set_of_missing_numbers_is_equally_likely(spark):
    rows = spark.range(20_000).select("id", F.array(*map(F.lit, (0, 3, 4, 9))).alias("had"))
    for count, sets in [(0, 1), (2, 15), (3, 20), (6, 1), (9, 1)]:
        drawn = [tuple(sorted(r[0])) for r in rows.select(draw_missing("had", F.lit(count), 10, 5, "id")).collect()]
        found = Counter(drawn)
        assert len(found) == sets and all(len(set(d)) == min(count, 6) and not set(d) & {0, 3, 4, 9} for d in found)
        assert all(abs(n - len(drawn) / sets) < 6 * (len(drawn) / sets) ** 0.5 for n in found.values())


def assert_drawn_as_expected(drawn: Counter, expected: dict[str, float]) -> None:
    for item, mean in expected.items():
        assert abs(drawn[item] - mean) <= 5 + 6 * mean**0.5, item


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sampled_candidate_lists(spark, data_dir, scale):
    folder = str(data_dir / scale)
    con = duck_for(folder)
    products = {r[0] for r in con.execute("SELECT DISTINCT item_id FROM item_vectors").fetchall()}
    had = defaultdict(set)
    for user, item in con.execute("SELECT user_id, item_id FROM train_rows UNION SELECT user_id, item_id FROM test_rows").fetchall():
        had[user].add(item)
    lists = holdout.sampled_candidate_lists(spark, folder).collect()
    test = {r for r in con.execute(f"SELECT DISTINCT user_id, item_id FROM ({alignment.ALIGNED_TEST_SQL})").fetchall() if r[1] in products}
    assert len(lists) == len(test) and {(r.user_id, r.item_id) for r in lists} == test
    drawn, expected = Counter(), Counter()
    for r in lists:
        free = products - had[r.user_id]
        assert r["items"][0] == r.item_id and len(set(r["items"])) == len(r["items"]) == 1 + min(19, len(free))
        assert set(r["items"][1:]) <= free
        drawn.update(r["items"][1:])
        expected.update({item: min(19, len(free)) / len(free) for item in free})
    assert_drawn_as_expected(drawn, expected)
    assert bag(holdout.sampled_candidate_lists(spark, folder).collect()) == bag(lists)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labelled_training_pairs(spark, data_dir, scale):
    folder = str(data_dir / scale)
    con = duck_for(folder)
    have = defaultdict(set)
    for user, item in con.execute(f"SELECT DISTINCT user_id, item_id FROM ({alignment.ALIGNED_TRAIN_SQL}) WHERE item_id IS NOT NULL").fetchall():
        have[user].add(item)
    products = set().union(*have.values())
    found = {0: defaultdict(set), 1: defaultdict(set)}
    rows = holdout.labelled_training_pairs(spark, folder).collect()
    for user, item, label in rows:
        found[label][user].add(item)
    assert found[1] == have and len({(r.user_id, r.item_id) for r in rows}) == len(rows)
    drawn, expected = Counter(), Counter()
    for user, items in have.items():
        free = products - items
        assert found[0][user] <= free and len(found[0][user]) == min(len(free), 4 * len(items))
        drawn.update(found[0][user])
        expected.update({item: min(1, 4 * len(items) / len(free)) for item in free})
    assert_drawn_as_expected(drawn, expected)


def ideal_fall(target: np.ndarray, size: int) -> float:
    return float((np.sort(np.maximum(np.linalg.eigvalsh(target), 0))[::-1][:size] ** 2).sum())


def test_factors_of_a_known_matrix():
    pick = np.random.default_rng(2)
    target = pick.normal(size=(300, 300))
    target = target + target.T
    found = factors(lambda block: target @ block, 300, 16)
    assert (target**2).sum() - ((target - found @ found.T) ** 2).sum() >= 0.99 * ideal_fall(target, 16)
    assert factors(lambda block: np.eye(3) @ block, 3, 16).shape == (3, 16)


def test_products_of_a_table_with_long_rows_in_small_parts(spark):
    table = np.random.default_rng(2).normal(size=(3, 70_000))
    table[:, ::7] = 0
    place, other = np.nonzero(table)
    entries = spark.createDataFrame(pa.table({"place": pa.array(place, pa.int32()), "other": pa.array(other, pa.int32()), "value": table[place, other]}))
    packed = packed_entries(entries)
    assert packed.selectExpr("max(length(value))").first()[0] <= 8 * 256
    block = np.random.default_rng(3).normal(size=(70_000, 4))
    found = times(packed, block)
    assert np.allclose(found[:3], table @ block)
    assert not found[3:].any()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_product_vectors_explain_common_users(spark, data_dir, scale):
    folder = data_dir / scale
    pairs = duck_for(folder).execute("SELECT DISTINCT user_id, item_id FROM train_rows WHERE item_id IS NOT NULL").fetchall()
    users, items = ({name: n for n, name in enumerate(sorted({p[k] for p in pairs}))} for k in range(2))
    had = np.zeros((len(users), len(items)))
    for user, item in pairs:
        had[users[user], items[item]] = 1
    both = had.T @ had
    with np.errstate(divide="ignore"):
        target = np.maximum(np.log(len(users) * both / np.outer(had.sum(0), had.sum(0))), 0)
    found = {r.item_id: r.vec for r in vectors.product_vector_training(spark, str(folder)).collect()}
    assert set(found) == set(items) and {len(v) for v in found.values()} == {16}
    matrix = np.array([found[item] for item in items])
    assert (target**2).sum() - ((target - matrix @ matrix.T) ** 2).sum() >= 0.99 * ideal_fall(target, 16)


def test_one_product_gets_a_vector(spark, tmp_path):
    spark.createDataFrame([("u", "a", 1), ("v", None, 1)], TRIPLE).write.parquet(str(tmp_path / "train_rows.parquet"))
    assert [tuple(r) for r in vectors.product_vector_training(spark, str(tmp_path)).collect()] == [("a", [0.0] * 16)]


def test_user_sketches_take_up_new_files_only(spark, data_dir, tmp_path):
    export = spark.read.parquet(str(data_dir / "sf0.1" / "order_export.parquet"))
    files = sorted(r[0] for r in export.select("file_name").distinct().collect())
    # Order lines made up for the test: one from the year before, and two without a valid month.
    late = '"o","p","c","u1","t","i","n","s","20171231"'
    odd = [("late.csv", 1, late), ("late.csv", 2, late.replace("20171231", "20181301")), ("late.csv", 3, late.replace("20171231", "201801"))]
    target = str(tmp_path / "order_export.parquet")
    arrivals = [export.where(F.col("file_name").isin(files[::2])), export.where(F.col("file_name").isin(files[1::2])).union(spark.createDataFrame(odd, export.schema)), export.where(F.col("file_name").isin(files[:9]))]
    for arrived in arrivals:
        arrived.coalesce(2).write.mode("append").parquet(target)
        found = {r.month: r for r in streaming.returning_users_by_month(spark, str(tmp_path), max_files_per_trigger=1).collect()}
    users = defaultdict(set)
    for (line,) in spark.read.parquet(target).select("line").collect():
        fields = line.replace('"', "").rstrip(",").split(",")
        date = fields[8] if len(fields) > 8 else ""
        if len(date) in (8, 14) and date.isascii() and date.isdigit() and "01" <= date[4:6] <= "12":
            users[int(date[:6])].add(fields[3])
    assert set(found) == set(users) and 201712 in users
    for month, exact in users.items():
        before = users.get(month - 89 if month % 100 == 1 else month - 1, set())
        assert abs(found[month].n_users_approx - len(exact)) <= 0.05 * len(exact)
        assert abs(found[month].n_returning_approx - len(exact & before)) <= 0.05 * len(exact | before)
