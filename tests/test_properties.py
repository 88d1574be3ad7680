"""Properties on random small tables: idempotence and independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recfeed.operators.cohorts import keep_active_users
from recfeed.operators.orders import latest_item_per_user, latest_per_user_item
from recfeed.operators.splits import align_train_test

from .conftest import bag

TRIPLE = "user_id string, item_id string, dt bigint"

keys = st.sampled_from(["1", "10", "9", "09", "a", "a@b", " 1", ""])
dates = st.one_of(st.none(), st.integers(min_value=20180101, max_value=20180110), st.just(20180101120000))
rows = st.lists(st.tuples(keys, keys, dates), min_size=0, max_size=30)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data, parts):
    return spark.createDataFrame(data, TRIPLE).repartition(parts)


@SETTINGS
@given(data=rows)
def test_latest_pairs_idempotent_and_partition_free(spark, data):
    once = latest_per_user_item(frame(spark, data, 1))
    assert bag(latest_per_user_item(once).collect()) == bag(once.collect())
    assert bag(latest_per_user_item(frame(spark, data, 5)).collect()) == bag(once.collect())
    a = bag(latest_item_per_user(once).collect())
    assert a == bag(latest_item_per_user(latest_per_user_item(frame(spark, data, 3))).collect())


@SETTINGS
@given(data=rows)
def test_active_filter_idempotent(spark, data):
    kept = keep_active_users(frame(spark, data, 2), 2)
    assert bag(keep_active_users(kept, 2).collect()) == bag(kept.collect())
    assert bag(keep_active_users(frame(spark, data, 4), 2).collect()) == bag(kept.collect())


@SETTINGS
@given(train=rows, test=rows)
def test_alignment_idempotent_and_consistent(spark, train, test):
    tr, te = align_train_test(frame(spark, train, 2), frame(spark, test, 3), 2)
    tr2, te2 = align_train_test(tr, te, 2)
    assert bag(tr2.collect()) == bag(tr.collect())
    assert bag(te2.collect()) == bag(te.collect())
    assert {r.user_id for r in tr.collect()} == {r.user_id for r in te.collect()}
