"""Edge cases of the operators on small rows built by the tests."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from recfeed.functions.fields import digits_to_long, split_csv_record, split_fields, split_quoted_line
from recfeed.operators.cohorts import (
    distinct_item_bands,
    exclude_users,
    keep_active_users,
    rows_of_frequent_users,
    user_activity,
    users_with_few_items,
    users_with_many_items,
)
from recfeed.operators.orders import filter_blank_item, filter_by_catalog, latest_date_ties, latest_item_per_user, latest_per_user_item
from recfeed.operators.parse import parse_orders, split_key_payload
from recfeed.operators.splits import align_train_test, common_users, keep_common_users, restrict_to_users_of, sort_by_user, split_consistency

TRIPLE = "user_id string, item_id string, dt bigint"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_split_drops_trailing_empty_fields(spark):
    df = lines(spark, ["u,i,1", "u,i,", "u,,1", ",,,", ""])
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["u", "i", "1"], ["u", "i"], ["u", "", "1"], [], []]


def test_quoted_split_deletes_quotes_before_splitting(spark):
    got = lines(spark, ['"a,b",c', '"x","",""']).select(split_quoted_line("line")).collect()
    assert [r[0] for r in got] == [["a", "b", "c"], ["x"]]


def test_limited_split_keeps_leading_fields_and_length_test(spark):
    text = "a,b,c,d,e,f,g,h,i,r1,r2,,"
    got = lines(spark, [text]).select(split_fields("line", ",", 10).alias("f")).first()["f"]
    assert got[:9] == list("abcdefghi") and got[9] == "r1,r2"


def test_csv_record_matches_python_csv(spark):
    # Made-up export lines with quoted commas, doubled quotes, empty and trailing fields.
    samples = [
        '"a,b",c',
        '"SO1","081","WEB","10000000024","20","86135104","Combo, monthly","9","20180101",""',
        '"x""y",,z,',
        ',lead',
        '"",""',
        'plain,"quoted ""inner"" text",end',
        '"cut","short inside, quotes',
        '"a","b',
        '"abc"def,x',
        '"a,b" c,"d"e"f",',
    ]
    got = [r[0] for r in lines(spark, samples).select(split_csv_record("line")).collect()]
    want = [next(csv.reader([s])) for s in samples]
    assert got == want


def test_csv_record_on_export_lines(spark, data_dir):
    export = spark.read.parquet(str(data_dir / "odd" / "order_export.parquet")).select("line")
    got = export.select("line", split_csv_record("line").alias("f")).collect()
    for row in got:
        line = row["line"]
        if line.count('"') % 2:
            continue
        assert row["f"] == next(csv.reader([line])), line


def test_dates_parse_digits_only(spark):
    df = spark.createDataFrame([("20190117120000",), ("n/a",), ("2018-01-02",), ("",), (None,), ("20180101",)], "d string")
    got = [r[0] for r in df.select(digits_to_long("d")).collect()]
    assert got == [20190117120000, None, None, None, None, 20180101]


def test_parse_orders_short_lines_and_positions(spark):
    export = spark.createDataFrame(
        [
            ("f", 1, '"o","p","c","u1","t","i1","n","s","20180101","remark, with comma"'),
            ("f", 2, '"o","p","c","u2","t","i2","n","s",""'),
            ("f", 3, '"o","p","c"'),
        ],
        "file_name string, line_no bigint, line string",
    )
    got = parse_orders(export).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.dt, r.complete) for r in got] == [
        ("u1", "i1", 20180101, True),
        ("u2", "i2", None, False),
        (None, None, None, False),
    ]


def test_blank_item_filters(spark):
    df = spark.createDataFrame([("u", ""), ("u", None), ("u", "a"), ("u", " ")], "user_id string, item_id string")
    assert filter_blank_item(df, "blank").count() == 2
    assert filter_blank_item(df, "present").count() == 2


def test_catalog_filter_keeps_repeats_without_multiplying(spark):
    orders = spark.createDataFrame([("u", "a", 1), ("u", "a", 1), ("u", "z", 1), ("u", " a", 1), ("u", None, 1)], TRIPLE)
    catalog = spark.createDataFrame([("a",), ("a",), ("b",)], "item_id string")
    got = filter_by_catalog(orders, catalog)
    assert got.columns == ["user_id", "item_id", "dt"]
    assert got.count() == 2


def test_latest_pairs_and_latest_item_tie_rule(spark):
    df = spark.createDataFrame([("u", "a", 1), ("u", "a", 5), ("u", "b", 5), ("v", "x", None), ("v", "y", None), ("w", "q", None), ("w", "r", 3)], TRIPLE)
    pairs = latest_per_user_item(df)
    assert sorted(tuple(r) for r in pairs.where("user_id = 'u'").collect()) == [("u", "a", 5), ("u", "b", 5)]
    latest = {r.user_id: (r.item_id, r.dt) for r in latest_item_per_user(pairs).collect()}
    assert latest == {"u": ("b", 5), "v": ("y", None), "w": ("r", 3)}
    ties = [tuple(r) for r in latest_date_ties(pairs).collect()]
    assert ties == [("u", 5, 2)]


def test_pairs_keep_separators_inside_keys(spark):
    df = spark.createDataFrame([("a@b", "c", 1), ("a", "b@c", 2)], TRIPLE)
    assert latest_per_user_item(df).count() == 2


def test_pairs_prefer_any_date_over_null_and_long_dates(spark):
    df = spark.createDataFrame([("u", "a", None), ("u", "a", 20180101), ("u", "a", 20180101120000)], TRIPLE)
    assert latest_per_user_item(df).first()["dt"] == 20180101120000


def five_users(spark):
    rows = [(f"u{n}", f"i{k}", k) for n in range(1, 6) for k in range(n)]
    return spark.createDataFrame(rows, TRIPLE)


def test_activity_thresholds(spark):
    df = five_users(spark)
    assert user_activity(df, min_rows=2).count() == 4
    kept = keep_active_users(df, 4)
    assert kept.select("user_id").distinct().count() == 2 and kept.count() == 9
    assert keep_active_users(kept, 4).count() == 9
    frequent = rows_of_frequent_users(df, 5)
    assert frequent.count() == 5 and {r.n_rows for r in frequent.collect()} == {5}


def test_active_filter_when_nobody_qualifies_is_empty_with_schema(spark):
    df = spark.createDataFrame([("u", "a", 1)], TRIPLE)
    got = keep_active_users(df, 4)
    assert got.count() == 0 and got.columns == ["user_id", "item_id", "dt"]


def test_single_user_is_not_lost(spark):
    df = spark.createDataFrame([("u", "a", k) for k in range(4)], TRIPLE)
    assert keep_active_users(df, 4).count() == 4


def test_item_cohorts_leave_exactly_four_in_neither(spark):
    rows = []
    for user, n_items in [("three", 3), ("four", 4), ("five", 5)]:
        rows += [(user, f"i{k % n_items}", k) for k in range(6)]
    df = spark.createDataFrame(rows, TRIPLE)
    many = [r.user_id for r in users_with_many_items(df, 5).collect()]
    few = users_with_few_items(df, 3).collect()
    assert many == ["five"]
    assert [(r.user_id, r.items, r.n_items) for r in few] == [("three", ["i0", "i0", "i1", "i1", "i2", "i2"], 3)]
    bands = {r.band: (r.n_users, r.n_rows) for r in distinct_item_bands(df).collect()}
    assert bands == {"1-3": (1, 6), "4": (1, 6), "5+": (1, 6)}


def test_membership_is_whole_key(spark):
    train = spark.createDataFrame([("7", "a", 1), ("123", "a", 1)], TRIPLE)
    test = spark.createDataFrame([("7", "a", 1), ("23", "a", 1)], TRIPLE)
    assert [r.user_id for r in restrict_to_users_of(train, test).collect()] == ["7"]


def test_common_and_aligned_users(spark):
    train = spark.createDataFrame([(u, "i", 1) for u in ["a", "a", "b", "c", "c"]], TRIPLE)
    test = spark.createDataFrame([(u, "i", 1) for u in ["a", "b", "d"]], TRIPLE)
    ctrain, ctest = keep_common_users(train, test)
    assert sorted(r.user_id for r in ctrain.collect()) == ["a", "a", "b"]
    assert sorted(r.user_id for r in common_users(train, test).collect()) == ["a", "b"]
    atrain, atest = align_train_test(train, test, 2)
    assert sorted(r.user_id for r in atrain.collect()) == ["a", "a"]
    assert [r.user_id for r in atest.collect()] == ["a"]
    assert split_consistency(atrain, atest).count() == 0
    sides = {tuple(r) for r in split_consistency(train, test).collect()}
    assert sides == {("c", "train_only"), ("d", "test_only")}


def test_exclude_users_exact(spark):
    df = spark.createDataFrame([(u, "i", 1) for u in ["1", "1", "12", None]], TRIPLE)
    got = sorted((r.user_id or "") for r in exclude_users(df, ["1"]).collect())
    assert got == ["", "12"]


def test_sort_by_user_compares_text(spark):
    df = spark.createDataFrame([(u, "i", 1) for u in ["9", "10", "09"]], TRIPLE)
    assert [r.user_id for r in sort_by_user(df).collect()] == ["09", "10", "9"]


def test_key_payload(spark):
    df = spark.createDataFrame([(["u", "a", "b"],), (["v"],), ([],)], "fields array<string>")
    got = [tuple(r) for r in split_key_payload(df).collect()]
    assert got == [("u", ["a", "b"]), ("v", []), (None, [])]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "item_id string, vec array<double>")


def test_small_operators(spark):
    from recfeed.operators.audit import count_distinct_users, count_rows
    from recfeed.operators.cohorts import count_users_by_activity
    from recfeed.operators.orders import distinct_keys
    from recfeed.operators.parse import drop_short_records, project_fields

    records = lines(spark, ["u,i,1", "u,i,", "u,,1"]).select(split_fields("line").alias("fields"))
    assert [r[0] for r in records.select(F.size("fields")).collect()] == [3, 2, 3]
    complete = drop_short_records(records, 3)
    assert complete.count() == 2
    projected = project_fields(complete, {"user_id": 0, "item_id": 1, "dt": 2, "extra": 7}).collect()
    assert [tuple(r) for r in projected] == [("u", "i", "1", None), ("u", "", "1", None)]

    df = spark.createDataFrame([("1", "a", 1), ("1", "a", 1), ("12", "b", 2), (None, "c", 3)], TRIPLE)
    assert count_rows(df).first()[0] == 4
    assert count_distinct_users(df).first()[0] == 2
    assert sorted((r.item_id for r in distinct_keys(df, "item_id").collect())) == ["a", "b", "c"]
    assert count_users_by_activity(df, min_rows=2).first()[0] == 1
    assert count_users_by_activity(df, max_rows=1).first()[0] == 1
    listed = spark.createDataFrame([("1",), ("1",), (None,)], "user_id string")
    kept = exclude_users(df, listed).collect()
    assert sorted((r.user_id or "") for r in kept) == ["", "12"]


def test_split_laws_on_export_lines(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "odd" / "order_export.parquet"))
    rows = raw.select("line", split_quoted_line("line").alias("plain"), split_csv_record("line").alias("csv")).collect()
    assert rows
    for r in rows:
        assert ",".join(r.plain) == r.line.replace('"', "").rstrip(","), r.line
        parsed = next(csv.reader([r.line]))
        if not any(("," in f) or ('"' in f) for f in parsed):
            assert r.csv == r.plain + [""] * (len(r.csv) - len(r.plain)), r.line
