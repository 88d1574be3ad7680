"""Restart safety of the streaming jobs and round trips of the text writers."""

from __future__ import annotations

import pytest

import os
import random
import re
import tempfile

import duckdb

from recfeed.plans import history, ingest
from recfeed.cli import main
from recfeed.sources.text import read_delimited, read_key_list, read_numbered_lines, read_quoted_export, write_delimited
from recfeed.streaming import jobs as streaming
from recfeed.operators.orders import latest_per_user_item
from recfeed.streaming.store import BucketedTable, VersionedTable

from .conftest import bag


def write_export_batch(spark, source_folder: str, target_folder: str, files: list[str]) -> None:
    """Land some export files as a new part of a folder-shaped order export."""
    export = spark.read.parquet(f"{source_folder}/order_export.parquet").where(spark_col_in("file_name", files))
    export.coalesce(1).write.mode("append").parquet(f"{target_folder}/order_export.parquet")


def spark_col_in(name, values):
    from pyspark.sql import functions as F

    return F.col(name).isin(values)


def copy_static_tables(spark, source_folder: str, target_folder: str) -> None:
    spark.read.parquet(f"{source_folder}/product_export.parquet").write.parquet(f"{target_folder}/product_export.parquet")


def test_streaming_jobs_resume_across_arrivals(spark, data_dir):
    source = str(data_dir / "odd")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    copy_static_tables(spark, source, target)
    files = sorted(r.file_name for r in spark.read.parquet(f"{source}/order_export.parquet").select("file_name").distinct().collect())
    half = len(files) // 2
    write_export_batch(spark, source, target, files[:half])
    first = streaming.streaming_order_ingest(spark, target, max_files_per_trigger=1).count()
    streaming.incremental_pair_merge(spark, target)
    streaming.streaming_latest_product_upsert(spark, target)
    streaming.streaming_product_counts(spark, target)
    write_export_batch(spark, source, target, files[half:])
    ingested = streaming.streaming_order_ingest(spark, target, max_files_per_trigger=1)
    assert first < ingested.count()
    # A run with nothing new must leave every table as it was.
    again = streaming.streaming_order_ingest(spark, target, max_files_per_trigger=1)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM '{source}/order_export.parquet'")
    con.execute(f"CREATE VIEW product_export AS SELECT * FROM '{source}/product_export.parquet'")
    assert bag(again.collect()) == bag(con.execute(ingest.PARSED_ORDERS_SQL).fetchall())
    pairs = streaming.incremental_pair_merge(spark, target)
    assert bag(pairs.collect()) == bag(con.execute(history.LATEST_ORDER_PER_USER_PRODUCT_SQL).fetchall())
    latest = streaming.streaming_latest_product_upsert(spark, target)
    assert bag(latest.collect()) == bag(con.execute(history.LATEST_PRODUCT_PER_USER_SQL).fetchall())
    counts = streaming.streaming_product_counts(spark, target)
    assert bag(counts.collect()) == bag(con.execute(ingest.PRODUCT_ORDER_COUNTS_SQL).fetchall())


def test_replayed_batch_leaves_table_unchanged(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = VersionedTable(spark, f"{base}/pairs", streaming.PAIRS_SCHEMA)
    b0 = spark.createDataFrame([("u", "a", 1), ("u", "b", 2)], streaming.PAIRS_SCHEMA)
    b1 = spark.createDataFrame([("u", "a", 5), ("u", "b", 1), ("v", "c", None)], streaming.PAIRS_SCHEMA)
    store.merge_batch(b0, 0, streaming.merge_latest_pairs)
    store.merge_batch(b1, 1, streaming.merge_latest_pairs)
    once = bag(store.read().collect())
    store.merge_batch(b1, 1, streaming.merge_latest_pairs)
    assert bag(store.read().collect()) == once == bag([("u", "a", 5), ("u", "b", 2), ("v", "c", None)])


def test_write_delimited_round_trip_and_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "out")
    older = spark.createDataFrame([(str(i), "x", i) for i in range(50)], "user_id string, item_id string, dt bigint")
    write_delimited(older, path)
    df = spark.createDataFrame([("u", None, 1)], "user_id string, item_id string, dt bigint")
    write_delimited(df, path)
    assert [r.line for r in spark.read.text(path).withColumnRenamed("value", "line").collect()] == ["u,,1"]
    assert [r.fields for r in read_delimited(spark, path).collect()] == [["u", "", "1"]]


def test_write_delimited_spreads_arrays_and_uses_separator(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("u", [1.5, 2.0]), ("v", [])], "user_id string, features array<double>")
    write_delimited(df, f"{folder}/vec")
    assert sorted(r.value for r in spark.read.text(f"{folder}/vec").collect()) == ["u,1.5,2.0", "v"]
    counts = spark.createDataFrame([("a", 3)], "item_id string, n bigint")
    write_delimited(counts, f"{folder}/counts", sep=" ")
    assert [r.value for r in spark.read.text(f"{folder}/counts").collect()] == ["a 3"]


def test_write_delimited_refuses_embedded_separator(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a,b", 1)], "user_id string, n bigint")
    try:
        write_delimited(df, f"{folder}/bad")
    except Exception as e:
        assert "unescaped" in str(e)
    else:
        raise AssertionError("a value holding the separator was written")


def test_text_readers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/lines.txt", "w") as fh:
        fh.write('"a,b",c\n"k"\n')
    assert [r.fields for r in read_quoted_export(spark, f"{folder}/lines.txt").collect()] == [["a", "b", "c"], ["k"]]
    assert [r.fields for r in read_quoted_export(spark, f"{folder}/lines.txt", quotes="parse").collect()] == [["a,b", "c"], ["k"]]
    assert [r.item_id for r in read_key_list(spark, f"{folder}/lines.txt").collect()] == ['"a,b",c', '"k"']


@pytest.mark.parametrize("split", ["7", "100", "128m"])
def test_lines_are_numbered_however_files_are_split(spark, tmp_path, split):
    pick = random.Random(3)
    pieces = ["\r", "\n", "\r\n", "a", "bb", "é", '"x,"']
    texts = {name: "".join(pick.choices(pieces, k=60)) for name in ["ord_20180101_a.csv", "a b%20+c.csv", "ü=1,x.csv", "01"]} | {"empty.csv": "", "blank.csv": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    want = []
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        want += [(name, n + 1, line) for n, line in enumerate(lines if lines[-1] else lines[:-1])]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bag(found) == bag(want)


def test_jobs_run_from_text_exports(spark, data_dir, tmp_path, capsys):
    source = str(data_dir / "sf0.001")
    lines = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("order_export", "product_export", "user_labels")}
    for name, table in lines.items():
        table.select("line").coalesce(3).write.text(str(tmp_path / "arrived" / name))
    assert main(["load", str(tmp_path / "arrived"), str(tmp_path / "tables")]) == 0
    loaded = spark.read.parquet(str(tmp_path / "tables" / "order_export.parquet"))
    assert bag(loaded.select("line").collect()) == bag(lines["order_export"].select("line").collect())
    per_file = loaded.groupBy("file_name").agg({"line_no": "max", "*": "count"}).collect()
    assert per_file and all(r["max(line_no)"] == r["count(1)"] for r in per_file)
    latest = history.latest_product_per_user(spark, str(tmp_path / "tables"))
    assert bag(latest.collect()) == bag(history.latest_product_per_user(spark, source).collect())


def test_write_delimited_refuses_separator_inside_array_element(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("u", ["a", "b,c"])], "user_id string, items array<string>")
    try:
        write_delimited(df, f"{folder}/bad")
    except Exception as e:
        assert "unescaped" in str(e)
    else:
        raise AssertionError("an element holding the separator was written")
    ok = spark.createDataFrame([("u", ["a", "", None]), ("v", None)], "user_id string, items array<string>")
    write_delimited(ok, f"{folder}/ok")
    assert sorted(r.value for r in spark.read.text(f"{folder}/ok").collect()) == ["u,a,,", "v"]


def test_bucketed_table_after_each_batch_and_a_replay(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BucketedTable(spark, f"{base}/table", streaming.PAIRS_SCHEMA, key="user_id", buckets=4)
    assert table.read().count() == 0
    b0 = spark.createDataFrame([("u", "a", 1), ("u", "b", 2), ("w", "a", 3)], streaming.PAIRS_SCHEMA)
    b1 = spark.createDataFrame([("u", "a", 5), ("u", "b", 1), ("v", "c", None)], streaming.PAIRS_SCHEMA)
    table.merge_batch(b0, latest_per_user_item)
    assert bag(table.read().collect()) == bag(b0.collect())
    after = bag([("u", "a", 5), ("u", "b", 2), ("v", "c", None), ("w", "a", 3)])
    for _ in range(3):
        table.merge_batch(b1, latest_per_user_item)
        assert bag(table.read().collect()) == after
    table.merge_batch(b1.limit(0), latest_per_user_item)
    assert bag(table.read().collect()) == after
    files = [f for _, _, names in os.walk(f"{base}/table") for f in names if f.endswith(".parquet")]
    assert len(files) <= 4 * spark.sparkContext.defaultParallelism


def test_a_merge_that_stops_halfway_loses_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"u{n}", "a", n) for n in range(40)]
    newer = [(f"u{n}", "a", n + 100) for n in range(0, 60, 2)]

    def table():
        return BucketedTable(spark, f"{base}/table", streaming.PAIRS_SCHEMA, key="user_id", buckets=8)

    def merge(batch):
        table().merge_batch(spark.createDataFrame(batch, streaming.PAIRS_SCHEMA), latest_per_user_item)

    def stop(*_):
        raise RuntimeError("stopped")

    for batch, stored in [(rows, []), (newer, rows)]:
        # The process ends after the files of some buckets, and then of all, are in place.
        for part in (batch[:3], batch):
            with monkeypatch.context() as patch:
                patch.setattr(BucketedTable, "_commit", stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    merge(part)
            assert bag(table().read().collect()) == bag(stored)
        merge(batch)
    assert bag(table().read().collect()) == bag(({r[0]: r for r in rows} | {r[0]: r for r in newer}).values())


def test_validation_splits_every_row_into_clean_or_quarantine(spark, data_dir):
    from recfeed.plans import ingest

    folder = str(data_dir / "odd")
    quarantine = ingest.order_export_validation(spark, folder)
    clean = ingest.validated_orders(spark)
    total = spark.read.parquet(f"{folder}/order_export.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert clean.where("user_id = '' OR item_id = '' OR dt IS NULL OR user_id = 'SERIAL_NUMBER'").count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"header", "short", "no_user", "no_item", "bad_date"}


def test_sorted_export_returns_rows_in_written_part_order(spark, data_dir):
    import glob

    from recfeed.plans import activity
    from recfeed.sources.storage import job_path

    returned = activity.sorted_train_export(spark, str(data_dir / "odd")).collect()
    folder = job_path(spark, "sorted_train_export", "text").replace("file:", "")
    written = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part) as fh:
            written += [line.rstrip("\n") for line in fh]
    as_lines = [",".join("" if v is None else str(v) for v in r) for r in returned]
    assert written == as_lines
    users = [r.user_id for r in returned]
    assert users == sorted(users)


GOOD_LINE = '"o1","p","c","u1","t","i1","n","s","20180101"'


@pytest.mark.parametrize(("lines", "clean", "bad"), [([GOOD_LINE], 1, 0), (['"short"'], 0, 1), ([], 0, 0)])
def test_validation_writes_both_tables_even_when_one_is_empty(spark, tmp_path, lines, clean, bad):
    from recfeed.plans import ingest

    rows = [("ord_20180101_00.csv", n, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "order_export.parquet"))
    quarantine = ingest.order_export_validation(spark, str(tmp_path))
    assert quarantine.columns == ["file_name", "line_no", "line", "reason"]
    assert quarantine.count() == bad
    assert ingest.validated_orders(spark).columns == ["file_name", "line_no", "user_id", "item_id", "dt"]
    assert ingest.validated_orders(spark).count() == clean


def test_product_counts_keep_codes_with_spaces(spark, tmp_path):
    from recfeed.plans import ingest
    from recfeed.sources.storage import job_path

    rows = [("ord_20180101_00.csv", 1, GOOD_LINE.replace("i1", "i 1")), ("ord_20180101_00.csv", 2, GOOD_LINE)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "order_export.parquet"))
    assert bag(ingest.product_order_counts(spark, str(tmp_path)).collect()) == [("i 1", 1), ("i1", 1)]
    text = spark.read.text(job_path(spark, "product_order_counts", "text")).collect()
    assert sorted(tuple(r.value.rsplit(" ", 1)) for r in text) == [("i 1", "1"), ("i1", "1")]
