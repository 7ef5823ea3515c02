"""Sales of orders, lines and buyers that arrive in any order, live and in batch. All rows are made up for the test."""

import datetime as dt
import itertools
import os
import tempfile

import pytest

from conftest import spark_rows
from shopflow.plans import sales as sale_jobs
from shopflow.sources.schemas import DB_CHANGELOG_DDL
from shopflow.streaming import live_sales

NOON = dt.datetime(2024, 3, 5, 12)
SEQ = itertools.count(1)


def entry(table, minutes, *rows, event="INSERT"):
    """A change-log entry that arrived some minutes after noon."""
    images = [{"before": None, "after": [{"name": k, "value": v} for k, v in r.items()]} for r in rows]
    at = NOON + dt.timedelta(minutes=minutes)
    return {"seq": next(SEQ), "arrival_ts": at, "execute_ts": at, "schema_name": "shop", "table_name": table,
            "entry_type": "ROWDATA", "event_type": event, "rows": images}


def order(minutes, id="o", user="u", created="2024-03-05 11:59:00", status="1001"):
    return entry("order_info", minutes, {"id": id, "user_id": user, "create_time": created, "order_status": status})


def lines(minutes, *ids, order="o", sku="s"):
    return entry("order_detail", minutes, *({"id": i, "order_id": order, "sku_id": sku, "sku_name": "x", "order_price": "1.50"} for i in ids))


def buyer(minutes, level="1", id="u"):
    return entry("user_info", minutes, {"id": id, "user_level": level, "birthday": "2000-01-01", "gender": "F"})


CASES = {
    "a pair lands hours after later rows": (
        [[buyer(-60), order(300, "late")], [order(0), lines(1, "a", "b")]],
        [("a", "o", "1001", "1", 5), ("b", "o", "1001", "1", 5)], []),
    "the order lands after its lines": (
        [[buyer(-60), lines(1, "a")], [order(400, "other")], [order(-8)]], [("a", "o", "1001", "1", 5)], []),
    "the buyer lands last": (
        [[order(0), lines(1, "a")], [buyer(0, "1"), buyer(1, "2"), buyer(2, "3")]], [("a", "o", "1001", "2", 5)], []),
    "the newer of two orders has no buyer": (
        [[buyer(-60), order(0), lines(1, "a")], [order(2, user="nobody", status="1002")]], [("a", "o", "1001", "1", 5)], []),
    "the newer of two orders wins": (
        [[buyer(-60), order(0), lines(1, "a")], [order(2, status="1002")]], [("a", "o", "1002", "1", 5)], []),
    "the newer of two lines with one id wins": (
        [[buyer(-60), order(0), order(0, "p", status="1003"), lines(1, "a"), lines(1, "a", order="p")]], [("a", "p", "1003", "1", 5)], []),
    "short and other forms of the order time give no day": (
        [[buyer(-60), order(0, "p", created="2024-03-05"), order(0, "q", created="2024-03-05 10:00"), order(0, "r", created="2024-03-05T10:00:00"),
          lines(0, "a", order="p"), lines(0, "b", order="q"), lines(0, "c", order="r")]],
        [("a", "p", "1001", "1", None), ("b", "q", "1001", "1", None), ("c", "r", "1001", "1", 5)], []),
    "lines without order or buyer are rejects": (
        [[order(0, user="nobody"), lines(1, "a"), lines(11, "b"), lines(5, "c", order=None)], [buyer(30, id="nobody")]],
        [], [("a", "unknown_buyer"), ("b", "no_order"), ("c", "no_order")]),
    "midnight lies between order and line": (
        [[buyer(-60), order(717)], [lines(723, "a")]], [("a", "o", "1001", "1", 5)], []),
}


@pytest.mark.parametrize("name", CASES)
def test_sales_and_rejects(spark, name):
    batches, want, want_rejects = CASES[name]
    base, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    landed = f"{base}/db_changelog.parquet"
    for batch in batches:
        # Every entry is delivered twice.
        spark.createDataFrame(batch + batch, DB_CHANGELOG_DDL).coalesce(1).write.mode("append").parquet(landed)
        live_sales.start_sale_details(spark, landed, root, f"{root}/checkpoint", "2024-03-18", trigger=None, partitions=2).awaitTermination()

    def found(sales):
        return sorted((r.order_detail_id, r.order_id, r.order_status, r.user_level, r.dt and r.dt.day) for r in sales.collect())

    def rejected(rejects):
        return sorted((r.order_detail_id, r.reason) for r in rejects.collect())

    assert found(live_sales.sale_index(spark, root)) == want
    assert found(sale_jobs.sale_detail_stream(spark, base)) == want
    assert rejected(live_sales.sale_rejects(spark, root)) == want_rejects
    assert rejected(sale_jobs.sale_detail_rejects(spark, base)) == want_rejects


def test_rejected_lines_are_recovered_from_all_that_is_known(spark):
    base = tempfile.mkdtemp()
    rows = [order(0, user="new"), lines(1, "a"), lines(11, "b"), buyer(60, "4", id="new"), buyer(-60), order(0, "p"),
            lines(1, "sold", order="p"), lines(90, "sold", order="p"), lines(5, "lost", order="none")]
    spark.createDataFrame(rows, DB_CHANGELOG_DDL).coalesce(1).write.parquet(f"{base}/db_changelog.parquet")
    got = sale_jobs.sale_reject_replay(spark, base)
    assert sorted((r.order_detail_id, r.order_id, r.user_level, r.reason) for r in got.collect()) == [
        ("a", "o", "4", "unknown_buyer"), ("b", "o", "4", "no_order")]


def test_pairs_resume_and_equal_the_batch_form(spark, odd_dir):
    landed, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    changes = spark.read.parquet(os.path.join(odd_dir, "db_changelog.parquet"))
    for rest in (0, 1, 2):
        changes.where(f"pmod(hash(seq), 3) = {rest}").coalesce(1).write.mode("append").parquet(landed)
        live_sales.start_order_line_join(spark, landed, root, f"{root}/checkpoint", trigger=None, partitions=2).awaitTermination()
    got = live_sales.interval_table(spark, root)
    want = sale_jobs.order_line_interval_join(spark, odd_dir)
    assert sorted(spark_rows(got.read(spark)), key=str) == sorted(spark_rows(want), key=str)
    # Each pair was found by one batch only.
    assert got.raw(spark).select("order_detail_id", "order_arrival", "batch_id").distinct().count() == want.count()
