"""Live jobs stopped and resumed from their checkpoints lose and repeat nothing."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import spark_rows
from shopflow.plans import activity as act_jobs, alerts as alert_jobs
from shopflow.sources.schemas import APP_LOG_DDL
from shopflow.sources.tables import table_path
from shopflow.streaming import jobs
from shopflow.streaming.sinks import KeyedTable


def _rows(df):
    return sorted(spark_rows(df), key=str)


def _landing(spark, src, time_col, pieces=4):
    """Copy a landed table into a folder in ``pieces`` arrival-ordered slices."""
    df = spark.read.parquet(src)
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    step = (hi - lo) / pieces
    cuts = [lo + step * i for i in range(1, pieces)]
    bounds = [None, *cuts, None]
    slices = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (F.col(time_col) >= F.lit(a))
        if b is not None:
            cond = cond & (F.col(time_col) < F.lit(b))
        slices.append(df.where(cond))
    return slices


def _replay_in_two_runs(spark, src, time_col, start):
    landed = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="out-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    slices = _landing(spark, src, time_col)
    for s in slices[:2]:
        s.coalesce(1).write.mode("append").parquet(landed)
    start(landed, root, ckpt).awaitTermination()
    for s in slices[2:]:
        s.coalesce(1).write.mode("append").parquet(landed)
    start(landed, root, ckpt).awaitTermination()
    return root


def test_dau_resumes(spark, odd_dir):
    root = _replay_in_two_runs(spark, table_path(odd_dir, "app_log"), "landed_at",
                               lambda l, r, c: jobs.start_dau(spark, l, r, c, None))
    got = jobs.dau_table(spark, root).read(spark).drop("log_id")
    want = act_jobs.dau_backfill(spark, odd_dir, "2000-01-01", "2100-01-01")
    assert _rows(got) == _rows(want.select(*got.columns))


def test_alerts_resume_and_apply_late_lines(spark, odd_dir):
    root = _replay_in_two_runs(spark, table_path(odd_dir, "app_log"), "landed_at",
                               lambda l, r, c: jobs.start_coupon_alerts(spark, l, r, c, 4, None))
    got = jobs.alert_tables(spark, root)[1].read(spark)
    want = alert_jobs.coupon_alert_stream(spark, odd_dir)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_only_stored_alerts_are_deleted(spark):
    """Made-up lines: four accounts claim coupons on one device, another device only looks around; a click comes late."""
    landed, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("landed-", "out-", "ckpt-"))
    at = datetime(2024, 5, 1, 12)

    def land(*lines):
        rows = [(i, at, at, "c1", json.dumps({"type": "event", "mid": mid, "uid": uid, "evid": evid, "itemid": "7"}))
                for i, mid, uid, evid in lines]
        spark.createDataFrame(rows, APP_LOG_DDL).coalesce(1).write.mode("append").parquet(landed)
        jobs.start_coupon_alerts(spark, landed, root, ckpt, 4, None).awaitTermination()
        return jobs.alert_tables(spark, root)[1]

    index = land(*[(i, "m1", str(i), "coupon") for i in range(4)], (4, "m2", "9", "addCart"))
    alerts = index.read(spark).count()
    assert alerts > 0 and index.raw(spark).count() == alerts
    index = land((5, "m1", "0", "clickItem"), (6, "m2", "9", "clickItem"))
    assert index.read(spark).count() == 0 and index.raw(spark).where("_deleted").count() == alerts


def test_replayed_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    schema = spark.createDataFrame([], "k STRING, v BIGINT, seq BIGINT").schema
    table = KeyedTable(path, ("k",), ("seq",), schema)
    first = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema)
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([("a", 5, 2)], schema), 1)
    before = _rows(table.read(spark))
    table.write_batch(spark.createDataFrame([("a", 5, 2)], schema), 1)
    assert _rows(table.read(spark)) == before == [("a", 5, 2), ("b", 2, 1)]
    # A stale version written later loses to the newer one already stored.
    table.write_batch(spark.createDataFrame([("a", 9, 1)], schema), 2)
    assert _rows(table.read(spark)) == before


def test_compaction_keeps_rows_and_later_batches_still_apply(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    schema = spark.createDataFrame([], "k STRING, v BIGINT, seq BIGINT").schema
    table = KeyedTable(path, ("k",), ("seq",), schema)
    table.write_batch(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 5, 2)], schema), 1)
    before = _rows(table.read(spark))
    assert table.compact(spark) == 1
    assert _rows(table.read(spark)) == before
    # Only the snapshot is read now, not the batches it covers.
    assert table.raw(spark).count() == 2
    table.write_batch(spark.createDataFrame([("b", 7, 3), ("a", 0, 1)], schema), 2)
    assert _rows(table.read(spark)) == [("a", 5, 2), ("b", 7, 3)]


def test_compaction_keeps_deletes_and_earliest_rule(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    schema = spark.createDataFrame([], "k STRING, ts BIGINT").schema
    table = KeyedTable(path, ("k",), ("ts",), schema, keep="min")
    table.write_batch(spark.createDataFrame([("a", 5), ("b", 9)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 3)], schema).withColumn("_deleted", F.lit(False)), 1)
    table.compact(spark)
    table.write_batch(spark.createDataFrame([("a", 4), ("b", 1)], schema), 2)
    assert _rows(table.read(spark)) == [("a", 3), ("b", 1)]


def test_compaction_leaves_a_batch_in_progress_alone(spark):
    path = tempfile.mkdtemp()
    schema = spark.createDataFrame([], "k string, v int").schema
    table = KeyedTable(path, ("k",), ("v",), schema)
    rows = lambda *r: spark.createDataFrame(r, schema)
    table.write_batch(rows(("a", 1)), 0)
    table.write_batch(rows(("b", 1)), 1)
    done = f"{path}/batch_id=1/_SUCCESS"
    os.rename(done, done + "-later")  # as if the batch were still being written
    assert table.compact(spark) == 0
    os.rename(done + "-later", done)
    assert _rows(table.read(spark)) == _rows(rows(("a", 1), ("b", 1)))


def test_log_collection_keeps_lines_that_land_late_and_out_of_order(spark):
    """Lines of a later file landed hours before those of the first; each ends up in one output."""
    landed, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    ddl = "log_id long, received_at timestamp, landed_at timestamp, collector string, body string"

    def land(*lines):
        (spark.createDataFrame(lines, "log_id long, hour int, body string")
         .selectExpr("log_id", "make_timestamp(2024, 3, 4, hour, 0, 0) AS received_at",
                     "make_timestamp(2024, 3, 4, hour, 0, 0) AS landed_at", "'c' AS collector", "body")
         .write.mode("append").parquet(landed))
        jobs.start_log_collect(spark, spark.readStream.schema(ddl).parquet(landed), root, f"{root}/checkpoint",
                               trigger=None).awaitTermination()

    good = '{"type":"startup","mid":"m"}'
    land((1, 12, good), (2, 12, "no json"))
    land((3, 6, good), (4, 2, "no json"), (1, 12, good))
    tables = jobs.log_tables(spark, root)
    ids = lambda table: sorted(r.log_id for r in table.read(spark).collect())
    assert (ids(tables.collected), ids(tables.rejects)) == ([1, 3], [2, 4])
    assert spark.read.text(tables.archive_path).count() == 2


def test_a_deleted_row_stays_deleted_after_compaction(spark):
    schema = spark.createDataFrame([], "k STRING, seq BIGINT").schema
    table = KeyedTable(tempfile.mkdtemp(), ("k",), ("seq",), schema)
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], schema).withColumn("_deleted", F.lit(True)), 1)
    table.compact(spark)
    table.write_batch(spark.createDataFrame([("a", 3)], schema), 2)
    assert _rows(table.read(spark)) == [("b", 1)]
    table.compact(spark)
    table.write_batch(spark.createDataFrame([("a", 6)], schema), 3)
    assert _rows(table.read(spark)) == [("a", 6), ("b", 1)]


def test_compaction_writes_changed_days_only(spark):
    path = tempfile.mkdtemp()
    schema = spark.createDataFrame([], "k STRING, day DATE, v INT, seq BIGINT").schema
    table = KeyedTable(path, ("k",), ("seq",), schema, partition_by=("day",))
    rows = lambda *r: spark.createDataFrame(r, "k STRING, day STRING, v INT, seq BIGINT").withColumn("day", F.to_date("day"))
    table.write_batch(rows(("a", "2024-03-01", 1, 1), ("b", "2024-03-02", 2, 1), ("n", None, 3, 1)), 0)
    assert table.compact(spark) == 0
    # a moves to another day, and the first day gets nothing new.
    table.write_batch(rows(("a", "2024-03-02", 4, 2)), 1)
    before = _rows(table.read(spark))
    assert table.compact(spark) == 1
    assert sorted(f for f in os.listdir(f"{path}/_snapshots/upto=1") if f.startswith("day")) == ["day=2024-03-02"]
    assert _rows(table.read(spark)) == before
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": 4, "b": 2, "n": 3}
    assert table.raw(spark).count() == 4
    assert _rows(table.read(spark, before_batch=1))[0][2] == 1
