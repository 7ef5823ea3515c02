"""Launch and device-activity jobs against the SQL statements of their results."""

import pytest

from conftest import duck
from shopflow.operators import activity as activity_ops
from shopflow.plans import activity


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_archive_round_trip(spark, sf_dir, odd_dir, which):
    """Parsing an archived line back gives the app's keys, with ts replaced by the receive time."""
    import json

    base = sf_dir if which == "sf" else odd_dir
    archived = {r["log_id"]: r for r in activity.log_archive(spark, base).collect()}
    con = duck(base)
    raw = dict(con.execute("SELECT log_id, any_value(body) FROM app_log GROUP BY log_id").fetchall())
    parsed = {r["log_id"]: r for r in activity.startup_log_parse(spark, base).collect()}
    parsed.update({r["log_id"]: r for r in activity.event_log_parse(spark, base).collect()})
    assert archived.keys() == parsed.keys()
    for log_id, row in archived.items():
        value = json.loads(row["value"])
        body = json.loads(raw[log_id])
        assert value["ts"] == parsed[log_id]["ts"]
        assert set(value) == set(body) | {"ts"}
        for k, v in body.items():
            if k != "ts":
                assert value[k] == v, (log_id, k)


def test_daily_estimates_stay_within_launches_and_five_percent(spark):
    """Every device launches once, so devices and launches are equally many."""
    launches = spark.range(4 * 20_000).selectExpr(
        "id AS log_id", "date_add(DATE'2024-03-04', int(id % 4)) AS log_date", "concat('m', id) AS mid")
    for row in activity_ops.approx_dau_daily(launches).collect():
        assert 19_000 <= row.devices_est <= 20_000


def test_new_batch_against_seen_devices(spark):
    batch = spark.createDataFrame(
        [(1, "2024-03-04", "a"), (1, "2024-03-04", "a"), (2, "2024-03-04", "a"), (3, "2024-03-04", "b"), (4, "2024-03-04", "b"),
         (5, "2024-03-05", "a")], "log_id long, log_date string, mid string")
    seen = spark.createDataFrame([("2024-03-04", "a")], "log_date string, mid string")
    assert tuple(activity_ops.dedup_counts(batch, seen).first()) == (5, 3, 2)
    assert tuple(activity_ops.dedup_counts(batch.limit(0), seen).first()) == (0, 0, 0)
