"""Alert jobs against the SQL statements of their results, and the rule's boundary cases."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from shopflow.operators import alerts
from shopflow.plans import alerts as alert_jobs

CASES = [
    (alert_jobs.device_window_profile, alert_jobs.DEVICE_WINDOW_PROFILE_SQL),
    (alert_jobs.coupon_alert_windows, alert_jobs.COUPON_ALERT_WINDOWS_SQL),
    (alert_jobs.coupon_alert_stream, alert_jobs.COUPON_ALERT_STREAM_SQL),
    (alert_jobs.alert_processing_time, alert_jobs.ALERT_PROCESSING_TIME_SQL),
    (alert_jobs.alert_daily_counts, alert_jobs.ALERT_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


EVENT_SCHEMA = "log_id bigint, mid string, uid string, evid string, itemid string, ts bigint"
T0 = 1_710_000_000_000  # a multiple of 5 s


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_three_accounts_do_not_alert_four_do(spark):
    three = [(i, "m1", str(i), "coupon", "7", T0 + i * 1000) for i in range(3)]
    four = three + [(3, "m1", "3", "coupon", "8", T0 + 3000)]
    assert alerts.coupon_alerts(_events(spark, three)).count() == 0
    got = alerts.coupon_alerts(_events(spark, four)).collect()
    assert len(got) > 0
    assert all(r["uids"] == ["0", "1", "2", "3"] for r in got)


def test_click_in_window_cancels(spark):
    four = [(i, "m1", str(i), "coupon", None, T0 + i * 1000) for i in range(4)]
    clicked = four + [(9, "m1", "0", "clickItem", "5", T0 + 4000)]
    windows = alerts.alert_windows(alerts.device_window_profile(_events(spark, clicked)))
    # Every window holding the four claims also holds the click 1 s later,
    # except windows that end before the click.
    for r in windows.collect():
        assert r["window_end"].timestamp() * 1000 <= T0 + 4000


def test_each_event_lies_in_sixty_windows(spark):
    one = _events(spark, [(1, "m1", "u", "addCart", "3", T0 + 1234)])
    prof = alerts.device_window_profile(one)
    assert prof.count() == 60
    assert prof.agg(F.min("window_start"), F.max("window_end")).first()[0].timestamp() * 1000 == T0 - 295000


def test_throttle_keeps_latest_window_of_the_minute(spark):
    rows = [(i, "m1", str(i), "coupon", None, T0 + i * 1000) for i in range(4)]
    out = alerts.coupon_alerts(_events(spark, rows)).collect()
    minutes = {r["alert_id"] for r in out}
    assert len(minutes) == len(out)
    for r in out:
        assert (r["ts"] + 1) % 5000 == 0
        assert r["alert_id"] == f"m1_{r['ts'] // 60000}"


def test_an_event_is_copied_to_two_blocks_of_windows_at_most(spark):
    rows = [(i, "m1", "u", "addCart", "3", T0 + i * 5000) for i in range(60)]
    copies = alerts.copied_to_blocks(_events(spark, rows)).groupBy("log_id").count()
    assert copies.agg(F.min("count"), F.max("count"), F.count("*")).first()[0:3] == (1, 2, 60)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_minutes_are_settled_before_events_are_collected(spark):
    rows = [(i, "m1", str(i), "coupon", None, T0 + i * 1000) for i in range(4)]
    assert "max_by" not in _plan(alerts.coupon_alerts(_events(spark, rows)))


@pytest.mark.parametrize("job", [alert_jobs.alert_processing_time, alert_jobs.coupon_abuse_rings])
def test_a_line_delivered_twice_counts_once(spark, tmp_path, job):
    body = '{{"type": "event", "mid": "m1", "uid": "{}", "evid": "coupon", "itemid": 7}}'
    lines = spark.createDataFrame([(i, body.format(i)) for i in range(4)], "log_id bigint, body string").select(
        "log_id", F.timestamp_millis(F.lit(T0)).alias("received_at"), F.timestamp_millis(F.lit(T0)).alias("landed_at"), "body")
    lines.write.parquet(f"{tmp_path}/once/app_log.parquet")
    lines.union(lines).write.parquet(f"{tmp_path}/twice/app_log.parquet")
    once, twice = (sorted(map(str, job(spark, f"{tmp_path}/{name}").collect())) for name in ("once", "twice"))
    assert once and once == twice
