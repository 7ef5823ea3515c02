"""Alert jobs: device window profiles, qualifying windows and throttled alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.timecols import utc_date_of_ms
from shopflow.operators import alerts, logs, rings
from shopflow.plans import defaults, inputs
from shopflow.plans.sqlparts import USABLE_LOGS, with_

MIN = defaults.MIN_ACCOUNTS


def device_window_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device's events profiled per five-minute window sliding by five seconds."""
    return alerts.device_window_profile(inputs.events(spark, base_dir, dedup=False))


def coupon_alert_windows(spark: SparkSession, base_dir: str, min_accounts: int = MIN) -> DataFrame:
    """Device windows meeting the coupon-abuse rule, before throttling."""
    return alerts.coupon_alert_windows_fast(inputs.events(spark, base_dir, dedup=False), min_accounts)


def coupon_alert_stream(spark: SparkSession, base_dir: str, min_accounts: int = MIN) -> DataFrame:
    """Throttled coupon alerts, one per device and minute (batch form)."""
    return alerts.coupon_alerts(inputs.events(spark, base_dir, dedup=False), min_accounts)


def alert_processing_time(spark: SparkSession, base_dir: str, min_accounts: int = MIN) -> DataFrame:
    """Coupon alerts over windows of arrival time (when lines landed), not event time.

    This mirrors a micro-batch job that windows whatever arrived in the
    last five minutes: late lines count when they land.
    """
    usable = logs.usable_logs(inputs.app_log(spark, base_dir))
    events = (usable.where(F.col("topic") == F.lit(logs.EVENT))
              .select("log_id", F.col("f.mid").alias("mid"), F.col("f.uid").alias("uid"),
                      F.col("f.evid").alias("evid"), F.col("f.itemid").alias("itemid"),
                      F.unix_millis("landed_at").alias("arrival_ms")))
    return alerts.coupon_alerts(events, min_accounts, time_col="arrival_ms")


_PROFILE_OF = """
win AS (SELECT e.*, (e.ts // 5000) * 5000 - k * 5000 AS ws FROM {source} e, range(60) r(k)),
prof AS (
    SELECT ws, mid,
        coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
        coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
        list(evid ORDER BY ts, log_id) AS events,
        coalesce(bool_or(evid = 'clickItem'), false) AS clicked
    FROM win GROUP BY ws, mid
),
profile AS (
    SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 300000) * 1000) AS window_end,
           mid, uids, item_ids, events, clicked, ws
    FROM prof
)
"""

_PROFILE = _PROFILE_OF.format(source="events")

DEVICE_WINDOW_PROFILE_SQL = with_(USABLE_LOGS, _PROFILE) + """
SELECT window_start, window_end, mid, uids, item_ids, events, clicked FROM profile
"""

COUPON_ALERT_WINDOWS_SQL = with_(USABLE_LOGS, _PROFILE) + f"""
SELECT window_start, window_end, mid, uids, item_ids, events, clicked FROM profile
WHERE len(uids) >= {MIN} AND NOT clicked
"""

COUPON_ALERT_STREAM_SQL = with_(USABLE_LOGS, _PROFILE) + f"""
SELECT mid || '_' || CAST(minute AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT *, (ws + 300000 - 1) // 60000 AS minute, ws + 300000 - 1 AS ts,
           row_number() OVER (PARTITION BY mid, (ws + 300000 - 1) // 60000 ORDER BY ws DESC) AS rn
    FROM profile WHERE len(uids) >= {MIN} AND NOT clicked)
WHERE rn = 1
"""


_ARRIVALS = """
arrivals AS (SELECT * REPLACE (epoch_us(landed_at) // 1000 AS ts) FROM events)
"""

ALERT_PROCESSING_TIME_SQL = with_(USABLE_LOGS, _ARRIVALS, _PROFILE_OF.format(source="arrivals")) + f"""
SELECT mid || '_' || CAST(minute AS VARCHAR) AS alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT *, (ws + 300000 - 1) // 60000 AS minute, ws + 300000 - 1 AS ts,
           row_number() OVER (PARTITION BY mid, (ws + 300000 - 1) // 60000 ORDER BY ws DESC) AS rn
    FROM profile WHERE len(uids) >= {MIN} AND NOT clicked)
WHERE rn = 1
"""


def alert_daily_counts(spark: SparkSession, base_dir: str, min_accounts: int = MIN) -> DataFrame:
    """Per UTC day of the alert time: alerts raised, devices alerted and accounts involved."""
    raised = alerts.coupon_alerts(inputs.events(spark, base_dir, dedup=False), min_accounts)
    return (raised.select(utc_date_of_ms(F.col("ts")).alias("alert_date"), "alert_id", "mid",
                          F.explode("uids").alias("uid"))
            .groupBy("alert_date").agg(F.count_distinct("alert_id").alias("alerts"),
                                       F.count_distinct("mid").alias("devices"),
                                       F.count_distinct("uid").alias("accounts")))


ALERT_DAILY_COUNTS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS alert_date,
       count(DISTINCT alert_id) AS alerts, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM (SELECT alert_id, mid, ts, unnest(uids) AS uid FROM ({COUPON_ALERT_STREAM_SQL}))
GROUP BY 1
"""


def coupon_abuse_rings(spark: SparkSession, base_dir: str, min_accounts: int = MIN) -> DataFrame:
    """Accounts of coupon alerts grouped into rings connected by shared devices."""
    return rings.abuse_rings(coupon_alert_stream(spark, base_dir, min_accounts))
