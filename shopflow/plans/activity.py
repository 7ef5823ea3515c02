"""Jobs over the app log: typed launches and events, rejects and device activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.timecols import epoch_ms, utc_date_of_ms
from shopflow.operators import activity, logs
from shopflow.plans import defaults, inputs
from shopflow.plans.sqlparts import DAU, USABLE_LOGS, with_


# ---------------------------------------------------------------- typed logs

def startup_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable launch lines as a typed table, one row per log_id."""
    return logs.startup_logs(inputs.app_log(spark, base_dir))


STARTUP_LOG_PARSE_SQL = with_(USABLE_LOGS) + """
SELECT log_id, mid, uid, os, appid, area, ch, vs, ts, log_date, log_hour FROM startups
"""


def event_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable event lines as a typed table, one row per log_id."""
    return logs.event_logs(inputs.app_log(spark, base_dir))


EVENT_LOG_PARSE_SQL = with_(USABLE_LOGS) + """
SELECT log_id, type, mid, uid, os, appid, area, evid, pgid, npgid, itemid, ts, log_date, log_hour
FROM events
"""


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable lines with their route, one row per log_id (batch form of the collector)."""
    return logs.collected_logs(inputs.app_log(spark, base_dir))


LOG_COLLECT_SQL = with_(USABLE_LOGS) + """
SELECT log_id, topic, mid, uid, ts, log_date FROM usable
"""


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable collected lines, each once, with the reason."""
    return logs.log_rejects(inputs.app_log(spark, base_dir))


LOG_REJECTS_SQL = with_(USABLE_LOGS) + """
SELECT log_id, received_at, reason, body FROM checked WHERE reason IS NOT NULL
"""


def late_log_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: usable logs, those landing over ten minutes late, and the worst delay."""
    return logs.late_log_counts(inputs.app_log(spark, base_dir))


LATE_LOG_COUNTS_SQL = with_(USABLE_LOGS) + """
SELECT log_date, count(*) AS logs,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(received_at) > 600000000) AS late_logs,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(received_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM usable GROUP BY log_date
"""


# ------------------------------------------------------ daily active devices

def dau_backfill(spark: SparkSession, base_dir: str, start_date: str = defaults.BACKFILL_START,
                 end_date: str = defaults.BACKFILL_END) -> DataFrame:
    """DAU rows of the days in [start_date, end_date], recomputed from the whole log.

    Only the range's receive days are scanned; ``streaming.sinks`` writes the
    result over just those log_date partitions.
    """
    return inputs.dau(spark, base_dir, start_date, end_date)


DAU_BACKFILL_SQL = with_(USABLE_LOGS, DAU) + f"""
SELECT * FROM dau
WHERE log_date BETWEEN DATE '{defaults.BACKFILL_START}' AND DATE '{defaults.BACKFILL_END}'
"""


def _split_at_cutoff(spark, base_dir, cutoff):
    log = inputs.app_log(spark, base_dir)
    # The cutoff is a UTC wall-clock instant, whatever the session's zone.
    has_zone = cutoff.rstrip().endswith("Z") or "+" in cutoff[10:] or cutoff.count("-") > 2
    bound = F.lit(cutoff if has_zone else cutoff + "+00:00").cast("timestamp")
    seen = activity.seen_devices(logs.startup_logs(log.where(F.col("landed_at") <= bound), dedup=False))
    batch = logs.startup_logs(log.where(F.col("landed_at") > bound), dedup=False)
    return seen, batch


def dau_incremental_load(spark: SparkSession, base_dir: str,
                         cutoff: str = defaults.LOAD_CUTOFF) -> DataFrame:
    """DAU rows a batch of launches landed after ``cutoff`` adds to the table."""
    seen, batch = _split_at_cutoff(spark, base_dir, cutoff)
    return activity.dau_incremental(batch, seen)


_CUTOFF_SQL = f"""
seen AS (SELECT DISTINCT log_date, mid FROM startups WHERE landed_at <= TIMESTAMPTZ '{defaults.LOAD_CUTOFF}+00'),
batch AS (SELECT * FROM startups WHERE landed_at > TIMESTAMPTZ '{defaults.LOAD_CUTOFF}+00'),
fresh AS (
    SELECT b.* FROM batch b
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = b.log_date AND s.mid = b.mid)
),
loaded AS (
    SELECT log_date, mid, uid, os, appid, area, ch, vs, ts, log_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) AS rn FROM fresh)
    WHERE rn = 1
)
"""

DAU_INCREMENTAL_LOAD_SQL = with_(USABLE_LOGS, _CUTOFF_SQL) + "SELECT * FROM loaded"


def dedup_counts(spark: SparkSession, base_dir: str, cutoff: str = defaults.LOAD_CUTOFF) -> DataFrame:
    """Launches of the batch after ``cutoff``: all, not seen before, and loaded."""
    seen, batch = _split_at_cutoff(spark, base_dir, cutoff)
    return activity.dedup_counts(batch, seen)


DEDUP_COUNTS_SQL = with_(USABLE_LOGS, _CUTOFF_SQL) + """
SELECT (SELECT count(*) FROM batch) AS before,
       (SELECT count(*) FROM fresh) AS after_seen,
       (SELECT count(*) FROM loaded) AS after
"""


def new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the DAU table: devices seen for the first time ever."""
    # A device's first DAU day is its first launch day, so the launches
    # themselves serve: no per-device-day row needs to be built first.
    return activity.new_devices(inputs.startups(spark, base_dir))


NEW_DEVICES_SQL = with_(USABLE_LOGS, DAU) + """
SELECT d.log_date, count(f.mid) AS new_devices
FROM (SELECT DISTINCT log_date FROM dau) d
LEFT JOIN (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid) f ON f.first_day = d.log_date
GROUP BY d.log_date
"""


def new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day with launches: accounts launching for the first time ever."""
    return activity.new_users(inputs.startups(spark, base_dir))


NEW_USERS_SQL = with_(USABLE_LOGS) + """
SELECT d.log_date, count(f.uid) AS new_users
FROM (SELECT DISTINCT log_date FROM startups) d
LEFT JOIN (SELECT uid, min(log_date) AS first_day FROM startups WHERE uid IS NOT NULL GROUP BY uid) f
       ON f.first_day = d.log_date
GROUP BY d.log_date
"""


def launch_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per day before removing repeat launches of a device."""
    return activity.launch_count(inputs.startups(spark, base_dir))


LAUNCH_COUNT_SQL = with_(USABLE_LOGS) + """
SELECT log_date, count(*) AS launches FROM startups GROUP BY log_date
"""


def hourly_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices launching in each (day, hour)."""
    return activity.hourly_active(inputs.startups(spark, base_dir))


HOURLY_ACTIVE_SQL = with_(USABLE_LOGS) + """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM startups GROUP BY log_date, log_hour
"""


def approx_dau_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per day from fixed-size sketches."""
    return activity.approx_dau_daily(inputs.startups(spark, base_dir))


def approx_hourly_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per (day, hour) from mergeable sketches."""
    return activity.approx_hourly_active(inputs.startups(spark, base_dir))


DAU_STREAM_SQL = with_(USABLE_LOGS, DAU) + "SELECT * FROM dau"


def log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stamped JSON line of every usable log, as the daily archive keeps it."""
    usable = logs.usable_logs(inputs.app_log(spark, base_dir))
    return logs.stamped_messages(usable).select("log_id", "log_date", "topic", "value").distinct()


def log_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable lines per receive day and reason, for data-quality monitoring."""
    rejects = logs.log_rejects(inputs.app_log(spark, base_dir))
    day = utc_date_of_ms(epoch_ms(F.col("received_at")))
    return rejects.groupBy(day.alias("received_date"), "reason").agg(F.count("*").alias("lines"))


LOG_REJECT_COUNTS_SQL = with_(USABLE_LOGS) + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received_date,
       reason, count(*) AS lines
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new devices come back on every later day."""
    return activity.device_retention(activity.seen_devices(inputs.startups(spark, base_dir)))


DEVICE_RETENTION_SQL = with_(USABLE_LOGS, DAU) + """
, firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid),
cohorts AS (SELECT first_date, count(*) AS cohort FROM firsts GROUP BY first_date)
SELECT first_date, CAST(log_date - first_date AS INTEGER) AS day_no, count(*) AS devices,
       floor(count(*) * 1000 / any_value(cohort) + 0.5) / 10 AS pct
FROM dau JOIN firsts USING (mid) JOIN cohorts USING (first_date)
GROUP BY first_date, log_date
"""


def device_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's day: launches, events of each kind and distinct accounts."""
    return activity.device_daily_profile(logs.usable_logs(inputs.app_log(spark, base_dir)))


DEVICE_DAILY_PROFILE_SQL = with_(USABLE_LOGS) + """
SELECT log_date, mid, count(*) FILTER (topic = 'startup') AS launches,
       count(*) FILTER (topic = 'event' AND evid = 'clickItem') AS click_item,
       count(*) FILTER (topic = 'event' AND evid = 'coupon') AS coupon,
       count(*) FILTER (topic = 'event' AND evid = 'addCart') AS add_cart,
       count(*) FILTER (topic = 'event' AND evid = 'addFavor') AS add_favor,
       count(*) FILTER (topic = 'event' AND evid = 'addComment') AS add_comment,
       count(*) FILTER (topic = 'event' AND coalesce(evid, '') NOT IN
                        ('clickItem', 'coupon', 'addCart', 'addFavor', 'addComment')) AS other_events,
       count(DISTINCT uid) AS accounts
FROM usable GROUP BY log_date, mid
"""
