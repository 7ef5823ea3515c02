"""Device and account activity from launch logs.

The daily-active-device (DAU) table holds one row per (log_date, mid): that
day's earliest launch, ties to the smallest log_id.  It is computed with a
grouped ``min`` over a struct ordered by (ts, log_id), so each map task
folds its share of a busy device to one row before the shuffle, copies of
a line collapse for free, and the same operator runs on a stream in update
mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.functions.shares import share_percent
from shopflow.functions.timecols import utc_hour_of_ms

DAU_COLUMNS = ("log_date", "mid", "uid", "os", "appid", "area", "ch", "vs", "ts", "log_hour")
_PAYLOAD = ("uid", "os", "appid", "area", "ch", "vs", "log_hour")


def daily_first_launch(startups: DataFrame, keep_log_id: bool = False) -> DataFrame:
    """The DAU rows of a set of launches: earliest per (log_date, mid).

    ``keep_log_id`` adds the winning line's log_id, which an upserting sink
    needs to break ties between batches.
    """
    first = F.min(F.struct("ts", "log_id", *_PAYLOAD)).alias("first")
    extra = [F.col("first.log_id").alias("log_id")] if keep_log_id else []
    return (startups.groupBy("log_date", "mid").agg(first)
            .select("log_date", "mid", *[F.col(f"first.{c}").alias(c) for c in _PAYLOAD[:-1]],
                    F.col("first.ts").alias("ts"), F.col("first.log_hour").alias("log_hour"), *extra))


def daily_first_hours(startups: DataFrame) -> DataFrame:
    """(log_date, mid, ts, log_hour) of each DAU row, without the rest of the launch.

    Dashboard figures only need the hour of a device's first launch; the
    earliest ts fixes it whatever the tie-break, so a hash ``min`` on one
    long replaces the struct ordering and nothing else crosses the shuffle.
    """
    return (startups.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
            .withColumn("log_hour", utc_hour_of_ms(F.col("ts"))))


def seen_devices(startups: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs of a set of launches."""
    return startups.select("log_date", "mid").distinct()


def dau_incremental(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """DAU rows of a new batch for devices not yet recorded that day.

    The batch is folded to one launch per device and day first, so a device
    that sends much of the traffic is one row of the join.
    """
    return daily_first_launch(batch).join(seen, ["log_date", "mid"], "left_anti")


def dedup_counts(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches of a batch (one per log_id) before and after each dedup step."""
    launches = (batch.select("log_id", "log_date", "mid").distinct()
                .groupBy("log_date", "mid").agg(F.count("*").alias("n")))
    flagged = launches.join(seen.withColumn("_seen", F.lit(True)), ["log_date", "mid"], "left")
    fresh = F.col("_seen").isNull()
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(fresh, F.col("n"))), F.lit(0)).alias("after_seen"),
        F.count_if(fresh).alias("after"))


def first_seen_per_day(keyed: DataFrame, key: str, days: DataFrame) -> DataFrame:
    """Per day in ``days``: keys whose smallest log_date it is (0 possible)."""
    firsts = (keyed.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min("log_date").alias("log_date"))
              .groupBy("log_date").agg(F.count("*").alias("n")))
    return (days.join(firsts, "log_date", "left")
            .select("log_date", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def new_devices(dau: DataFrame) -> DataFrame:
    """Per log_date of the DAU table: devices seen for the first time ever."""
    days = dau.select("log_date").distinct()
    return (first_seen_per_day(dau.select("log_date", "mid"), "mid", days)
            .withColumnRenamed("n", "new_devices"))


def new_users(startups: DataFrame) -> DataFrame:
    """Per log_date with any launch: accounts launching for the first time ever."""
    days = startups.select("log_date").distinct()
    return (first_seen_per_day(startups.select("log_date", "uid"), "uid", days)
            .withColumnRenamed("n", "new_users"))


def launch_count(startups: DataFrame) -> DataFrame:
    """Launches per log_date, each log_id once."""
    return startups.groupBy("log_date").agg(F.count_distinct("log_id").alias("launches"))


def hourly_active(startups: DataFrame) -> DataFrame:
    """Distinct devices launching per (log_date, log_hour)."""
    return startups.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices"))


def device_retention(seen: DataFrame) -> DataFrame:
    """How many of each day's new devices are active again ``day_no`` days later.

    ``seen`` holds each (log_date, mid) once, so a device has at most one row per
    day and a window over it stays short.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    returned = (seen.withColumn("first_date", first)
                .groupBy("first_date", F.date_diff("log_date", "first_date").alias("day_no"))
                .agg(F.count("*").alias("devices")))
    # Every new device is active on day 0, so that row holds the cohort's size.
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return returned.withColumn("pct", share_percent(F.col("devices"), cohort))


# Column of a device's day -> the event it counts.
COUNTED_EVENTS = {"click_item": "clickItem", "coupon": "coupon", "add_cart": "addCart",
                  "add_favor": "addFavor", "add_comment": "addComment"}


def device_daily_profile(usable: DataFrame) -> DataFrame:
    """Per (log_date, mid): launches, events by kind and distinct accounts.

    ``usable`` holds stamped usable lines; redelivered copies count once.
    """
    lines = usable.select("log_id", "log_date", F.col("f.mid").alias("mid"), F.col("f.uid").alias("uid"),
                          F.when(F.col("topic") == F.lit("startup"), F.lit("launch"))
                          .when(F.col("f.evid").isin(*COUNTED_EVENTS.values()), F.col("f.evid"))
                          .otherwise(F.lit("other")).alias("kind")).distinct()
    kinds = {"launches": "launch", **COUNTED_EVENTS, "other_events": "other"}
    return lines.groupBy("log_date", "mid").agg(
        *[F.count_if(F.col("kind") == F.lit(kind)).alias(name) for name, kind in kinds.items()],
        F.count_distinct("uid").alias("accounts"))


# Nominal entries of the theta sketches: exact below 16384 distinct values,
# about 0.8% relative standard error above.
SKETCH_LG_NOMINAL = 14


def approx_dau_daily(startups: DataFrame, lg_nominal: int = SKETCH_LG_NOMINAL) -> DataFrame:
    """Estimated distinct devices per log_date from fixed-size theta sketches.

    An estimate never exceeds the day's launches, of which there is at least
    one per device.
    """
    launches = launch_count(startups)
    return (startups.groupBy("log_date")
            .agg(F.theta_sketch_agg("mid", lg_nominal).alias("sketch"))
            .join(launches, "log_date")
            .select("log_date", F.least(F.theta_sketch_estimate("sketch").cast("bigint"), "launches").alias("devices_est")))


def hourly_device_sketches(startups: DataFrame, lg_nominal: int = SKETCH_LG_NOMINAL) -> DataFrame:
    """One mergeable theta sketch of devices per (log_date, log_hour).

    Sketches of several hours merge with ``theta_union_agg`` into the
    distinct devices of a longer period without rereading the logs.
    """
    return (startups.groupBy("log_date", "log_hour")
            .agg(F.theta_sketch_agg("mid", lg_nominal).alias("sketch")))


def approx_hourly_active(startups: DataFrame, lg_nominal: int = SKETCH_LG_NOMINAL) -> DataFrame:
    return (hourly_device_sketches(startups, lg_nominal)
            .select("log_date", "log_hour",
                    F.theta_sketch_estimate("sketch").cast("bigint").alias("devices_est")))
