"""Shared inputs of the jobs: landed tables and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.timecols import day_bounds
from shopflow.operators import activity, cdc, logs, orders, users
from shopflow.sources.tables import read_table, spread

APP_LOG_COLUMNS = ("log_id", "received_at", "landed_at", "body")


def app_log(spark: SparkSession, base_dir: str, first_day: str | None = None,
            last_day: str | None = None) -> DataFrame:
    """The landed app log, optionally limited to receive days [first_day, last_day].

    The day limits are written on ``received_at`` so Parquet skips row
    groups outside them.
    """
    df = read_table(spark, base_dir, "app_log").select(*APP_LOG_COLUMNS)
    if first_day is not None:
        df = df.where(F.col("received_at") >= day_bounds(first_day)[0])
    if last_day is not None:
        df = df.where(F.col("received_at") < day_bounds(last_day)[1])
    return spread(df)


def startups(spark, base_dir, first_day=None, last_day=None, dedup=False) -> DataFrame:
    return logs.startup_logs(app_log(spark, base_dir, first_day, last_day), dedup=dedup)


def events(spark, base_dir, first_day=None, last_day=None, dedup=True) -> DataFrame:
    return logs.event_logs(app_log(spark, base_dir, first_day, last_day), dedup=dedup)


def dau(spark, base_dir, first_day=None, last_day=None) -> DataFrame:
    """DAU rows for receive days in [first_day, last_day] (all days when unset)."""
    return activity.daily_first_launch(startups(spark, base_dir, first_day, last_day))


def dau_hours(spark, base_dir, first_day=None, last_day=None) -> DataFrame:
    """(log_date, mid, ts, log_hour) of the DAU rows: all a dashboard figure needs."""
    return activity.daily_first_hours(startups(spark, base_dir, first_day, last_day))


def changes(spark: SparkSession, base_dir: str, dedup: bool = True) -> DataFrame:
    cols = ("seq", "arrival_ts", "execute_ts", "table_name", "entry_type", "event_type", "rows")
    return cdc.row_changes(spread(read_table(spark, base_dir, "db_changelog").select(*cols)), dedup=dedup)


def topic(spark, base_dir, name: str, dedup: bool = True) -> DataFrame:
    """Row changes of one topic.

    Readers that keep one row per key, or drop copies after picking their
    columns, leave ``dedup`` off: whole row images then stay out of shuffles.
    """
    return cdc.topic_rows(changes(spark, base_dir, dedup), name)


def order_table(spark, base_dir) -> DataFrame:
    return orders.order_table(topic(spark, base_dir, "order", dedup=False))


def user_versions(spark, base_dir) -> DataFrame:
    return users.user_versions(topic(spark, base_dir, "user", dedup=False)).distinct()
