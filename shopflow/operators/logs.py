"""Collected app logs: stamp, validate, route and type them.

A collected line is usable when its body is one JSON object with a
non-empty ``type`` and a non-empty ``mid``.  The collector's receive time
is the log's event time and replaces any client clock.  Lines whose
``type`` is exactly ``startup`` go to the startup stream; every other type
goes to the event stream.  Unusable lines are kept with a reason.

Redelivered copies are exact copies sharing a ``log_id``.  Operators that
promise one row per line drop them with a hash ``distinct`` on their narrow
output columns (the log_id is among them); the others are insensitive to
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.jsonbody import non_empty, parse_body
from shopflow.functions.timecols import epoch_ms, local_date_hour

STARTUP = "startup"
EVENT = "event"

STARTUP_COLUMNS = ("log_id", "mid", "uid", "os", "appid", "area", "ch", "vs",
                   "ts", "log_date", "log_hour")
EVENT_COLUMNS = ("log_id", "type", "mid", "uid", "os", "appid", "area", "evid",
                 "pgid", "npgid", "itemid", "ts", "log_date", "log_hour")


def reject_reason(parsed: Column) -> Column:
    """Why a line cannot be used, or NULL when it can."""
    return (F.when(parsed.isNull(), F.lit("bad_json"))
            .when(~non_empty(parsed["type"]), F.lit("no_type"))
            .when(~non_empty(parsed["mid"]), F.lit("no_mid")))


def stamp_logs(app_log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse and stamp every collected line (narrow; no shuffle).

    Adds the parsed body ``f``, ``reason`` (NULL when usable), ``topic``,
    ``ts`` (receive time in epoch ms), and ``log_date`` and ``log_hour`` on
    the wall clock of ``tz`` (UTC by default).
    """
    # The parse is produced by a one-element explode so that it runs once
    # per line: filters on its fields cannot be pushed beneath the generator,
    # where the optimizer would inline the parse into every predicate.
    parsed = F.explode(F.array(parse_body(F.col("body"))))
    ts = epoch_ms(F.col("received_at"))
    return (app_log
            .select("log_id", "received_at", "landed_at", "body",
                    parsed.alias("f"))
            .withColumn("reason", reject_reason(F.col("f")))
            .withColumn("topic", F.when(F.col("f.type") == F.lit(STARTUP), F.lit(STARTUP))
                        .otherwise(F.lit(EVENT)))
            .withColumn("ts", ts)
            .withColumn("log_date", local_date_hour(F.col("ts"), tz)[0])
            .withColumn("log_hour", local_date_hour(F.col("ts"), tz)[1]))


def usable_logs(app_log: DataFrame) -> DataFrame:
    """Stamped usable lines, copies not yet removed."""
    return stamp_logs(app_log).where(F.col("reason").isNull())


def collected_logs(app_log: DataFrame, dedup: bool = True) -> DataFrame:
    """Usable lines with their route: log_id, topic, mid, uid, ts, log_date."""
    out = usable_logs(app_log).select(
        "log_id", "topic", F.col("f.mid").alias("mid"), F.col("f.uid").alias("uid"),
        "ts", "log_date")
    return out.distinct() if dedup else out


def log_rejects(app_log: DataFrame, dedup: bool = True) -> DataFrame:
    """Unusable lines, one row per log_id: log_id, received_at, reason, body."""
    out = (stamp_logs(app_log).where(F.col("reason").isNotNull())
           .select("log_id", "received_at", "reason", "body"))
    return out.distinct() if dedup else out


def startup_logs(app_log: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed launch rows (topic 'startup'), one per log_id when ``dedup``."""
    out = (usable_logs(app_log).where(F.col("topic") == F.lit(STARTUP))
           .select("log_id", *[F.col(f"f.{c}").alias(c) for c in STARTUP_COLUMNS[1:8]],
                   "ts", "log_date", "log_hour"))
    return out.distinct() if dedup else out


def event_logs(app_log: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed event rows (every usable type but 'startup'), one per log_id when ``dedup``."""
    out = (usable_logs(app_log).where(F.col("topic") == F.lit(EVENT))
           .select("log_id", *[F.col(f"f.{c}").alias(c) for c in EVENT_COLUMNS[1:11]],
                   "ts", "log_date", "log_hour"))
    return out.distinct() if dedup else out


def stamped_messages(usable: DataFrame) -> DataFrame:
    """Usable stamped lines as the JSON the topics and the archive carry.

    The client ``ts`` is replaced by the receive time; all other keys,
    unknown ones included, pass through with their values as they are.  Of a
    repeated key the last value counts.  A line that repeats a key inside a
    nested object keeps its text, and the stamp is its last key.
    """
    entries = F.map_entries(F.from_json(F.col("body"), "map<string,variant>"))
    stamp = F.struct(F.lit("ts").alias("key"), F.parse_json(F.col("ts").cast("string")).alias("value"))

    def stamped(found: Column) -> Column:
        last = F.filter(found, lambda e, i: (e["key"] != F.lit("ts")) & ~F.exists(
            F.slice(found, i + 2, F.size(found)), lambda later: later["key"] == e["key"]))
        return F.to_json(F.map_from_entries(F.concat(last, F.array(stamp))))

    as_sent = F.concat(F.regexp_replace(F.col("body"), r"\}\s*$", ',"ts":'), F.col("ts").cast("string"), F.lit("}"))
    # As the argument of a function the entries are parsed once per line, not once per key.
    value = F.coalesce(F.transform(F.array(entries), stamped)[0], as_sent)
    return usable.select("log_id", "topic", "log_date", "ts", value.alias("value"))


def late_log_counts(app_log: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per log_date: usable logs, those landing over ``late_after_s`` after receipt, and the worst delay."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("received_at")
    per_line = (usable_logs(app_log)
                .select("log_id", "log_date", delay_us.alias("delay_us"))
                .distinct())
    return (per_line.groupBy("log_date").agg(
        F.count("*").alias("logs"),
        F.count_if(F.col("delay_us") > late_after_s * 1_000_000).alias("late_logs"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_s")))
