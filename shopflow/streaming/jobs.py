"""The live jobs: log collection, DAU, alerts, change routing, orders and users.

Each ``start_*`` function wires one streaming query: a streaming source,
the same operators the batch jobs use, and a ``foreachBatch`` writer into
keyed tables (see ``sinks``).  ``trigger`` is a processing-time interval
such as "5 seconds", or None to process what is available and stop, which
is how backfills and tests replay landed data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import activity, alerts, cdc, logs, orders, users
from shopflow.sources.schemas import APP_LOG_DDL, DB_CHANGELOG_DDL
from shopflow.sources.streams import read_table_stream
from shopflow.sources.tables import spread
from shopflow.functions.timecols import utc_date_of_ms
from shopflow.streaming.sinks import DELETED_COL, AdditiveHourlyTable, KeyedTable, is_directory


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# Files taken per micro-batch when reading landed folders (None: all new files).
MAX_FILES_PER_TRIGGER: int | None = None


def app_log_stream(spark: SparkSession, landed: str | DataFrame) -> DataFrame:
    """The landed log lines: a folder to watch, or any stream with the columns of ``APP_LOG_DDL``."""
    if isinstance(landed, DataFrame):
        return landed
    return read_table_stream(spark, source_path(spark, landed), _schema(spark, APP_LOG_DDL),
                             MAX_FILES_PER_TRIGGER)


def source_path(spark: SparkSession, landed: str) -> str:
    """A path the file source can watch: the folder itself, or a glob naming one file."""
    if is_directory(spark, landed):
        return landed
    return landed[:-1] + "[" + landed[-1] + "]"


def _start(df: DataFrame, checkpoint: str, fn, trigger: str | None,
           output_mode: str = "append", partitions: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query.

    ``partitions`` fixes the query's shuffle and state partition count; a
    stateful query keeps the count of its first start for its whole life,
    and streaming shuffles are not coalesced at run time, so it should match
    the stream's size rather than a session-wide default.  The query copies
    the session's settings when it starts, so the session is left as it was.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        writer = (df.writeStream.outputMode(output_mode)
                  .option("checkpointLocation", checkpoint).foreachBatch(fn))
        writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_preview(df: DataFrame, rows: int = 10, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch of a stream (a console sink)."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _persisted(fn):
    """Run a foreachBatch body on a persisted batch, since it feeds several writes.

    A batch read from a few large files is spread over the cores first.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


# ----------------------------------------------------------- log collection

@dataclass
class LogTables:
    collected: KeyedTable
    rejects: KeyedTable
    topics: KeyedTable
    archive_path: str


def log_tables(spark: SparkSession, root: str) -> LogTables:
    return LogTables(
        collected=KeyedTable(f"{root}/collected", ("log_id",), ("ts",), _schema(
            spark, "log_id BIGINT, topic STRING, mid STRING, uid STRING, ts BIGINT, log_date DATE"),
            partition_by=("log_date",)),
        rejects=KeyedTable(f"{root}/log_rejects", ("log_id",), ("received_at",), _schema(
            spark, "log_id BIGINT, received_at TIMESTAMP, reason STRING, body STRING")),
        topics=KeyedTable(f"{root}/topics", ("log_id",), ("ts",), _schema(
            spark, "log_id BIGINT, topic STRING, ts BIGINT, value STRING"), partition_by=("topic",)),
        archive_path=f"{root}/archive")


def start_log_collect(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                      trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Stamp, validate, archive and route collected lines.

    Lines may land in any order and however late.  The keyed outputs fold
    copies of a line (same log_id); the archive leaves out lines that an
    earlier batch has archived.
    """
    tables = log_tables(spark, root)
    stream = (app_log_stream(spark, landed)
              # Per-batch line counts appear in the query's progress reports.
              .observe("collected", F.count(F.lit(1)).alias("lines"),
                       F.count_if(F.col("body").isNull()).alias("null_bodies")))

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = logs.stamp_logs(batch)
        usable = stamped.where(F.col("reason").isNull())
        tables.collected.write_batch(usable.select(
            "log_id", "topic", F.col("f.mid").alias("mid"), F.col("f.uid").alias("uid"), "ts", "log_date"),
            batch_id)
        tables.topics.write_batch(logs.stamped_messages(usable), batch_id)
        # The archive takes the messages as written, so they are made once.
        messages = (spark.read.schema(tables.topics.schema).parquet(tables.topics.batch_path(batch_id))
                    .select("log_id", utc_date_of_ms(F.col("ts")).alias("log_date"), "value"))
        # Copies of a line have its date, so only the batch's own days can hold them.
        days = [r[0] for r in messages.select("log_date").distinct().collect()]
        archived = (tables.collected.raw(spark, before_batch=batch_id)
                    .where(F.col("log_date").isin(days)).select("log_id"))
        (messages.dropDuplicates(["log_id"]).join(archived, "log_id", "left_anti")
         .select("log_date", "value").write.mode("overwrite").partitionBy("log_date")
         .text(f"{tables.archive_path}/batch_id={batch_id}"))
        tables.rejects.write_batch(stamped.where(F.col("reason").isNotNull())
                                   .select("log_id", "received_at", "reason", "body"), batch_id)

    return _start(stream, checkpoint, _persisted(write), trigger, partitions=partitions)


# ------------------------------------------------------ daily active devices

def dau_table(spark: SparkSession, root: str) -> KeyedTable:
    """The DAU table: per (log_date, mid) the launch with the smallest (ts, log_id)."""
    return KeyedTable(f"{root}/dau", ("log_date", "mid"), ("ts", "log_id"), _schema(
        spark, "log_date DATE, mid STRING, uid STRING, os STRING, appid STRING, area STRING, "
               "ch STRING, vs STRING, ts BIGINT, log_hour STRING, log_id BIGINT"),
        keep="min", partition_by=("log_date",))


def start_dau(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
              trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Maintain the DAU table from the log stream.

    Each micro-batch folds its launches to the earliest per (log_date, mid)
    and upserts them; the table keeps the earliest version of each key, so a
    late, earlier launch replaces the stored row and no streaming state
    grows with the number of devices.
    """
    table = dau_table(spark, root)
    stream = (app_log_stream(spark, landed)
              .observe("dau_input", F.count(F.lit(1)).alias("lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        startups = logs.startup_logs(spread(batch), dedup=False)
        table.write_batch(activity.daily_first_launch(startups, keep_log_id=True), batch_id)

    return _start(stream, checkpoint, write, trigger, partitions=partitions)


# ------------------------------------------------------------------ alerts

def alert_tables(spark: SparkSession, root: str) -> tuple[str, KeyedTable]:
    """(folder of stored slim events, alert index keyed by alert_id)."""
    index = KeyedTable(f"{root}/alerts", ("alert_id",), (), _schema(
        spark, "alert_id STRING, mid STRING, uids ARRAY<STRING>, item_ids ARRAY<STRING>, "
               "events ARRAY<STRING>, ts BIGINT"))
    return f"{root}/events", index


def start_coupon_alerts(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                        min_accounts: int = 4, trigger: str | None = "5 seconds",
                        partitions: int | None = None) -> StreamingQuery:
    """Coupon-abuse alerts, upserted by alert id as windows change.

    No streaming state is kept.  Each micro-batch stores its events (six
    columns, partitioned by day), finds the (device, minute) keys that could
    qualify among those whose windows its events fall in, rebuilds their
    windows from the stored events of the surrounding minutes, and upserts
    those minutes' alerts; a stored alert whose minute has no qualifying window
    any more (for example after a late click) is deleted from the index.  Late lines are
    applied whenever they land, and copies of a line count once because
    window profiles hold sets.
    """
    events_path, index = alert_tables(spark, root)
    stream = app_log_stream(spark, landed)
    slim_cols = ("mid", "uid", "evid", "itemid", "log_id", "ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        slice_path = f"{events_path}/batch_id={batch_id}"
        (logs.event_logs(batch, dedup=False).select(*slim_cols)
         .withColumn("event_date", utc_date_of_ms(F.col("ts")))
         .write.mode("overwrite").partitionBy("event_date").parquet(slice_path))
        # Later steps read the written slice back instead of parsing the batch again.
        new = (spark.read.parquet(slice_path).select("mid", alerts.event_minute(F.col("ts")).alias("bucket"))
               .distinct().checkpoint())
        span = new.agg(F.min("bucket"), F.max("bucket")).first()
        if span[0] is None:
            return
        lo = (span[0] - alerts.SPAN_MINUTES) * 60_000
        hi = (span[1] + alerts.SPAN_MINUTES + 1) * 60_000
        stored = (spark.read.parquet(events_path)
                  .where((F.col("event_date") >= utc_date_of_ms(F.lit(lo)))
                         & (F.col("event_date") <= utc_date_of_ms(F.lit(hi)))
                         & (F.col("ts") >= lo) & (F.col("ts") < hi))
                  .select(*slim_cols))

        def touched(minutes: DataFrame) -> DataFrame:
            """The (mid, minute) keys whose windows hold events of this batch."""
            return (minutes.withColumn("bucket", F.explode(F.sequence(F.col("minute") - alerts.SPAN_MINUTES, F.col("minute"))))
                    .join(new, ["mid", "bucket"], "left_semi").select("mid", "minute").distinct())

        candidates = touched(alerts.candidate_minutes(stored, min_accounts)).checkpoint()
        needed = (stored.withColumn("bucket", alerts.event_minute(F.col("ts")))
                  .join(alerts.needed_minutes(candidates), ["mid", "bucket"], "left_semi").drop("bucket").checkpoint())
        fresh = alerts.minute_alerts(needed, candidates, min_accounts).withColumn(DELETED_COL, F.lit(False))
        if batch_id:
            fresh = fresh.checkpoint()
            known = (index.read(spark, before_batch=batch_id).where((F.col("ts") >= lo) & (F.col("ts") < hi))
                     .select("mid", alerts.event_minute(F.col("ts")).alias("minute")))
            gone = (touched(known).select(F.concat_ws("_", "mid", F.col("minute").cast("string")).alias("alert_id"), "mid")
                    .join(fresh.select("alert_id"), "alert_id", "left_anti").withColumn(DELETED_COL, F.lit(True)))
            fresh = fresh.unionByName(gone, allowMissingColumns=True)
        index.write_batch(fresh, batch_id)

    return _start(stream, checkpoint, lambda batch, batch_id: write(spread(batch), batch_id), trigger, partitions=partitions)


# ---------------------------------------------------------- change routing

def changelog_stream(spark: SparkSession, landed: str | DataFrame) -> DataFrame:
    """The landed change log: a folder to watch, or any stream with the columns of ``DB_CHANGELOG_DDL``."""
    if isinstance(landed, DataFrame):
        return landed
    return read_table_stream(spark, source_path(spark, landed), _schema(spark, DB_CHANGELOG_DDL),
                             MAX_FILES_PER_TRIGGER)


def changed_rows(spark: SparkSession, landed: str | DataFrame) -> DataFrame:
    """The changed rows of the change log; a stream that has them already, such as one of messages, stays as it is."""
    if isinstance(landed, DataFrame) and "pos" in landed.columns:
        return landed
    return cdc.row_changes(changelog_stream(spark, landed), dedup=False)


def route_tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable]:
    summary = KeyedTable(f"{root}/routed", ("seq", "pos"), (), _schema(
        spark, "seq BIGINT, pos INT, topic STRING, row_id STRING, n_cols INT"))
    messages = KeyedTable(f"{root}/messages", ("seq", "pos"), (), _schema(
        spark, "seq BIGINT, pos INT, topic STRING, key STRING, value STRING"), partition_by=("topic",))
    return summary, messages


def start_cdc_route(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                    trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Split the change log into order, order-line and user topics of JSON after-images."""
    summary, messages = route_tables(spark, root)
    routed = cdc.routed_changes(changed_rows(spark, landed))

    def write(batch: DataFrame, batch_id: int) -> None:
        summary.write_batch(cdc.route_summary(batch), batch_id)
        messages.write_batch(cdc.after_image_messages(batch), batch_id)

    return _start(routed, checkpoint, _persisted(write), trigger, partitions=partitions)


# ------------------------------------------------------------------ orders

def order_tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable, AdditiveHourlyTable]:
    table = KeyedTable(f"{root}/orders", ("id",), ("seq", "pos"), _schema(
        spark, "id STRING, user_id STRING, province_id STRING, order_status STRING, payment_way STRING, "
               "consignee_tel STRING, total_amount DECIMAL(16,2), create_time TIMESTAMP_NTZ, "
               "create_date DATE, create_hour STRING, seq BIGINT, pos INT"),
        partition_by=("create_date",))
    rejects = KeyedTable(f"{root}/order_rejects", ("seq", "pos"), (), _schema(
        spark, "seq BIGINT, pos INT, order_id STRING, reason STRING, raw_value STRING"))
    hourly = AdditiveHourlyTable(f"{root}/order_hourly")
    return table, rejects, hourly


def start_orders(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                 trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Masked, dated orders upserted by id, rejects kept, and live hourly revenue.

    Hourly revenue is kept as signed deltas: for the order ids of a batch,
    the latest stored row before the batch is taken out of its hour and the
    latest row after it is added to its hour.  A repeated order id therefore
    counts once, with its latest usable row.  Both lookups group only the
    rows of the batch's ids, so a batch never regroups the whole order
    table.
    """
    table, rejects, hourly = order_tables(spark, root)
    order_rows = cdc.topic_rows(changed_rows(spark, landed), "order")

    def contribution(rows: DataFrame, sign: int) -> DataFrame:
        amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(26,2)")
        return rows.select("create_date", "create_hour", F.lit(sign).cast("bigint").alias("d_orders"),
                           (amount * F.lit(sign)).cast("decimal(26,2)").alias("d_amount"),
                           (F.col("total_amount").isNotNull().cast("bigint") * sign).alias("d_priced"))

    def write(batch: DataFrame, batch_id: int) -> None:
        usable = orders.usable_orders(batch).drop("arrival_ts")
        rejects.write_batch(orders.order_rejects(batch), batch_id)
        ids = usable.select("id").distinct()
        before = table.read(spark, before_batch=batch_id, only=ids)
        table.write_batch(usable, batch_id)
        after = table.read(spark, before_batch=batch_id + 1, only=ids)
        deltas = (contribution(after, 1).unionByName(contribution(before, -1))
                  .groupBy("create_date", "create_hour")
                  .agg(F.sum("d_orders").alias("d_orders"),
                       F.sum("d_amount").cast("decimal(26,2)").alias("d_amount"),
                       F.sum("d_priced").alias("d_priced")))
        hourly.write_batch(deltas, batch_id)

    return _start(order_rows, checkpoint, _persisted(write), trigger, partitions=partitions)


# ------------------------------------------------------------------- users

def user_tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable]:
    versions = KeyedTable(f"{root}/user_versions", ("seq", "pos"), (), _schema(
        spark, "id STRING, login_name STRING, user_level STRING, birthday STRING, gender STRING, "
               "seq BIGINT, pos INT, arrival_ts TIMESTAMP"))
    lookup = KeyedTable(f"{root}/user_lookup", ("lookup_key",), ("seq",), _schema(
        spark, "lookup_key STRING, value STRING, seq BIGINT"))
    return versions, lookup


def start_users(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Keep every user version and export the current user per lookup key.

    The current user is the highest-seq version whatever the arrival order,
    so replays and reordering give the same dimension.
    """
    versions, lookup = user_tables(spark, root)
    user_rows = cdc.topic_rows(changed_rows(spark, landed), "user")

    def write(batch: DataFrame, batch_id: int) -> None:
        v = users.user_versions(batch)
        versions.write_batch(v, batch_id)
        latest = users.current_users(v)
        lookup.write_batch(users.user_lookup_records(latest).join(
            latest.select(F.concat(F.lit("user_info:"), "id").alias("lookup_key"), "seq"), "lookup_key"),
            batch_id)

    return _start(user_rows, checkpoint, _persisted(write), trigger, partitions=partitions)


def current_user_table(spark: SparkSession, root: str) -> DataFrame:
    versions, _ = user_tables(spark, root)
    return users.current_users(versions.read(spark))
