"""Message topics between the live jobs.

A message has a ``topic``, a ``key`` that identifies it, and a ``value`` of JSON text.
A topic is a folder ``topic=NAME`` that Spark's streaming file sink writes: its commit
log makes every message appear once, also after a stop, and readers see whole
batches only. ``read_kafka`` and ``publish_to_kafka`` do the same with a broker (they
need the Kafka connector). Publishers send copies of a line that the source delivers
twice; consumers tell them by the key or fold them, as they do with landed tables.

The functions ``*_messages`` make messages of landed rows. ``collected_logs`` and
``changed_rows`` turn them back into the rows that the live jobs take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.changelog import image_map
from shopflow.operators import cdc, logs

MESSAGE_DDL = "key STRING, value STRING, topic STRING"


def _run(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def publish(messages: DataFrame, folder: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append a stream of messages to the topics in ``folder``; one query writes to a folder."""
    return _run(messages.select("key", "value", "topic").writeStream.format("parquet").partitionBy("topic").option("path", folder),
                checkpoint, trigger)


def publish_to_kafka(messages: DataFrame, servers: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    return _run(messages.select("topic", "key", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers),
                checkpoint, trigger)


def read(spark: SparkSession, folder: str, *topics: str) -> DataFrame:
    """The messages of some topics in ``folder`` as a stream; the publisher must have been started before."""
    return spark.readStream.schema(MESSAGE_DDL).parquet(folder).where(F.col("topic").isin(*topics))


def read_kafka(spark: SparkSession, servers: str, *topics: str, starting_offsets: str = "earliest") -> DataFrame:
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load()
            .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", "topic"))


def log_messages(app_log: DataFrame) -> DataFrame:
    """Usable log lines, stamped, for the topics 'startup' and 'event'; the key is the log id."""
    return logs.stamped_messages(logs.usable_logs(app_log)).select(F.col("log_id").cast("string").alias("key"), "value", "topic")


def collected_logs(messages: DataFrame) -> DataFrame:
    """Messages of ``log_messages`` as landed log lines: the stamp is the time they were received."""
    received = F.timestamp_millis(F.from_json("value", "ts BIGINT")["ts"])
    return messages.select(F.col("key").cast("long").alias("log_id"), received.alias("received_at"), received.alias("landed_at"),
                           F.lit(None).cast("string").alias("collector"), F.col("value").alias("body"))


def change_messages(changes: DataFrame) -> DataFrame:
    """Row changes for the topics 'order', 'order_detail' and 'user'; the key is the position in the change log."""
    value = F.to_json(F.struct("seq", "pos", F.unix_micros("arrival_ts").alias("arrived"), image_map(F.col("after")).alias("row")))
    return cdc.routed_changes(changes).select(F.concat_ws("-", "seq", "pos").alias("key"), value.alias("value"), "topic")


def changed_rows(messages: DataFrame) -> DataFrame:
    """Messages of ``change_messages`` as row changes."""
    m = F.from_json("value", "seq BIGINT, pos INT, arrived BIGINT, row MAP<STRING, STRING>")
    tables = {topic: table for table, _, topic in cdc.ROUTES}
    table = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(table)) for topic, table in tables.items()])
    image = F.transform(F.map_entries("m.row"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    return messages.withColumn("m", m).select(
        "m.seq", "m.pos", F.timestamp_micros("m.arrived").alias("arrival_ts"), F.lit(None).cast("timestamp").alias("execute_ts"),
        table.alias("table_name"), F.lit("INSERT").alias("event_type"), F.lit(None).cast(image_type()).alias("before"),
        image.alias("after"))


def image_type() -> str:
    return "array<struct<name:string,value:string>>"


def message_counts(spark: SparkSession, folder: str, *topics: str) -> DataFrame:
    """``topic`` and ``messages``, each key counted once, also for topics without any."""
    sent = spark.read.schema(MESSAGE_DDL).parquet(folder).select("topic", "key").distinct().groupBy("topic").count()
    return (spark.createDataFrame([(t,) for t in topics], "topic STRING").join(sent, "topic", "left")
            .select("topic", F.coalesce("count", F.lit(0)).alias("messages")))
