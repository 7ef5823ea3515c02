"""Jobs that write their results as serving tables.

Day-partitioned tables are written with dynamic partition overwrite, so a
job replaces exactly the days it computed and a rerun gives the same table.
Keyed tables (order state, lookup store) use the idempotent batch folders
of ``streaming.sinks.KeyedTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.changelog import image_value
from shopflow.operators import cdc, users
from shopflow.plans import activity as activity_jobs, changes, defaults, inputs, sales
from shopflow.streaming.sinks import DELETED_COL, KeyedTable, is_directory


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def write_startup_logs(spark: SparkSession, base_dir: str, path: str) -> None:
    """The typed launch table, partitioned by log_date."""
    overwrite_partitions(activity_jobs.startup_log_parse(spark, base_dir), path, "log_date")


def write_event_logs(spark: SparkSession, base_dir: str, path: str) -> None:
    """The typed event table, partitioned by log_date."""
    overwrite_partitions(activity_jobs.event_log_parse(spark, base_dir), path, "log_date")


def backfill_dau(spark: SparkSession, base_dir: str, path: str, start_date: str = defaults.BACKFILL_START,
                 end_date: str = defaults.BACKFILL_END) -> None:
    """Recompute the DAU days in [start_date, end_date] from the whole log and overwrite just those days."""
    overwrite_partitions(activity_jobs.dau_backfill(spark, base_dir, start_date, end_date), path, "log_date")


def append_dau_increment(spark: SparkSession, base_dir: str, path: str,
                         cutoff: str = defaults.LOAD_CUTOFF) -> None:
    """Append the DAU rows of launches landed after ``cutoff`` that the table lacks; a rerun adds none."""
    rows = activity_jobs.dau_incremental_load(spark, base_dir, cutoff)
    if is_directory(spark, path):
        rows = rows.join(spark.read.parquet(path).select("log_date", "mid"), ["log_date", "mid"], "left_anti").select(*rows.columns)
    (rows.write.mode("append").partitionBy("log_date").parquet(path))


def write_current_rows(spark: SparkSession, base_dir: str, path: str) -> None:
    """One current-state table per source table (a ``table_name`` partition each)."""
    rows = cdc.current_rows(inputs.changes(spark, base_dir))
    rows.write.mode("overwrite").partitionBy("table_name").parquet(path)


def order_state_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = spark.createDataFrame([], "id STRING, order_status STRING, operate_time STRING, "
                                       "tracking_no STRING, total_amount STRING, last_seq BIGINT, "
                                       "changes BIGINT").schema
    return KeyedTable(f"{root}/order_state", ("id",), ("last_seq",), schema)


def merge_order_state(spark: SparkSession, base_dir: str, root: str, batch_id: int) -> None:
    """Merge the change log's order changes into the order state table, deleting removed orders.

    The last change of each id is written with a delete flag when it is a
    DELETE, so the table drops the order; a newer version already stored
    (higher seq) is kept.
    """
    ch = inputs.changes(spark, base_dir).where(F.col("table_name") == F.lit("order_info"))
    keyed = ch.withColumn("id", cdc.change_row_id())
    last = keyed.groupBy("id").agg(
        F.max_by(F.struct("event_type", "after", "seq"), F.struct("seq", "pos")).alias("last"),
        F.count_distinct("seq").alias("changes"))
    rows = last.select(
        "id", *[image_value(F.col("last.after"), c).alias(c) for c in cdc.ORDER_STATE_COLUMNS],
        F.col("last.seq").alias("last_seq"), F.col("changes").cast("bigint"),
        (F.col("last.event_type") == F.lit("DELETE")).alias(DELETED_COL))
    order_state_table(spark, root).write_batch(rows, batch_id)


def lookup_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = spark.createDataFrame([], "lookup_key STRING, value STRING, seq BIGINT").schema
    return KeyedTable(f"{root}/user_lookup", ("lookup_key",), ("seq",), schema)


def export_user_lookup(spark: SparkSession, base_dir: str, root: str, batch_id: int) -> None:
    """Overwrite each user's lookup key with the current user's JSON value."""
    current = users.current_users(inputs.user_versions(spark, base_dir))
    records = users.user_lookup_records(current).join(
        current.select(F.concat(F.lit("user_info:"), "id").alias("lookup_key"), "seq"), "lookup_key")
    lookup_table(spark, root).write_batch(records, batch_id)


def write_order_rejects(spark: SparkSession, base_dir: str, path: str) -> None:
    """The rejects table of new-order rows, for fixing and replay."""
    changes.order_rejects(spark, base_dir).write.mode("overwrite").parquet(path)


def write_sale_rejects(spark: SparkSession, base_dir: str, path: str,
                       as_of: str = defaults.AS_OF) -> None:
    """The rejects table of order lines without a sale row, for replay."""
    sales.sale_detail_rejects(spark, base_dir, as_of).write.mode("overwrite").parquet(path)
