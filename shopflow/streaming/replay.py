"""Replays of the live jobs over a warehouse's landed tables.

Each replay runs the streaming job with an available-now trigger into a
fresh folder below ``spark.checkpoint.dir`` and returns the table it
maintains.  Backfills, tests and ad-hoc checks use these to see exactly
what the live job would serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import activity
from shopflow.plans import defaults
from shopflow.session import new_run_folder
from shopflow.sources.tables import table_path
from shopflow.streaming import jobs, live_sales, topics


def _run(query) -> None:
    query.awaitTermination()


def _parts(spark: SparkSession) -> int:
    """Partitions for a replay's shuffles and state: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def log_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed usable lines, as the collector's keyed table holds them."""
    root = new_run_folder(spark, "log_collect")
    _run(jobs.start_log_collect(spark, table_path(base_dir, "app_log"), f"{root}/out", f"{root}/ckpt", None,
                                partitions=_parts(spark)))
    return jobs.log_tables(spark, f"{root}/out").collected.read(spark)


def dau_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The DAU table the live job maintains."""
    root = new_run_folder(spark, "dau_stream")
    _run(jobs.start_dau(spark, table_path(base_dir, "app_log"), f"{root}/out", f"{root}/ckpt", None,
                        partitions=_parts(spark)))
    return jobs.dau_table(spark, f"{root}/out").read(spark).select(*activity.DAU_COLUMNS)


def coupon_alert_stream(spark: SparkSession, base_dir: str,
                        min_accounts: int = defaults.MIN_ACCOUNTS) -> DataFrame:
    """The alert index the live job maintains."""
    root = new_run_folder(spark, "coupon_alert_stream")
    _run(jobs.start_coupon_alerts(spark, table_path(base_dir, "app_log"), f"{root}/out", f"{root}/ckpt",
                                  min_accounts, None, partitions=_parts(spark)))
    return jobs.alert_tables(spark, f"{root}/out")[1].read(spark)


def cdc_route_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routing summary of the change-log splitter."""
    root = new_run_folder(spark, "cdc_route_stream")
    _run(jobs.start_cdc_route(spark, table_path(base_dir, "db_changelog"), f"{root}/out", f"{root}/ckpt", None,
                              partitions=_parts(spark)))
    return jobs.route_tables(spark, f"{root}/out")[0].read(spark)


def _orders(spark: SparkSession, base_dir: str, job: str):
    root = new_run_folder(spark, job)
    _run(jobs.start_orders(spark, table_path(base_dir, "db_changelog"), f"{root}/out", f"{root}/ckpt", None,
                           partitions=_parts(spark)))
    return jobs.order_tables(spark, f"{root}/out")


def order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked, dated order table the live job maintains."""
    table = _orders(spark, base_dir, "order_stream")[0]
    return table.read(spark).drop("seq", "pos")


def order_amount_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live hourly revenue table."""
    return _orders(spark, base_dir, "order_amount_hourly_stream")[2].read(spark)


def _users(spark: SparkSession, base_dir: str, root: str) -> None:
    _run(jobs.start_users(spark, table_path(base_dir, "db_changelog"), f"{root}/users",
                          f"{root}/users_ckpt", None, partitions=_parts(spark)))


def user_dim_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current user dimension the live job maintains."""
    root = new_run_folder(spark, "user_dim_stream")
    _users(spark, base_dir, root)
    return jobs.current_user_table(spark, f"{root}/users")


def order_line_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and line pairs found by the live join."""
    root = new_run_folder(spark, "order_line_interval_join")
    _run(live_sales.start_order_line_join(spark, table_path(base_dir, "db_changelog"), f"{root}/out",
                                          f"{root}/ckpt", trigger=None, partitions=_parts(spark)))
    return live_sales.interval_table(spark, f"{root}/out").read(spark)


def sale_detail_stream(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The sale index the live job maintains."""
    root = new_run_folder(spark, "sale_detail_stream")
    _run(live_sales.start_sale_details(spark, table_path(base_dir, "db_changelog"), f"{root}/out",
                                       f"{root}/ckpt", as_of, trigger=None, partitions=_parts(spark)))
    return live_sales.sale_index(spark, f"{root}/out")


def run_topic_chain(spark: SparkSession, app_log: str | DataFrame, changelog: str | DataFrame, root: str,
                    as_of: str = defaults.AS_OF, min_accounts: int = defaults.MIN_ACCOUNTS) -> None:
    """Publish what has landed to the topics and bring every serving table below ``root`` up to date from them.

    Run again with the same ``root``, it goes on where it stopped.
    """
    log_topics, change_topics, parts = f"{root}/topics/logs", f"{root}/topics/changes", _parts(spark)
    publishers = [
        topics.publish(topics.log_messages(jobs.app_log_stream(spark, app_log)), log_topics, f"{root}/ckpt/publish_logs", None),
        topics.publish(topics.change_messages(jobs.changed_rows(spark, changelog)), change_topics, f"{root}/ckpt/publish_changes", None)]
    for query in publishers:
        _run(query)
    logs = lambda name: topics.collected_logs(topics.read(spark, log_topics, name))
    changes = lambda *names: topics.changed_rows(topics.read(spark, change_topics, *names))
    consumers = [
        jobs.start_dau(spark, logs("startup"), f"{root}/dau", f"{root}/ckpt/dau", None, parts),
        jobs.start_coupon_alerts(spark, logs("event"), f"{root}/alerts", f"{root}/ckpt/alerts", min_accounts, None, parts),
        jobs.start_orders(spark, changes("order"), f"{root}/orders", f"{root}/ckpt/orders", None, parts),
        jobs.start_users(spark, changes("user"), f"{root}/users", f"{root}/ckpt/users", None, parts),
        live_sales.start_sale_details(spark, changes("order", "order_detail", "user"), f"{root}/sales", f"{root}/ckpt/sales",
                                      as_of, trigger=None, partitions=parts)]
    for query in consumers:
        _run(query)


def topic_chain_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The table that the consumer of each topic keeps."""
    return {
        "startup": jobs.dau_table(spark, f"{root}/dau").read(spark),
        "event": jobs.alert_tables(spark, f"{root}/alerts")[1].read(spark),
        "order": jobs.order_tables(spark, f"{root}/orders")[0].read(spark),
        "order_detail": live_sales.sale_index(spark, f"{root}/sales"),
        "user": jobs.current_user_table(spark, f"{root}/users")}


def topic_chain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, the messages published to it and the rows its consumer keeps."""
    tables = topic_chain_tables(spark, root)
    stored = None
    for topic, table in tables.items():
        rows = table.agg(F.count("*").alias("stored_rows")).select(F.lit(topic).alias("topic"), "stored_rows")
        stored = rows if stored is None else stored.union(rows)
    sent = (topics.message_counts(spark, f"{root}/topics/logs", "startup", "event")
            .union(topics.message_counts(spark, f"{root}/topics/changes", "order", "order_detail", "user")))
    return sent.join(stored, "topic").select("topic", "messages", "stored_rows")


def topic_chain_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole live warehouse run through its five topics: messages against stored rows."""
    root = new_run_folder(spark, "topic_chain")
    run_topic_chain(spark, table_path(base_dir, "app_log"), table_path(base_dir, "db_changelog"), root)
    return topic_chain_counts(spark, root)
