"""Live joins of orders, order lines and buyers, whatever arrives first and however late.

No watermark decides what is too late. Each micro-batch stores its own orders,
lines and user versions by day of arrival and meets what earlier batches stored:

- new lines meet all orders, and stored lines meet new orders, within the bound;
- new pairs meet all versions of their buyers, and stored pairs meet new versions.

So each match is found exactly once, by the batch that brings its last part. Only
the days that lie within the bound of a batch's arrivals are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import cdc, sales, users
from shopflow.streaming.jobs import _persisted, _schema, _start, changed_rows
from shopflow.streaming.sinks import DELETED_COL, KeyedTable

ORDER_DDL = ("o_id STRING, order_seq BIGINT, order_pos INT, order_arrival TIMESTAMP, order_status STRING, "
             "user_id STRING, create_time STRING")
LINE_DDL = ("order_detail_id STRING, order_id STRING, sku_id STRING, sku_name STRING, order_price STRING, "
            "line_seq BIGINT, line_pos INT, line_arrival TIMESTAMP")
BUYER_DDL = ("buyer_id STRING, buyer_seq BIGINT, buyer_pos INT, buyer_arrival TIMESTAMP, user_gender STRING, "
             "user_level STRING, birthday STRING")


def _days(df: DataFrame, arrival: str, bound_s: int) -> list:
    """The days on which a partner of these rows can have arrived."""
    around = [F.to_date(F.timestamp_seconds(F.unix_timestamp(arrival) + F.lit(s))) for s in (-bound_s - 1, bound_s + 1)]
    days = df.where(F.col(arrival).isNotNull()).select(F.explode(F.sequence(*around)).alias("day")).distinct().collect()
    return [r.day for r in days]


@dataclass
class MatchState:
    """What earlier batches brought: orders and lines, by day of arrival."""

    orders: KeyedTable
    lines: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> MatchState:
        def table(name: str, keys: tuple[str, str], ddl: str) -> KeyedTable:
            return KeyedTable(f"{root}/seen_{name}", keys, (), _schema(spark, f"{ddl}, day DATE"), partition_by=("day",))
        return cls(table("orders", ("order_seq", "order_pos"), ORDER_DDL), table("lines", ("line_seq", "line_pos"), LINE_DDL))

    def new_pairs(self, routed: DataFrame, batch_id: int, bound_s: int) -> DataFrame:
        """Pairs of a line and an order that have both arrived now, but had not before this batch."""
        spark = routed.sparkSession
        orders = sales.order_side(cdc.topic_rows(routed, "order")).distinct()
        lines = sales.line_side(cdc.topic_rows(routed, "order_detail")).distinct()
        self.orders.write_batch(orders.withColumn("day", F.to_date("order_arrival")), batch_id)
        self.lines.write_batch(lines.withColumn("day", F.to_date("line_arrival")), batch_id)

        def stored(table: KeyedTable, days: list, like: DataFrame) -> DataFrame:
            return table.raw(spark, before_batch=batch_id).where(F.col("day").isin(days)).select(*like.columns).distinct()

        all_orders = stored(self.orders, _days(lines, "line_arrival", bound_s), orders).union(orders).distinct()
        old_lines = stored(self.lines, _days(orders, "order_arrival", bound_s), lines)
        return sales.match_lines(lines, all_orders, bound_s).unionByName(sales.match_lines(old_lines, orders, bound_s))


def interval_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(f"{root}/order_line_pairs", ("order_detail_id", "order_arrival"), (), _schema(
        spark, "order_id STRING, order_detail_id STRING, order_arrival TIMESTAMP, line_arrival TIMESTAMP"))


def start_order_line_join(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                          bound_s: int = sales.JOIN_BOUND_S,
                          trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Pairs of orders and lines that arrived within ``bound_s`` of each other."""
    table, state = interval_table(spark, root), MatchState.at(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(state.new_pairs(batch, batch_id, bound_s), batch_id)

    return _start(cdc.routed_changes(changed_rows(spark, landed)), checkpoint, _persisted(write), trigger, partitions=partitions)


@dataclass
class SaleTables:
    """The sale index, one row per line id; and the lines without a sale, each with the reason."""

    sales: KeyedTable
    rejects: KeyedTable
    pairs: KeyedTable
    buyers: KeyedTable


def sale_tables(spark: SparkSession, root: str) -> SaleTables:
    versions = ", ".join(f"{c} {'INT' if c.endswith('pos') else 'BIGINT'}" for c in sales.MATCH_ORDER)
    return SaleTables(
        sales=KeyedTable(f"{root}/sales", ("order_detail_id",), sales.MATCH_ORDER, _schema(
            spark, "order_detail_id STRING, order_id STRING, order_status STRING, create_time STRING, "
                   "user_id STRING, sku_id STRING, sku_name STRING, sku_price DECIMAL(16,2), "
                   f"user_gender STRING, user_level STRING, user_age INT, dt DATE, {versions}")),
        rejects=KeyedTable(f"{root}/sale_rejects", ("line_seq", "line_pos"), ("progress",), _schema(
            spark, "line_seq BIGINT, line_pos INT, order_detail_id STRING, order_id STRING, reason STRING, progress INT")),
        pairs=KeyedTable(f"{root}/pairs", ("line_seq", "line_pos", "order_seq", "order_pos"), (), _schema(
            spark, f"{LINE_DDL}, {ORDER_DDL}, day DATE"), partition_by=("day",)),
        buyers=KeyedTable(f"{root}/seen_buyers", ("buyer_seq", "buyer_pos"), (), _schema(spark, BUYER_DDL)))


def _progress(lines: DataFrame, step: int, reason: str | None) -> DataFrame:
    return lines.select("line_seq", "line_pos", "order_detail_id", "order_id", F.lit(reason).cast("string").alias("reason"),
                        F.lit(step).alias("progress"), F.lit(reason is None).alias(DELETED_COL))


def start_sale_details(spark: SparkSession, landed: str | DataFrame, root: str, checkpoint: str,
                       as_of: str, bound_s: int = sales.JOIN_BOUND_S,
                       trigger: str | None = "5 seconds", partitions: int | None = None) -> StreamingQuery:
    """Join each order line to its order within the bound and to its buyer.

    A new order, line or user version completes the matches that waited for
    it. Each line is a reject until it has a sale: 'no_order' at first and
    'unknown_buyer' once an order matches.
    """
    tables, state = sale_tables(spark, root), MatchState.at(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = state.new_pairs(batch, batch_id, bound_s)
        due: Column = F.to_date(F.greatest("order_arrival", "line_arrival"))
        tables.pairs.write_batch(pairs.withColumn("day", due), batch_id)
        # Written tables are read back, so that no join runs twice.
        stored = tables.pairs.raw(spark, before_batch=batch_id + 1)
        pairs = stored.where(F.col("batch_id") == batch_id).drop("batch_id", DELETED_COL)
        new_buyers = sales.buyer_side(users.user_versions(cdc.topic_rows(batch, "user"))).distinct()
        tables.buyers.write_batch(new_buyers, batch_id)
        wanted = pairs.select(F.col("user_id").alias("buyer_id")).distinct()
        all_buyers = (tables.buyers.raw(spark, before_batch=batch_id + 1).drop("batch_id", DELETED_COL).distinct()
                      .join(wanted, "buyer_id", "left_semi"))
        first = new_buyers.agg(F.to_date(F.min("buyer_arrival"))).first()[0]
        waiting = stored.where((F.col("batch_id") < batch_id) & (F.col("day") >= F.lit(first))).drop("batch_id", DELETED_COL)
        found = (sales.match_buyers(pairs, all_buyers)
                 .unionByName(sales.match_buyers(waiting, new_buyers))).persist()
        try:
            tables.sales.write_batch(sales.sale_rows(found, as_of, extra=sales.MATCH_ORDER), batch_id)
            lines = sales.line_side(cdc.topic_rows(batch, "order_detail"))
            tables.rejects.write_batch(_progress(lines, 0, "no_order").union(_progress(pairs, 1, "unknown_buyer"))
                                       .union(_progress(found, 2, None)), batch_id)
        finally:
            found.unpersist()

    return _start(cdc.routed_changes(changed_rows(spark, landed)), checkpoint, _persisted(write), trigger, partitions=partitions)


def sale_index(spark: SparkSession, root: str) -> DataFrame:
    """The sale rows as served."""
    return sale_tables(spark, root).sales.read(spark).select(*sales.SALE_COLUMNS)


def sale_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The lines that have no sale so far, with the reason."""
    return sale_tables(spark, root).rejects.read(spark).select("order_detail_id", "order_id", "reason")
