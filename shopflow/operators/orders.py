"""Orders: the masked, dated order table, its rejects and order analytics.

Input is the 'order' topic (new-order after-images).  An order row is
usable when ``create_time`` is 'yyyy-MM-dd HH:mm:ss' and ``total_amount``
is NULL, empty or a decimal number.  The order table keeps one row per
order id, from its highest-seq usable row, with the phone masked before
anything is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.changelog import image_value
from shopflow.functions.shares import share_percent
from shopflow.functions.text import mask_phone
from shopflow.operators.cdc import change_row_id

MONEY = "decimal(16,2)"
AMOUNT = "decimal(26,2)"
CREATE_TIME_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DECIMAL_FORM = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_FORM = r"^[+-]?\d+$"
CANCELLED = "1003"

ORDER_FIELDS = ("id", "user_id", "province_id", "order_status", "payment_way",
                "consignee_tel", "total_amount", "create_time")
ORDER_COLUMNS = ("id", "user_id", "province_id", "order_status", "payment_way",
                 "consignee_tel", "total_amount", "create_time", "create_date", "create_hour")
LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num")


def decimal_text(text: Column, type_: str = MONEY) -> Column:
    """Text as a decimal when it is a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_FORM), text.try_cast(type_))


def whole_number(text: Column) -> Column:
    """Text as a whole number (bigint) when it is one, else NULL."""
    return F.when(text.rlike(WHOLE_FORM), text.try_cast("bigint"))


def order_fields(order_rows: DataFrame) -> DataFrame:
    """Order after-images as columns: seq, pos, arrival_ts and ORDER_FIELDS (text)."""
    return order_rows.select("seq", "pos", "arrival_ts",
                             *[image_value(F.col("after"), c).alias(c) for c in ORDER_FIELDS])


def line_fields(line_rows: DataFrame) -> DataFrame:
    """Order-line after-images as columns (text)."""
    return line_rows.select("seq", "pos", "arrival_ts",
                            *[image_value(F.col("after"), c).alias(c) for c in LINE_FIELDS])


def _checked(orders: DataFrame) -> DataFrame:
    ct = F.col("create_time")
    amount = F.col("total_amount")
    create_ts = F.when(ct.rlike(CREATE_TIME_FORM), ct.try_cast("timestamp_ntz"))
    amount_ok = amount.isNull() | (amount == F.lit("")) | amount.rlike(DECIMAL_FORM)
    reason = (F.when(create_ts.isNull(), F.lit("bad_create_time"))
              .when(~amount_ok, F.lit("bad_amount")))
    raw = F.when(create_ts.isNull(), ct).otherwise(amount)
    return orders.withColumn("_create_ts", create_ts).withColumn("reason", reason) \
        .withColumn("raw_value", raw)


def order_rejects(order_rows: DataFrame) -> DataFrame:
    """Unusable order rows with the reason and the offending text."""
    return (_checked(order_fields(order_rows)).where(F.col("reason").isNotNull())
            .select("seq", "pos", F.col("id").alias("order_id"), "reason", "raw_value"))


def usable_orders(order_rows: DataFrame) -> DataFrame:
    """Usable order rows, typed and masked, one per (seq, pos), with seq kept."""
    checked = _checked(order_fields(order_rows)).where(F.col("reason").isNull())
    create_ts = F.col("_create_ts")
    return checked.select(
        "seq", "pos", "arrival_ts", "id", "user_id", "province_id", "order_status", "payment_way",
        mask_phone(F.col("consignee_tel")).alias("consignee_tel"),
        decimal_text(F.col("total_amount")).alias("total_amount"),
        create_ts.alias("create_time"),
        F.to_date(create_ts).alias("create_date"),
        F.lpad(F.hour(create_ts).cast("string"), 2, "0").alias("create_hour"))


def latest_per_key(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """The highest-(seq, pos) row of each key, via a map-side-combined ``max_by``."""
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    last = df.groupBy(key).agg(F.max_by(payload, F.struct("seq", "pos")).alias("last"))
    return last.select(key, *[F.col(f"last.{c}").alias(c) for c in columns if c != key]) \
        .select(*columns)


def order_table(order_rows: DataFrame) -> DataFrame:
    """One row per order id from its highest-seq usable row (ORDER_COLUMNS)."""
    return latest_per_key(usable_orders(order_rows), "id", ORDER_COLUMNS)


def first_order_flag(orders: DataFrame) -> DataFrame:
    """Mark each buyer's first order: earliest create_time, ties to the smaller numeric id.

    The first order per buyer is found by an aggregation (partial per map
    task, so a buyer with a huge share of orders stays cheap) and marked by a
    join on the order id, which spreads evenly.
    """
    order_key = F.struct("create_time", F.col("id").try_cast("decimal(38,0)"), "id")
    firsts = (orders.groupBy("user_id").agg(F.min_by("id", order_key).alias("id"))
              .select("id", F.lit(True).alias("is_first")))
    return (orders.select("id", "user_id", "create_time").join(firsts, "id", "left")
            .select("id", "user_id", "create_time",
                    F.coalesce("is_first", F.lit(False)).alias("is_first")))


def lines_with_orders(line_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines joined, without time bound, to their order in the order table."""
    # Redelivered lines are dropped here, on the few columns that are needed.
    lines = line_fields(line_rows).select(
        "seq", "pos", F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_num", "order_price"
    ).distinct().drop("seq", "pos")
    return lines.join(orders.withColumnRenamed("id", "order_id"), "order_id")


def province_sales(line_rows: DataFrame, orders: DataFrame, provinces: DataFrame,
                   date: str) -> DataFrame:
    """Units sold per order province on ``date``, ranked (1 = most units)."""
    day_orders = orders.where(F.col("create_date") == F.lit(date).cast("date"))
    units = (lines_with_orders(line_rows, day_orders)
             .withColumn("units", whole_number(F.col("sku_num")))
             .where(F.col("units").isNotNull())
             .groupBy("province_id").agg(F.sum("units").cast("bigint").alias("units")))
    names = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"))
    # One row per province reaches the ranking window.
    rank = F.rank().over(Window.orderBy(F.desc("units")))
    return (units.join(names, F.col("province_id").try_cast("bigint") == F.col("_pid"), "left")
            .select("province_id", "province_name", "units", rank.cast("int").alias("rank")))


def user_sku_daily(line_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (day, buyer, product): units, distinct orders and amount bought."""
    lines = lines_with_orders(line_rows, orders)
    units = whole_number(F.col("sku_num"))
    price = decimal_text(F.col("order_price"))
    return (lines.groupBy(F.col("create_date").alias("dt"), "user_id", "sku_id").agg(
        F.sum(units).cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(price * units).cast(AMOUNT).alias("amount")))


def brand_repurchase(line_rows: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand: its buyers and the share of them with a second order of the brand."""
    brands = products.where(F.col("tm_id").isNotNull()).select(F.col("id").cast("string").alias("sku_id"), "tm_id")
    # One row per order and brand also drops redelivered lines.
    bought = line_fields(line_rows).select("order_id", "sku_id").join(brands, "sku_id").select("order_id", "tm_id").distinct()
    buyers = orders.where(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    per_buyer = bought.join(buyers, "order_id").groupBy("tm_id", "user_id").agg(F.count("*").alias("orders"))
    return (per_buyer.groupBy("tm_id").agg(F.count("*").alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
            .withColumn("repeat_pct", share_percent(F.col("repeat_buyers"), F.col("buyers"))))


def order_payments(changes: DataFrame) -> DataFrame:
    """Per order id with any payment: the sum of its payments (``paid``, NULL without an amount)."""
    payments = (changes.where((F.col("table_name") == F.lit("payment_info")) & (F.col("event_type") == F.lit("INSERT")))
                .select("seq", "pos", image_value(F.col("after"), "order_id").alias("order_id"),
                        decimal_text(image_value(F.col("after"), "total_amount")).alias("amount")).distinct())
    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum("amount").cast(AMOUNT).alias("paid")))


def last_order_status(changes: DataFrame) -> DataFrame:
    """Each order id ever changed with its last status; '1003' (cancelled) if it was deleted."""
    status = F.when(F.col("event_type") != F.lit("DELETE"), image_value(F.col("after"), "order_status")).otherwise(
        F.lit(CANCELLED))
    return (changes.where(F.col("table_name") == F.lit("order_info"))
            .select(change_row_id().alias("id"), status.alias("status"), "seq", "pos")
            .groupBy("id").agg(F.max_by("status", F.struct("seq", "pos")).alias("last_status")))


def order_settlement_daily(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders, their amount and the payments for them per day and state.

    An order is 'cancelled' if it was cancelled or deleted, else 'paid' once there
    is a payment for it, else 'open'.
    """
    last = last_order_status(changes).withColumnRenamed("id", "changed_id")
    payments = order_payments(changes).withColumn("has_payment", F.lit(True))
    state = (F.when(F.col("last_status") == F.lit(CANCELLED), F.lit("cancelled"))
             .when(F.col("has_payment"), F.lit("paid")).otherwise(F.lit("open")))
    return (orders.select("id", "create_date", "total_amount")
            .join(last, F.col("id").eqNullSafe(F.col("changed_id")), "left")
            .join(payments, F.col("id") == F.col("order_id"), "left")
            .groupBy("create_date", state.alias("state"))
            .agg(F.count("*").alias("orders"), F.sum("total_amount").cast(AMOUNT).alias("order_amount"),
                 F.sum("paid").cast(AMOUNT).alias("paid_amount")))


def purchase_funnel_daily(usable: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day: accounts active, of those clicking an item, then carting, ordering and paying."""
    did = lambda evid: F.coalesce(F.max((F.col("topic") == F.lit("event")) & (F.col("f.evid") == F.lit(evid))), F.lit(False))
    accounts = (usable.groupBy("log_date", F.col("f.uid").alias("uid"))
                .agg(did("clickItem").alias("clicked"), did("addCart").alias("carted")))
    payments = order_payments(changes).select("order_id", F.lit(True).alias("has_payment"))
    buyers = (orders.select("id", "create_date", "user_id").join(payments, F.col("id") == F.col("order_id"), "left")
              .groupBy(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"))
              .agg(F.coalesce(F.max("has_payment"), F.lit(False)).alias("paid"), F.lit(True).alias("ordered")))
    steps, reached = {}, F.col("uid").isNotNull()
    for name in ("active", "clicked", "carted", "ordered", "paid"):
        reached = reached if name == "active" else reached & F.col(name)
        steps[name] = reached
    return (accounts.join(buyers, ["log_date", "uid"], "left").groupBy("log_date")
            .agg(*[F.count_if(reached).alias(name) for name, reached in steps.items()]))
