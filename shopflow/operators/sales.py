"""Order lines joined to their orders and buyers: the sale-detail table.

A line matches an order when ``order_id`` equals the order's id and the
two arrivals lie within ``bound_s`` seconds of each other, ends included,
whichever arrived first.  The buyer is the highest-seq user version with
the order's user id that had arrived by the later of the two arrivals.
Buyers are found for all matches before one is chosen per line id: that of
the latest line, then the latest order.  Lines without a matching order or
without a buyer become rejects with a reason, so they can be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.operators.orders import MONEY, decimal_text, line_fields, order_fields

JOIN_BOUND_S = 600
# Of several matches of a line id, the highest in these columns wins.
MATCH_ORDER = ("line_seq", "line_pos", "order_seq", "order_pos", "buyer_seq", "buyer_pos")
CREATE_TIME_FORM = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
SALE_COLUMNS = ("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "sku_name", "sku_price", "user_gender", "user_level", "user_age", "dt")


def order_side(order_rows: DataFrame) -> DataFrame:
    return order_fields(order_rows).select(
        F.col("id").alias("o_id"), F.col("seq").alias("order_seq"), F.col("pos").alias("order_pos"),
        F.col("arrival_ts").alias("order_arrival"), "order_status", "user_id", "create_time")


def line_side(line_rows: DataFrame) -> DataFrame:
    return line_fields(line_rows).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "order_price",
        F.col("seq").alias("line_seq"), F.col("pos").alias("line_pos"),
        F.col("arrival_ts").alias("line_arrival"))


def order_detail_inner(order_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Every (order row, line row) pair with the line's order_id equal to the order's id."""
    pairs = line_side(line_rows).join(order_side(order_rows), F.col("order_id") == F.col("o_id"))
    return pairs.select("order_id", "order_detail_id", "order_status", "sku_id", "order_seq", "line_seq")


def order_detail_full(order_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """As ``order_detail_inner`` plus unmatched orders and lines, labelled by match kind."""
    o = order_side(order_rows)
    line = line_side(line_rows)
    pairs = line.join(o, F.col("order_id") == F.col("o_id"), "full_outer")
    match = (F.when(F.col("line_seq").isNull(), F.lit("order_only"))
             .when(F.col("order_seq").isNull(), F.lit("line_only")).otherwise(F.lit("both")))
    return pairs.select(F.coalesce("order_id", "o_id").alias("order_id"), "order_detail_id",
                        "order_status", "sku_id", "order_seq", "line_seq", match.alias("match"))


def within_bound(line_arrival: Column, order_arrival: Column, bound_s: int) -> Column:
    """line arrival - order arrival in [-bound_s, +bound_s]."""
    interval = F.expr(f"INTERVAL {int(bound_s)} SECONDS")
    return (line_arrival >= order_arrival - interval) & (line_arrival <= order_arrival + interval)


def match_lines(lines: DataFrame, orders: DataFrame, bound_s: int = JOIN_BOUND_S) -> DataFrame:
    """``line_side`` and ``order_side`` rows joined on the order id within ``bound_s`` of arrival."""
    return lines.join(orders, (F.col("order_id") == F.col("o_id")) & within_bound(
        F.col("line_arrival"), F.col("order_arrival"), bound_s))


def order_line_interval_join(order_rows: DataFrame, line_rows: DataFrame,
                             bound_s: int = JOIN_BOUND_S) -> DataFrame:
    return match_lines(line_side(line_rows), order_side(order_rows), bound_s).select(
        "order_id", "order_detail_id", "order_arrival", "line_arrival")


def user_age(birthday: Column, as_of: str) -> Column:
    """Whole 365-day years from a 'yyyy-MM-dd' birthday to ``as_of``; NULL if not a date."""
    born = F.when(birthday.rlike(r"^\d{4}-\d{2}-\d{2}$"), birthday.try_cast("date"))
    return F.floor(F.datediff(F.lit(as_of).cast("date"), born) / 365).cast("int")


def buyer_side(versions: DataFrame) -> DataFrame:
    return versions.select(F.col("id").alias("buyer_id"), F.col("seq").alias("buyer_seq"), F.col("pos").alias("buyer_pos"),
                           F.col("arrival_ts").alias("buyer_arrival"), F.col("gender").alias("user_gender"), "user_level", "birthday")


def match_buyers(pairs: DataFrame, buyers: DataFrame, how: str = "inner") -> DataFrame:
    """Each (line, order) pair with the versions of its buyer that had arrived by then."""
    due = F.greatest("order_arrival", "line_arrival")
    return pairs.join(buyers, (F.col("user_id") == F.col("buyer_id")) & (F.col("buyer_arrival") <= due), how)


def sale_rows(matches: DataFrame, as_of: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sale-detail columns of lines that have an order and a buyer (plus ``extra`` columns)."""
    created = F.when(F.col("create_time").rlike(CREATE_TIME_FORM), F.col("create_time").try_cast("timestamp_ntz"))
    return matches.select(*extra,
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "sku_name", decimal_text(F.col("order_price"), MONEY).alias("sku_price"),
        "user_gender", "user_level", user_age(F.col("birthday"), as_of).alias("user_age"),
        F.to_date(created).alias("dt"))


def best_matches(matches: DataFrame) -> DataFrame:
    """One match per line id: the latest line, then the latest order, then the latest version of the buyer."""
    row = F.struct(*[c for c in matches.columns if c != "order_detail_id"])
    return matches.groupBy("order_detail_id").agg(F.max_by(row, F.struct(*MATCH_ORDER)).alias("m")).select("order_detail_id", "m.*")


def sale_details(order_rows: DataFrame, line_rows: DataFrame, versions: DataFrame,
                 as_of: str, bound_s: int = JOIN_BOUND_S) -> tuple[DataFrame, DataFrame]:
    """(sale rows, rejects) from order rows, line rows and user versions.

    There is one sale row per line id.  Rejects hold every line row without an
    order and a buyer: reason 'no_order' when no order matched within the
    bound, else 'unknown_buyer'.
    """
    keys = ["line_seq", "line_pos"]
    lines = line_side(line_rows)
    matches = match_buyers(match_lines(lines, order_side(order_rows), bound_s), buyer_side(versions), "left")
    sales = sale_rows(best_matches(matches.where(F.col("buyer_seq").isNotNull())), as_of)
    state = matches.groupBy(*keys).agg(F.count("buyer_seq").alias("buyers"))
    reason = F.when(F.col("buyers").isNull(), F.lit("no_order")).otherwise(F.lit("unknown_buyer"))
    rejects = (lines.select(*keys, "order_detail_id", "order_id").join(state, keys, "left")
               .where(F.coalesce("buyers", F.lit(0)) == 0).select("order_detail_id", "order_id", reason.alias("reason")))
    return sales, rejects


def recovered_sales(order_rows: DataFrame, line_rows: DataFrame, versions: DataFrame, current_users: DataFrame,
                    as_of: str, bound_s: int = JOIN_BOUND_S) -> DataFrame:
    """Sale rows of lines that found no order or buyer in time, from all that is known by now.

    A line id that has a sale row is left alone.  Orders count whenever they
    arrived, and the buyer is the current user.  ``reason`` says why the line
    was rejected before.
    """
    lines, orders = line_side(line_rows), order_side(order_rows)
    in_time = match_buyers(match_lines(lines, orders, bound_s), buyer_side(versions), "left")
    state = in_time.groupBy("line_seq", "line_pos").agg(F.count("buyer_seq").alias("buyers"))
    sold = lines.join(state.where("buyers > 0"), ["line_seq", "line_pos"], "left_semi").select("order_detail_id").distinct()
    users = current_users.select(F.col("id").alias("buyer_id"), F.col("seq").alias("buyer_seq"), F.lit(0).alias("buyer_pos"),
                                 F.col("gender").alias("user_gender"), "user_level", "birthday")
    reason = F.when(F.col("buyers").isNull(), F.lit("no_order")).otherwise(F.lit("unknown_buyer"))
    retried = (lines.join(sold, "order_detail_id", "left_anti").join(state, ["line_seq", "line_pos"], "left")
               .withColumn("reason", reason).drop("buyers"))
    matches = retried.join(orders, F.col("order_id") == F.col("o_id")).join(users, F.col("user_id") == F.col("buyer_id"))
    return sale_rows(best_matches(matches), as_of, extra=("reason",)).select(*SALE_COLUMNS, "reason")
