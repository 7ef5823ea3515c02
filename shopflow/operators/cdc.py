"""The shop database's change log: row changes, routing and current state.

A change-log entry holds a table name, an operation and an array of
changed rows, each a before-image and an after-image of (name, value)
columns.  Exploding the array gives one row change per (seq, pos); all
"latest version" logic orders by (seq, pos), never by arrival, so replays
and out-of-order arrival give the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.functions.changelog import image_json, image_map, image_value

# Routing of row changes to topics: (table, operation) -> topic.
# Order updates, every delete and all other tables are dropped.
ROUTES = (
    ("order_info", "INSERT", "order"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
)


def row_changes(changelog: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per changed row of a ROWDATA entry.

    Columns: seq, pos (1-based), arrival_ts, execute_ts, table_name,
    event_type, before, after.  With ``dedup``, redelivered entries (same
    seq) count once: they are exact copies, so a hash ``distinct`` over the
    exploded rows drops them.
    """
    exploded = (changelog.where(F.col("entry_type") == F.lit("ROWDATA"))
                .select("seq", "arrival_ts", "execute_ts", "table_name", "event_type",
                        F.posexplode("rows").alias("pos0", "r"))
                .select("seq", (F.col("pos0") + 1).cast("int").alias("pos"), "arrival_ts",
                        "execute_ts", "table_name", "event_type",
                        F.col("r.before").alias("before"), F.col("r.after").alias("after")))
    return exploded.distinct() if dedup else exploded


def route_topic():
    """The topic of a row change, NULL when it is dropped."""
    expr = None
    for table, op, topic in ROUTES:
        cond = (F.col("table_name") == F.lit(table)) & (F.col("event_type") == F.lit(op))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def routed_changes(changes: DataFrame) -> DataFrame:
    """Row changes that go to a topic, with the ``topic`` column added."""
    return changes.withColumn("topic", route_topic()).where(F.col("topic").isNotNull())


def topic_rows(changes: DataFrame, topic: str) -> DataFrame:
    """Routed row changes of one topic."""
    return routed_changes(changes).where(F.col("topic") == F.lit(topic))


def route_summary(routed: DataFrame) -> DataFrame:
    """seq, pos, topic, row_id and n_cols of each routed row change."""
    return routed.select("seq", "pos", "topic", image_value(F.col("after"), "id").alias("row_id"),
                         F.size("after").cast("int").alias("n_cols"))


def after_image_messages(routed: DataFrame) -> DataFrame:
    """Messages to publish: key (the row id), topic and the after-image as JSON."""
    return routed.select("seq", "pos", "topic",
                         image_value(F.col("after"), "id").alias("key"),
                         image_json(F.col("after")).alias("value"))


def change_row_id() -> F.Column:
    """The changed row's id: from the after-image, or the before-image of a DELETE."""
    return F.when(F.col("event_type") == F.lit("DELETE"), image_value(F.col("before"), "id")) \
        .otherwise(image_value(F.col("after"), "id"))


def current_rows(changes: DataFrame) -> DataFrame:
    """Current rows of every changed table: the last change per (table, row id), deletes removed.

    The last change is picked with a grouped ``max_by`` on (seq, pos), which
    folds each key map-side before the shuffle.
    """
    last = (changes.withColumn("row_id", change_row_id())
            .groupBy("table_name", "row_id")
            .agg(F.max_by(F.struct("event_type", "after", "seq"), F.struct("seq", "pos")).alias("last")))
    return (last.where(F.col("last.event_type") != F.lit("DELETE"))
            .select("table_name", "row_id", image_map(F.col("last.after")).alias("image"),
                    F.col("last.seq").alias("last_seq")))


ORDER_STATE_COLUMNS = ("order_status", "operate_time", "tracking_no", "total_amount")


def order_snapshot(changes: DataFrame) -> DataFrame:
    """Current state of each order from all its inserts, updates and deletes."""
    orders = changes.where(F.col("table_name") == F.lit("order_info")).withColumn("id", change_row_id())
    state = (orders.groupBy("id").agg(
        F.max_by(F.struct("event_type", "after", "seq"), F.struct("seq", "pos")).alias("last"),
        F.count_distinct("seq").alias("changes")))
    return (state.where(F.col("last.event_type") != F.lit("DELETE"))
            .select("id", *[image_value(F.col("last.after"), c).alias(c) for c in ORDER_STATE_COLUMNS],
                    F.col("last.seq").alias("last_seq"), F.col("changes").cast("bigint")))
