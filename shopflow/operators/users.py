"""The user dimension: every version of each user and the current one.

Versions come from user INSERT and UPDATE after-images; deletes are
ignored, so deleted users stay.  The current user is the highest-seq
version whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.functions.changelog import image_value
from shopflow.operators.cdc import change_row_id

USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")


def user_versions(user_rows: DataFrame) -> DataFrame:
    """One row per user version: USER_FIELDS, seq, pos and arrival_ts."""
    return user_rows.select(*[image_value(F.col("after"), c).alias(c) for c in USER_FIELDS],
                            "seq", "pos", "arrival_ts")


def current_users(versions: DataFrame) -> DataFrame:
    """The highest-seq version of every user id, with its seq."""
    payload = F.struct(*USER_FIELDS[1:], "seq")
    last = versions.groupBy("id").agg(F.max_by(payload, F.struct("seq", "pos")).alias("v"))
    return last.select("id", *[F.col(f"v.{c}").alias(c) for c in USER_FIELDS[1:]],
                       F.col("v.seq").alias("seq"))


def user_history(changes: DataFrame) -> DataFrame:
    """Every version of each user with the time it was valid.

    A version is a run of equal states in (seq, pos) order, so redelivered
    changes and updates of other columns add none. A DELETE ends a version. If the
    changes of a user begin with an UPDATE or DELETE, its before-image is a version
    of unknown start.
    """
    def state(image: str) -> F.Column:
        return F.struct(*[image_value(F.col(image), c).alias(c) for c in USER_FIELDS[1:]])

    deleted = F.col("event_type") == F.lit("DELETE")
    earlier = (F.col("event_type") != F.lit("INSERT")) & (F.size("before") > 0)
    rows = (changes.where((F.col("table_name") == F.lit("user_info"))
                          & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
            .select(change_row_id().alias("id"), "seq", "pos", "execute_ts",
                    F.when(~deleted, state("after")).alias("state"), F.when(earlier, state("before")).alias("earlier")))
    by_user = Window.partitionBy("id")
    in_order = by_user.orderBy("seq", "pos", "step")
    change = F.struct(F.lit(1).alias("step"), "state", F.col("execute_ts").alias("at"))
    before = F.struct(F.lit(0).alias("step"), F.col("earlier").alias("state"), F.lit(None).cast("timestamp").alias("at"))
    first = (F.row_number().over(by_user.orderBy("seq", "pos")) == 1) & F.col("earlier").isNotNull()
    states = (rows.withColumn("first", first)
              .select("id", "seq", "pos", F.inline(F.when(F.col("first"), F.array(before, change)).otherwise(F.array(change)))))
    begun = (states.withColumn("previous", F.lag("state").over(in_order))
             .where(~F.col("state").eqNullSafe(F.col("previous")))
             .withColumn("valid_to", F.lead("at").over(in_order))
             .where(F.col("state").isNotNull()))
    return begun.select("id", F.row_number().over(in_order).alias("version"), "state.*",
                        F.col("at").alias("valid_from"), "valid_to")


def user_lookup_records(users: DataFrame) -> DataFrame:
    """Each user as a JSON value under the key 'user_info:<id>'.

    Keys in column order, JSON null for NULL, no white space, non-ASCII
    characters written as themselves.
    """
    value = F.to_json(F.struct(*USER_FIELDS), {"ignoreNullFields": "false"})
    return users.select(F.concat(F.lit("user_info:"), F.col("id")).alias("lookup_key"),
                        value.alias("value"))
