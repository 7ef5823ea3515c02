"""A join with a table of one row per key that no busy key can slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_SHARE = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their ``key`` in ``table``; those without one are left out.

    Keys with more than a thousandth of the rows are fewer than a thousand, however many
    rows there are, so their part of ``table`` is broadcast. All others are shuffled.
    ``rows`` is read several times and should be a written table.
    """
    busy = rows.groupBy(key).count().where(F.col("count") * BUSY_SHARE > rows.count()).select(key)
    busy = F.broadcast(table.join(F.broadcast(busy), key))
    others = rows.join(busy.select(key), key, "left_anti").join(table, key)
    return rows.join(busy, key).unionByName(others)
