"""Rings of accounts and devices connected by shared alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.operators.components import connected_components
from shopflow.scratch import Scratch

# A leading letter keeps devices and accounts apart and sorts devices first,
# so the smallest node of a ring is its smallest device.
DEVICE, ACCOUNT = "a", "b"


def abuse_rings(alerts: DataFrame) -> DataFrame:
    """Each account of any alert with its ring: uid, ring_id, devices, accounts.

    A device (``mid``) is linked to every account in the ``uids`` of its
    alerts; a ring is all that links connect, named after its smallest device.
    """
    scratch = Scratch(alerts.sparkSession, "abuse_rings")
    links = alerts.select("mid", F.explode("uids").alias("uid")).where(F.col("uid").isNotNull()).select(
        F.concat(F.lit(DEVICE), "mid").alias("a"), F.concat(F.lit(ACCOUNT), "uid").alias("b"))
    nodes = connected_components(links, scratch, "rings").withColumn("kind", F.left("node", F.lit(1)))
    sizes = nodes.groupBy("component").agg(F.count_if(F.col("kind") == F.lit(DEVICE)).alias("devices"),
                                           F.count_if(F.col("kind") == F.lit(ACCOUNT)).alias("accounts"))
    name = lambda node: F.substring(node, 2, 2**31 - 1)
    return (nodes.where(F.col("kind") == F.lit(ACCOUNT)).join(sizes, "component")
            .select(name("node").alias("uid"), name("component").alias("ring_id"), "devices", "accounts"))
