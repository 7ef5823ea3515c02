"""Batch readers for the warehouse's landed tables.

A warehouse directory holds one Parquet dataset per table, named
``<table>.parquet``.  Readers return lazy DataFrames, so the filters and
projections of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables: app logs, the database change log, dashboard searches and
# two small catalog tables.
TABLE_NAMES = ("app_log", "db_changelog", "search_log", "sku_info", "base_province")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table of the warehouse at ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer tasks than the cluster has cores.

    A landed file written as one large row group scans as one task, which
    would then parse every line alone.  Large inputs scan as many splits and
    pass through unchanged; only a narrow input gets a round-robin
    repartition, after its filters and column pruning.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
