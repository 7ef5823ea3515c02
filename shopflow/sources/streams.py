"""Streaming readers.

Each input is a folder of landed Parquet files read incrementally by
Spark's file source, which keeps exactly-once progress in the query's
checkpoint.  ``shopflow.streaming.topics`` reads the same rows from messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
