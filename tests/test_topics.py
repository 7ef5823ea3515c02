"""The live jobs connected through topics serve what they serve from the landed tables."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import spark_rows
from shopflow.plans import  sales
from shopflow.streaming import topics


def _rows(df):
    return sorted(spark_rows(df), key=str)


def test_a_stopped_publisher_sends_each_message_once(spark):
    landed, folder, checkpoint = (tempfile.mkdtemp() for _ in range(3))
    for numbers in ("0, 5", "5, 9"):
        spark.sql(f"SELECT id, explode(array('a', 'b')) AS topic FROM range({numbers})").write.mode("append").parquet(landed)
        stream = spark.readStream.schema("id long, topic string").parquet(landed)
        messages = stream.select(F.col("id").cast("string").alias("key"), F.to_json(F.struct("id")).alias("value"), "topic")
        topics.publish(messages, folder, checkpoint, None).awaitTermination()
    back = spark.read.schema(topics.MESSAGE_DDL).parquet(folder)
    assert _rows(back) == _rows(spark.sql("SELECT string(id), concat('{\"id\":', id, '}'), explode(array('a', 'b')) FROM range(9)"))
    assert {r.topic: r.messages for r in topics.message_counts(spark, folder, "a", "b", "none").collect()} == {"a": 9, "b": 9, "none": 0}
