"""Structured Streaming jobs: landed inputs in, keyed serving tables out.

Every job reads its input with Spark's file (or Kafka) source, keeps its
progress in a checkpoint below ``spark.checkpoint.dir`` and writes through
``foreachBatch`` into keyed tables whose writes are idempotent per batch,
so a restart after a failure neither loses nor repeats rows.
"""
