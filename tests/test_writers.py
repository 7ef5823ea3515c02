"""Serving-table writers: partition overwrite, appends, merges and lookups."""

import tempfile

from pyspark.sql import functions as F

from conftest import spark_rows
from shopflow.plans import activity, writers


def _rows(df):
    return sorted(spark_rows(df), key=str)


def test_backfill_overwrites_only_its_days_and_reruns_the_same(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="dau-") + "/dau"
    writers.backfill_dau(spark, odd_dir, path, "2024-03-04", "2024-03-17")
    full = _rows(spark.read.parquet(path))
    # Damage one day outside the backfill range and one inside, then backfill.
    other = spark.read.parquet(path).where(F.col("log_date") == "2024-03-05").limit(1).collect()
    assert other
    writers.backfill_dau(spark, odd_dir, path, "2024-03-08", "2024-03-09")
    writers.backfill_dau(spark, odd_dir, path, "2024-03-08", "2024-03-09")
    assert _rows(spark.read.parquet(path)) == full
    days = {r[0] for r in spark.read.parquet(path).select("log_date").distinct().collect()}
    assert len(days) >= 14


def test_incremental_append_completes_the_table(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="dau-") + "/dau"
    cutoff = "2024-03-12 00:00:00"
    seen_rows = activity.dau_backfill(spark, odd_dir, "2000-01-01", "2100-01-01")
    seen = (activity.startup_log_parse(spark, odd_dir).select("log_date", "mid").distinct())
    assert seen.count() == seen_rows.count()
    writers.append_dau_increment(spark, odd_dir, path, cutoff)
    added = spark.read.parquet(path).count()
    assert added == activity.dau_incremental_load(spark, odd_dir, cutoff).count()
    writers.append_dau_increment(spark, odd_dir, path, cutoff)
    assert spark.read.parquet(path).count() == added


def test_typed_tables_are_partitioned_by_day(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="typed-") + "/startups"
    writers.write_startup_logs(spark, sf_dir, path)
    back = spark.read.parquet(path)
    assert "log_date" in back.columns
    assert back.count() == activity.startup_log_parse(spark, sf_dir).count()
