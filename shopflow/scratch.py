"""Intermediate tables of one run and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import new_run_folder


class Scratch:
    """Parquet tables written to the shared checkpoint folder.

    A written table cuts the lineage, so a lost executor costs a reread and not
    a recomputation, and later steps read only the columns they need.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_run_folder(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self._folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables this run wrote, once nothing reads them any more."""
        jvm = self._spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
