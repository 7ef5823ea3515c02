"""Keyed tables on plain Parquet with idempotent micro-batch writes.

Each micro-batch overwrites its own ``batch_id=N`` folder, so a batch that
is replayed after a failure replaces its earlier attempt.  Readers fold
the batches into one row per key with a grouped ``max_by``/``min_by`` on
the table's version order (batch id breaks ties), which map tasks combine
before the shuffle.  ``compact`` folds the batches into a snapshot with an
ordinary batch job, bounding the read cost; of a partitioned table it rewrites
only the partitions that have new rows.  Partition columns (for example a date)
stay partition folders inside every batch, so day filters prune files.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

BATCH_COL = "batch_id"
DELETED_COL = "_deleted"
COMPACT_EVERY = 200  # batches after which a table folds its history into a snapshot
SNAPSHOTS = "_snapshots"
ROW_BATCH = "_batch"  # in a snapshot: the batch a row came from


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_ids(spark: SparkSession, path: str, prefix: str, committed: bool = False) -> list[int]:
    """Ids N of the sub-folders ``<prefix>=N`` of ``path`` (with ``committed``, only finished ones)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if committed and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                continue
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def partition_folders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Names of the sub-folders of ``path`` for the values of ``column``."""
    fs, hpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return [n for n in names if n.startswith(column + "=")]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


@dataclass
class KeyedTable:
    """A table keyed by ``keys`` that keeps, per key, the best row by ``order``.

    ``order`` lists the version columns; with ``keep="max"`` the largest
    version wins (latest change), with ``keep="min"`` the smallest (earliest
    event).  Rows whose ``_deleted`` flag is true remove their key.
    """

    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    schema: StructType
    keep: str = "max"
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite this batch's folder with ``df`` (idempotent on replay)."""
        deleted = F.col(DELETED_COL) if DELETED_COL in df.columns else F.lit(False)
        out = df.select(*self.schema.fieldNames(), deleted.cast("boolean").alias(DELETED_COL))
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.batch_path(batch_id))
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(df.sparkSession)

    def snapshot_path(self, upto: int) -> str:
        return f"{self.path}/{SNAPSHOTS}/upto={upto}"

    def latest_snapshot(self, spark: SparkSession, before_batch: int | None = None) -> int | None:
        ids = [i for i in folder_ids(spark, f"{self.path}/{SNAPSHOTS}", "upto", committed=True)
               if before_batch is None or i < before_batch]
        return ids[-1] if ids else None

    def _snapshot_folders(self, spark: SparkSession, upto: int) -> list[str]:
        """The folders that hold the table as of snapshot ``upto``: of each partition, its newest one."""
        newest: dict[str, str] = {}
        for number in folder_ids(spark, f"{self.path}/{SNAPSHOTS}", "upto", committed=True):
            if number <= upto:
                folder = self.snapshot_path(number)
                parts = partition_folders(spark, folder, self.partition_by[0]) if self.partition_by else [""]
                newest.update({part: f"{folder}/{part}" for part in parts})
        return list(newest.values())

    def raw(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Every stored row, with ``batch_id``; only batches below ``before_batch`` when given.

        When a compaction snapshot covers batches up to S, the snapshot's rows
        replace those batches, which are pruned by folder name and never read.
        """
        # The schema is given, as a table may have empty batches only.
        stored = StructType([*self.schema.fields]).add(DELETED_COL, BooleanType())
        columns = [*stored.fieldNames(), BATCH_COL]
        upto = self.latest_snapshot(spark, before_batch)
        out = spark.createDataFrame([], StructType([*stored.fields]).add(BATCH_COL, LongType()))
        folders = [] if upto is None else self._snapshot_folders(spark, upto)
        if folders:
            snapshot = StructType([*stored.fields]).add(ROW_BATCH, LongType())
            out = (spark.read.schema(snapshot).option("basePath", f"{self.path}/{SNAPSHOTS}").parquet(*folders)
                   .withColumnRenamed(ROW_BATCH, BATCH_COL).select(*columns))
        if folder_ids(spark, self.path, BATCH_COL):
            # Batch ids and partition columns come back from the folder names;
            # batch_id is a partition column, so excluded batches are not read.
            df = spark.read.schema(StructType([*stored.fields]).add(BATCH_COL, LongType())).option("basePath", self.path).parquet(self.path)
            if upto is not None:
                df = df.where(F.col(BATCH_COL) > upto)
            if before_batch is not None:
                df = df.where(F.col(BATCH_COL) < before_batch)
            out = out.unionByName(df.select(*columns)) if folders else df.select(*columns)
        return out

    def _best(self, raw: DataFrame) -> DataFrame:
        """The keys with their winning row ``r``, deletes included."""
        payload = [c for c in self.schema.fieldNames() if c not in self.keys]
        row = F.struct(*[F.col(c) for c in payload], F.col(DELETED_COL), F.col(BATCH_COL).alias(ROW_BATCH))
        if self.keep == "max":
            pick = F.max_by(row, F.struct(*[F.col(c) for c in self.order], F.col(BATCH_COL)))
        else:
            pick = F.min_by(row, F.struct(*[F.col(c) for c in self.order], (-F.col(BATCH_COL)).alias("b")))
        return raw.groupBy(*self.keys).agg(pick.alias("r"))

    def read(self, spark: SparkSession, before_batch: int | None = None,
             only: DataFrame | None = None) -> DataFrame:
        """One row per key: the best stored version, deleted keys removed.

        ``only`` limits the read to rows whose values in its columns appear in
        it: key columns, or columns that never change within a key.  Its semi
        join runs before the per-key aggregation, so only those rows are
        grouped.
        """
        raw = self.raw(spark, before_batch)
        if only is not None:
            raw = raw.join(only.distinct(), list(only.columns), "left_semi")
        return (self._best(raw).where(~F.col(f"r.{DELETED_COL}")).select(*self.keys, "r.*")
                .select(*self.schema.fieldNames()))

    def compact(self, spark: SparkSession) -> int | None:
        """Fold every batch written so far into the snapshot and return the last batch it covers.

        The snapshot holds one row per key, delete marks included, so that an
        older version that comes later cannot bring a deleted row back.  Only
        partitions that got rows since the last snapshot are written again;
        readers take the others from there.  A batch that a running stream is
        still writing is not covered and stays visible.  Earlier folders are
        left in place for the operator's own retention tooling.
        """
        ids = folder_ids(spark, self.path, BATCH_COL, committed=True)
        previous = self.latest_snapshot(spark)
        if not ids or ids[-1] == previous:
            return previous
        upto, rows = ids[-1], self.raw(spark, before_batch=ids[-1] + 1)
        if self.partition_by:
            part = self.partition_by[0]
            new = rows.where(F.col(BATCH_COL) > (-1 if previous is None else previous)).select(part).distinct()
            changed = [r[0] for r in new.collect()]  # partitions, not rows
            rows = rows.where(F.col(part).isin([c for c in changed if c is not None])
                              | (F.col(part).isNull() if None in changed else F.lit(False)))
        # A key that moved between partitions keeps its newest row in each; readers pick the best of them.
        keys = tuple(dict.fromkeys((*self.keys, *self.partition_by)))
        folded = replace(self, keys=keys)._best(rows).select(*keys, "r.*")
        writer = folded.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.snapshot_path(upto))
        return upto


class AdditiveHourlyTable:
    """Orders and order amount per (create_date, create_hour) kept as signed deltas.

    Each micro-batch overwrites its own ``batch_id=N`` folder of deltas (so
    replays are idempotent); readers sum the deltas per hour.  ``priced``
    counts orders with a non-NULL amount, so an hour whose orders all lack an
    amount reads as NULL rather than 0.  ``compact`` sums the batches into a
    committed snapshot that readers use in place of the batches it covers.
    """

    DELTA_DDL = "create_date DATE, create_hour STRING, d_orders BIGINT, d_amount DECIMAL(26,2), d_priced BIGINT"

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, deltas: DataFrame, batch_id: int) -> None:
        (deltas.write.mode("overwrite").partitionBy("create_date")
         .parquet(f"{self.path}/{BATCH_COL}={batch_id}"))
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(deltas.sparkSession)

    def _deltas(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        cols = ["create_date", "create_hour", "d_orders", "d_amount", "d_priced"]
        snaps = [i for i in folder_ids(spark, f"{self.path}/{SNAPSHOTS}", "upto", committed=True)
                 if before_batch is None or i < before_batch]
        parts = []
        if snaps:
            snap = f"{self.path}/{SNAPSHOTS}/upto={snaps[-1]}"
            parts.append(spark.read.option("basePath", snap).parquet(snap).select(*cols))
        if folder_ids(spark, self.path, BATCH_COL):
            df = spark.read.option("basePath", self.path).parquet(self.path)
            if snaps:
                df = df.where(F.col(BATCH_COL) > snaps[-1])
            if before_batch is not None:
                df = df.where(F.col(BATCH_COL) < before_batch)
            parts.append(df.select(*cols))
        out = spark.createDataFrame([], self.DELTA_DDL)
        for part in parts:
            out = out.unionByName(part.select(
                F.col("create_date").cast("date"), "create_hour", F.col("d_orders").cast("bigint"),
                F.col("d_amount").cast("decimal(26,2)"), F.col("d_priced").cast("bigint")))
        return out

    def _sums(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        return (self._deltas(spark, before_batch).groupBy("create_date", "create_hour")
                .agg(F.sum("d_orders").alias("d_orders"),
                     F.sum("d_amount").cast("decimal(26,2)").alias("d_amount"),
                     F.sum("d_priced").alias("d_priced")))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per hour with orders: create_date, create_hour, orders, order_amount."""
        return (self._sums(spark).where(F.col("d_orders") > 0)
                .select("create_date", "create_hour", F.col("d_orders").cast("bigint").alias("orders"),
                        F.when(F.col("d_priced") > 0, F.col("d_amount")).cast("decimal(26,2)")
                        .alias("order_amount")))

    def compact(self, spark: SparkSession) -> int | None:
        ids = folder_ids(spark, self.path, BATCH_COL, committed=True)
        if not ids:
            return None
        upto = ids[-1]
        (self._sums(spark, before_batch=upto + 1).write.mode("overwrite").partitionBy("create_date")
         .parquet(f"{self.path}/{SNAPSHOTS}/upto={upto}"))
        return upto
