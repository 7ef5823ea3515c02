"""Exact top-k search by reading sorted lists without random access.

Candidates come in blocks. A block holds, for each dimension, its candidates
sorted by that component. All queries of a block read these lists from the end
that suits their sign, deeper with each step. What has been read gives every
candidate a lower and an upper bound of its inner product: components not yet
read lie between the list's last value read and its far end. Once few candidates
can still reach a query's k-th best lower bound, only their scores are completed;
the others cannot qualify. The best of each block are then ranked per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATES, QUERIES = 4096, 512  # per block
DEPTHS = (0.25, 0.5, 0.75)  # shares of the lists read before the next look at the bounds
FEW = 0.1  # share of candidates whose scores may be completed early


def best_in_block(queries: np.ndarray, block: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its row, the rows of ``block`` that may be among its ``k`` best, and their scores.

    ``own`` marks (query, candidate) pairs that don't count. Whole numbers stay exact
    as long as the sums of their products stay below 2**53.
    """
    size = len(block)
    order = np.argsort(block, axis=0, kind="stable")
    lists = np.take_along_axis(block, order, axis=0)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(size)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    left = np.arange(len(queries))
    for depth in DEPTHS:
        read = int(size * depth)
        if size <= 2 * k or not read or not len(left):
            break
        # Positive query components read from the largest value down, negative ones from the smallest up.
        high, low = rank >= size - read, rank < read
        p, n = up[left], down[left]
        known = p @ (block * high).T + n @ (block * low).T
        most = np.where(queries[left] > 0, p * lists[size - read], n * lists[read - 1])
        least = p * lists[0] + n * lists[-1]
        unread = lambda bound: bound.sum(1)[:, None] - (bound * (p > 0)) @ high.T - (bound * (n < 0)) @ low.T
        lower = np.where(own[left], -np.inf, known + unread(least))
        upper = np.where(own[left], -np.inf, known + unread(most))
        bar = np.partition(lower, size - k, axis=1)[:, size - k]
        open_ = upper >= bar[:, None]
        done = open_.sum(1) <= FEW * size
        for i in np.flatnonzero(done):
            rows = np.flatnonzero(open_[i] & ~own[left[i]])
            yield left[i], rows, block[rows] @ queries[left[i]]
        left = left[~done]
    if len(left):  # the lists are read to their ends
        scores = queries[left] @ block.T
        for i, q in enumerate(left):
            rows = np.flatnonzero(~own[q])
            yield q, rows, scores[i][rows]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = np.array(row["ids"]), np.array(row["query_ids"])
            block, queries = (np.array(row[c], np.float64).reshape(len(i), -1) for c, i in (("vectors", ids), ("query_vectors", query_ids)))
            found: tuple[list, list, list] = ([], [], [])
            for q, rows, scores in best_in_block(queries, block, query_ids[:, None] == ids[None, :], k):
                best = rows[top := np.lexsort((ids[rows], -scores))[:k]]
                for column, values in zip(found, (np.repeat(query_ids[q], len(best)), ids[best], scores[top].astype(np.int64))):
                    column.append(values)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, count: int, prefix: str) -> DataFrame:
    """Vectors of one length in ``count`` blocks, each a row."""
    return (vectors.groupBy("length", F.pmod(F.xxhash64("id"), F.lit(count)).alias(f"{prefix}block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
            .select("length", f"{prefix}block", F.col("rows.id").alias(f"{prefix}ids"), F.flatten("rows.vector").alias(f"{prefix}vectors")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Queries are the rows where ``is_query`` holds, candidates all rows but those with
    the query's id. Each component x counts as floor(scale * x). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores the smaller id comes
    first. Rows without an id and vectors that are null, empty or hold a null or
    non-finite component take no part; vectors of different lengths are not compared.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.size(x).alias("length"), is_query.alias("asks"))
    asked, all_rows = usable.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, blocks = max(1, -(-asked // QUERIES)), max(1, -(-all_rows // CANDIDATES))
    # Every query block meets every candidate block of its length once. Each candidate block
    # is a key of its own, and a fixed number of partitions keeps them from being merged into few tasks.
    partitions = max(1, min(blocks, 8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    queries = (_blocks(usable.where("asks").drop("asks"), query_blocks, "query_")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))
    pairs = (queries.repartition(partitions, "length", "block")
             .join(_blocks(usable.drop("asks"), blocks, "").repartition(partitions, "length", "block"), ["length", "block"]))
    long = T.LongType()
    found = (pairs.select("ids", "vectors", "query_ids", "query_vectors")
             .mapInArrow(lambda b: _search(b, k), T.StructType([T.StructField(c, long) for c in ("query_id", "vec_id", "score")])))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
