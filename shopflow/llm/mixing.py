"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are lined up by size,
every document is as long on that line as the copies expected of it, and one
random offset shifts a grid of whole numbers over the line: a document is taken
once for every grid point that falls on it. Neighbours on the line have similar
sizes, so the words taken stay within about one document of the target.

The position on the line is a sum of three counts (smaller size classes, earlier
blocks of the class, earlier documents of the block), so no source, however
large, is ever numbered in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.scratch import Scratch, free_name

SPACE = r"[\x20\x09-\x0D]+"
BLOCKS = 1024  # per source and size class


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in ``text``; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, SPACE))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """The ``target`` of each row of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` of all words. A target stops at ``max_repeat`` times its source's
    size; what is left over goes to the others by weight. So there is one number
    of words per unit of weight at which each source gets that or its limit:
    sources are taken in the order in which they meet their limit, until one
    stays below it.
    """
    table = [F.lit(float(w)) for w in weights]
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    total = Window.partitionBy(F.lit(0))
    weighed = (sizes
               .withColumn("weight", F.get(F.array(*table), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
               .withColumn("level", F.col("limit") / F.col("weight")))
    before = (Window.partitionBy(F.lit(0)).orderBy("level", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    limited = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    light = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per_weight = (F.sum("source_size").over(total) * F.lit(float(share)) - limited) / (F.sum("weight").over(total) - light)
    return (weighed.withColumn("per_weight", per_weight)
            .withColumn("per_weight", F.max(F.when(F.col("per_weight") <= F.col("level"), F.col("per_weight"))).over(total))
            .withColumn("target", F.least("limit", F.coalesce(F.col("per_weight") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def _spelled(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def sample_counts(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  max_repeat: float = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with how often the mix takes each row, and the names of the new columns.

    The new columns are ``size``, ``source_size``, ``target`` and ``copies``; a name
    that ``docs`` already uses is lengthened. The same rows and seed give the same
    mix. A null source is a source of its own. A source without words has target 0
    and its documents are not taken. ``share`` may not exceed ``max_repeat``.
    """
    new = {c: free_name(docs, c) for c in ("size", "source_size", "target", "copies")}
    key, cls, block, start, rate = (free_name(docs, c) for c in ("source_key", "size_class", "size_block", "line_start", "line_rate"))
    size = F.col(new["size"])
    # Sizes that agree in their seven leading bits form one class.
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - 7, F.lit(0))).cast("long")
    sized = (docs.withColumn(new["size"], word_count(F.col(text_col)))
             .withColumn(key, _spelled(F.col(source_col)))
             .withColumn(cls, size - size % unit)
             .withColumn(block, F.pmod(F.xxhash64(id_col), F.lit(BLOCKS))))
    # Written once, so that the windows below don't count the words of all texts again.
    blocks = Scratch(docs.sparkSession, "mixing").write(sized.groupBy(key, cls, block).agg(
        F.count("*").alias("n"), F.sum(size).alias("words"), F.first(source_col).alias("source")), "blocks")
    classes = blocks.groupBy(key, cls).agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"), F.first("source").alias("source"))
    targets = source_targets(classes.groupBy(key).agg(F.first("source").alias("source"),
                                                      F.sum("words").alias("source_size")).drop(key),
                             weights, share, max_repeat)
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    class_start = classes.select(key, cls, F.coalesce(F.sum("n").over(earlier(key, cls)), F.lit(0)).alias("class_start"))
    block_start = blocks.select(key, cls, block, F.coalesce(F.sum("n").over(earlier(key, cls, block)), F.lit(0)).alias("block_start"))
    line = (block_start.join(class_start, [key, cls])
            .join(targets.withColumn(key, _spelled(F.col("source"))).drop("source"), key)
            .select(key, cls, block, (F.col("block_start") + F.col("class_start")).alias(start),
                    F.col("source_size").alias(new["source_size"]), F.col("target").alias(new["target"])))
    offset = random.Random(seed).randrange(1024) / 1024
    in_block = Window.partitionBy(key, cls, block).orderBy(size, id_col)
    at = lambda rank: F.floor(rank * F.col(rate) + F.lit(offset))
    position = F.col(start) + F.row_number().over(in_block)
    mixed = (sized.join(line, [key, cls, block])
             .withColumn(rate, F.when(F.col(new["source_size"]) > 0, F.col(new["target"]) / F.col(new["source_size"])).otherwise(0.0))
             .withColumn(start, position)
             .withColumn(new["copies"], F.least(at(F.col(start)) - at(F.col(start) - 1), F.ceil(rate)))
             .select(*docs.columns, *new.values()))
    return mixed, new


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    mixed, new = sample_counts(docs, **settings)
    copy = free_name(mixed, "copy")
    return (mixed.where(F.col(new["copies"]) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(new["copies"]).cast("int"))))
            .select(*docs.columns))
