"""Exact duplicates by merging runs of digests in a tree.

Every document belongs to one of ``RUNS`` runs. A run holds each of its digests
once, with the number of documents and the largest id among them. Each round
merges ``FAN_IN`` neighbouring runs and keeps that count and id per digest, until
one run is left. A text that a third of all documents share is therefore at most
``FAN_IN`` rows of any merge, and only digests, never texts, are exchanged.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Equality is decided by SHA-256 together with the byte length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.scratch import Scratch, free_name

RUNS = 4096
FAN_IN = 16


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(text: Column) -> Column:
    normal = ascii_lower(F.coalesce(text, F.lit("")))
    return F.struct(F.unhex(F.sha2(normal, 256)).alias("sha"), F.octet_length(normal).alias("n"))


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per digest: ``keep_id``, the largest id, and ``group_size``.

    ``digests`` has ``doc_id`` and ``digest``. A null id counts as a document and
    is kept only if its whole group has no id.
    """
    runs = RUNS
    merged = (digests.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
              .groupBy("digest", "run")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.groupBy("digest", F.floor(F.col("run") / FAN_IN).alias("run"))
                  .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``doc_id``, ``keep_id`` (largest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` (hex digest of the lower-cased
    text). Rows that repeat an id and a text are each returned and counted.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact_duplicates")
    digests = scratch.write(
        docs.select(F.col(id_col).alias("doc_id"), _digest(F.col(text_col)).alias("digest")), "digests")
    return (digests.join(merge_runs(digests), "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest.sha")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that of the largest id.

    Of rows that repeat both id and text, one stays. All columns are kept as they are.
    """
    digest, key = free_name(docs, "text_digest"), free_name(docs, "id_key")
    # Ids as text with nulls spelled out, so that the join and the removal of
    # repeated rows share one exchange of the documents.
    spelled = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    stay = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col("text_sha256").alias(digest), spelled("doc_id").alias(key)).distinct())
    return (docs.withColumn(digest, F.lower(F.hex(_digest(F.col(text_col))["sha"])))
            .withColumn(key, spelled(id_col))
            .join(stay, [digest, key], "left_semi")
            .dropDuplicates([digest, key])
            .select(*docs.columns))
