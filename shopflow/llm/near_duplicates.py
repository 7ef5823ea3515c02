"""Near duplicates by MinHash, banding and connected components.

A document is its set of word shingles. ``BANDS * ROWS`` universal hash minima
make its signature, and documents that agree on all minima of a band share a
bucket. Documents at the similarity threshold of 0.8 meet in some bucket with a
probability of 99.6 %, at 0.5 with 11 %; every link is confirmed on the full sets.

Groups of copies, however large, are never expanded into pairs:

1. Documents with equal sets are one node.
2. Each node is compared with one node it shares buckets with, the smallest of
   such a bucket, and links that hold are joined into components.
3. A bucket whose nodes are in one component is finished. In any other bucket,
   nodes outside its largest component ask for links that step 2 missed. They
   are sent to that component, not to each of its nodes: an inverted index over
   shingles tells how many each node there shares with the one that asks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.components import connected_components
from shopflow.scratch import Scratch, free_name

BANDS, ROWS = 30, 8
SIMILARITY = 80  # per cent
# Share of equal minima below which a pair at the threshold practically never falls (seven deviations).
LEAST_AGREEMENT = 0.62

TEXTS_AT_ONCE = 64
SHINGLES_AT_ONCE = 2**18  # about as many are indexed, and ask, in one group
_SLICE = 4096  # shingles hashed at once, which bounds memory for long texts


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words is one shingle; a text without words has none.
    """
    # For bytes, lower() and split() know ASCII only, as wanted.
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    rolled = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
        rolled += hashes[i : len(hashes) - size + 1 + i]
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled)


class _MinHash:
    def __init__(self) -> None:
        rng = np.random.default_rng(7)
        self.factor = rng.integers(0, 2**31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = rng.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
        self.mix = rng.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        short = shingles.astype(np.uint32)
        least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
        for i in range(0, len(short), _SLICE):
            np.minimum(least, (short[i : i + _SLICE] * self.factor + self.shift).min(axis=1), out=least)
        return least

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        mixed = (minima.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * self.mix
        mixed ^= mixed >> np.uint64(31)
        return (mixed.sum(axis=1) * np.uint64(0x94D049BB133111EB)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    minhash = _MinHash()

    def packed(ids: pa.Array, rows: list) -> pa.RecordBatch:
        sets, minima = [r[0] for r in rows], [r[1] for r in rows]
        return pa.RecordBatch.from_arrays([
            ids,
            pa.array([s[0] for s in sets], pa.int64()),
            pa.array([s[1] for s in sets], pa.binary()),
            pa.array([m.astype(np.uint8).tobytes() for m in minima], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, BANDS * len(rows) + 1, BANDS, dtype=np.int32),
                                     np.concatenate([minhash.buckets(m) for m in minima])),
        ], names=["node", "n", "set_key", "signature", "buckets"])

    for batch in batches:
        rows = []
        for text in batch.column(1).cast(pa.binary()):
            shingles = shingle_hashes(text.as_py() or b"", words)
            rows.append(((len(shingles), xxhash.xxh3_128_digest(shingles)), minhash.minima(shingles)))
        if rows:
            yield packed(batch.column(0), rows)


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            sets = [shingle_hashes(t or b"", words).view(np.int64) for t in part.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures agree often enough to be worth a look at the full sets."""
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                           for c in ("left_signature", "right_signature"))
            close = (left == right).mean(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(close))


def _sets(texts: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """The shingles of the texts whose ``node`` is in ``asked``."""
    schema = T.StructType([texts.schema["node"], T.StructField("shingles", T.ArrayType(T.LongType()))])
    return texts.join(asked, "node", "left_semi").mapInArrow(lambda b: _shingles(b, words), schema)


def _confirmed(pairs: DataFrame, signed: DataFrame, texts: DataFrame, words: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets reach the similarity.

    Sets are made only for documents whose signatures agree with another one's.
    """
    def joined(df: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end, side in (("a", "left"), ("b", "right")):
            df = df.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{side}_{column}")), end)
        return df

    ends = pairs.select("a", "b").schema
    close = scratch.write(joined(pairs.select("a", "b"), signed, "signature")
                          .select("a", "b", "left_signature", "right_signature").mapInArrow(_agree, ends), f"{name}_close")
    asked = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = scratch.write(_sets(texts, asked, words), f"{name}_sets")
    both = F.size(F.array_intersect("left_shingles", "right_shingles"))
    union = F.size("left_shingles") + F.size("right_shingles") - both
    links = scratch.write(joined(close, sets, "shingles").where(100 * both >= SIMILARITY * union).select("a", "b"), name)
    scratch.drop(f"{name}_close", f"{name}_sets")
    return links


def _linked_components(rows: pa.Table) -> pa.Table:
    """Pairs of components with a link between a row that ``asks`` and one that doesn't, as few as join them all."""
    rows = rows.combine_chunks()
    asks = rows["asks"].to_numpy()
    components = rows["component"].combine_chunks().dictionary_encode()
    names, component = components.dictionary, components.indices.to_numpy()
    sets = rows["shingles"].combine_chunks()
    start, shingles = sets.offsets.to_numpy(), sets.values.to_numpy()
    size = np.diff(start)
    owner = np.repeat(np.arange(len(size)), size)
    indexed = ~asks[owner]
    order = np.argsort(shingles[indexed], kind="stable")
    postings, owner = shingles[indexed][order], owner[indexed][order]
    joined, links = np.arange(len(names)), []
    for row in np.flatnonzero(asks):
        own = shingles[start[row] : start[row + 1]]
        first, many = np.searchsorted(postings, own), np.searchsorted(postings, own, "right")
        many -= first
        ends = np.cumsum(many)
        found = owner[np.arange(ends[-1]) + np.repeat(first - ends + many, many)]
        both = np.bincount(found, minlength=len(size))
        similar = component[(both > 0) & (100 * both >= SIMILARITY * (size + len(own) - both))]
        for other in np.unique(similar):
            here, there = joined[component[row]], joined[other]
            if here != there:
                links.append((component[row], other))
                joined[joined == there] = here
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": names.take(pa.array(ends[:, 0])), "b": names.take(pa.array(ends[:, 1]))})


def _missed_links(placed: DataFrame, texts: DataFrame, words: int, scratch: Scratch) -> DataFrame:
    """Links (``a``, ``b``) between the components that share a bucket in ``placed``."""
    largest = (placed.groupBy("bucket", "component").count()
               .groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components"))
               .where("components > 1").select("bucket", F.col("top.component").alias("main")))
    near = scratch.write(placed.join(largest, "bucket").select("main", "node", "n", "component").distinct(), "near")
    sets = scratch.write(_sets(texts, near.select("node").distinct(), words), "near_sets")

    # A large group is cut into parts: each indexed part meets each part of those that ask.
    outside = F.col("component") != F.col("main")
    parts = lambda n: F.ceil(F.coalesce(n, F.lit(0)) / SHINGLES_AT_ONCE).cast("int")
    groups = near.groupBy("main").agg(parts(F.sum("n")).alias("indexed"), parts(F.sum(F.when(outside, F.col("n")))).alias("asking"))
    part = lambda of: F.pmod(F.xxhash64("node"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    near = near.join(groups, "main")
    roles = (near.select("main", "node", "component", F.lit(False).alias("asks"), part("indexed").alias("i"), every("asking").alias("j"))
             .union(near.where(outside).select("main", "node", "component", F.lit(True), every("indexed"), part("asking"))))
    ends = T.StructType([T.StructField(c, placed.schema["node"].dataType) for c in ("a", "b")])
    links = scratch.write(roles.join(sets, "node").select("main", "i", "j", "component", "asks", "shingles")
                          .groupBy("main", "i", "j").applyInArrow(_linked_components, ends), "more_links")
    scratch.drop("near", "near_sets")
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the component of near duplicates it is in.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, itself included) and ``kept`` (whether it is that document).
    Documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least 0.8. A text without words, null included, is
    linked with nothing; so is a row without an id, whose component is null and
    which is kept. Rows that repeat an id are returned as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("node", id_type), T.StructField("n", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("signature", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType()))])
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    signed = scratch.write(texts.mapInArrow(lambda b: _sign(b, shingle_words), schema), "signed")

    present = signed.where("n > 0 and node is not null")
    least = present.groupBy("set_key").agg(F.min("node").alias("first"))
    nodes = (present.select("node", "n", "set_key", "buckets").join(least, "set_key").where("node = first")
             .dropDuplicates(["node"]).select("node", "n", F.explode("buckets").alias("bucket")))
    nodes = scratch.write(nodes, "nodes")
    shared = nodes.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = scratch.write(nodes.join(shared, "bucket").select("bucket", "node", "n", "first"), "members")
    scratch.drop("nodes")

    # The partner that a node meets most often is the likeliest to be similar.
    partner = (members.where("node <> first").groupBy("node", "first").count()
               .groupBy("node").agg(F.max(F.struct("count", "first")).alias("best"))
               .select(F.col("best.first").alias("a"), F.col("node").alias("b")))
    links = _confirmed(partner, signed, texts, shingle_words, scratch, "links")
    found = connected_components(links, scratch, "first_components")

    placed = (members.join(found, "node", "left")
              .select("bucket", "node", "n", F.coalesce("component", "node").alias("component")))
    placed = scratch.write(placed, "placed")
    scratch.drop("members")
    more = _missed_links(placed, texts, shingle_words, scratch)
    components = connected_components(
        found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), scratch, "components")

    result = (signed.select("node", "n", "set_key").join(least, "set_key", "left")
              .withColumn("first", F.when(F.col("n") > 0, F.col("first")))
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .select(F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"),
                      F.when(F.col("node").isNotNull(), F.coalesce("component", "first", "node")).alias("component_id")))
    result = scratch.write(result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), "result")
    scratch.drop("signed", "placed")
    return result


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near duplicates, the one with the smallest id.

    Rows without an id stay, and so do rows that repeat the id of a document that stays.
    """
    key = free_name(docs, "dropped_id")
    dropped = near_duplicates(docs, shingle_words, id_col, text_col).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, docs[id_col] == F.col(key), "left_anti")
