"""Phrases whose words stand together more often than chance would have it.

The texts of a language are dealt into shards of a bounded size. Each shard
has an FM-index over its word ids, which lists every word sequence up to the
longest phrase with its count. Counts are summed across shards by hash, and only
sequences that are frequent as a whole are kept, so what follows is small.

A sequence is known by the keys of its two parts, the one without its last word and
the one without its first. These parts are what scores and comparisons need, and
two integers, packed into arrays, are all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.lookups import lookup
from shopflow.scratch import Scratch

SHARD_BYTES = 2**23
_ID_BITS = 21  # so many bits let the ids of three words fit into one sort key

# A-Z to lower case, tab to space, and what ends a piece to a byte that UTF-8 never has.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\xff" * len(_ENDS))


def word_ids(texts: list[bytes], normal: bytes = _NORMAL) -> tuple[np.ndarray, list[bytes]]:
    """The words of ``texts`` as numbers from 1, with 0 between pieces and around them, and the distinct words."""
    data = b"\xff".join([b"", *texts, b""]).translate(normal).replace(b"\xff", b" \xff ")
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    offsets = np.concatenate([[0], ends])
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    words = words.filter(pa.array(np.diff(offsets) > 1)).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    # The text begins with the end of a piece, which is therefore the first distinct word.
    return words.indices.to_numpy(), [w[:-1] for w in distinct[1:]]


class FMIndex:
    """The Burrows-Wheeler transform of a sequence of ids, and the interval of rows of each phrase.

    Rows are the positions of the sequence, sorted by the ids that follow, as far as
    the longest phrase (three) reaches.
    """

    def __init__(self, ids: np.ndarray):
        wide = np.concatenate([ids, ids[:2]]).astype(np.int64)
        following = wide[:-2], wide[1:-1], wide[2:]
        if ids.max() < 2**_ID_BITS:
            rows = np.argsort((following[0] << 2 * _ID_BITS) | (following[1] << _ID_BITS) | following[2], kind="stable")
        else:
            rows = np.lexsort(following[::-1])
        self.first = ids[rows]
        transform = ids[rows - 1]
        # Row number i of those that start with an id is the i-th row with that id in the transform.
        self.next_row = np.argsort(transform, kind="stable")

    def single(self) -> np.ndarray:
        """For each row, the number of the interval of its first id."""
        return np.cumsum(np.diff(self.first, prepend=self.first[0]) != 0)

    def extend_left(self, intervals: np.ndarray) -> np.ndarray:
        """The intervals of all phrases made by putting an id before those of ``intervals``."""
        rest = intervals[self.next_row]
        return np.cumsum((np.diff(self.first, prepend=self.first[0]) != 0) | (np.diff(rest, prepend=rest[0]) != 0))


def _starts(intervals: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.diff(intervals)) + 1])


def combined_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for two, the same in every shard."""
    with np.errstate(over="ignore"):
        mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (right.view(np.uint64) ^ np.uint64(0xD6E8FEB86659FD93))
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def shard_counts(texts: list[bytes], lang: str, longest: int = 3) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """For each number of words up to ``longest``: it, the keys of both parts of each sequence, counts and texts.

    A word has its key as first part and 0 as second, and only words have texts. The number
    of all words comes with an empty text.
    """
    ids, words = word_ids(texts)
    index = FMIndex(ids)
    intervals = index.single()
    starts = _starts(intervals)
    counts = np.diff(np.append(starts, len(ids)))
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    # Interval 0 belongs to the ends of pieces; the others follow in the order of ids.
    keys = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in [b"", *words]), np.uint64, len(words) + 1).view(np.int64)
    real = np.arange(len(starts)) > 0
    counts[0] = counts[1:].sum()
    yield 1, keys, np.zeros_like(keys), counts, ["", *(w.decode() for w in words)]
    for size in range(2, longest + 1):
        longer = index.extend_left(intervals)
        starts = _starts(longer)
        counts = np.diff(np.append(starts, len(ids)))
        # The rows of a phrase lie within those of the phrase without its last word.
        left, right = intervals[starts], intervals[index.next_row[starts]]
        real, left, right = real[left] & real[right], keys[left], keys[right]
        keys = combined_key(left, right)
        yield size, left[real], right[real], counts[real], []
        intervals = longer


def _count(batches: Iterator[pa.RecordBatch], bucket_bits: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}

    def counted(lang: str) -> Iterator[pa.RecordBatch]:
        size.pop(lang)
        for words, left, right, n, texts in shard_counts(held.pop(lang), lang):
            # What follows one word or phrase goes to at most 64 buckets, so busy ones are spread,
            # and its repeated key, standing in a row there, compresses to nearly nothing.
            bucket = (combined_key(left, right & 63) & (2**bucket_bits - 1)).astype(np.uint64)
            order = np.argsort((bucket << np.uint64(48)) | (left.view(np.uint64) >> np.uint64(16)))
            starts = _starts(bucket[order]) if len(order) else np.zeros(0, np.int64)
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column[order])) for column in (left, right, n)]
            texts = pa.array(texts, pa.string()).take(pa.array(order)) if texts else pa.nulls(len(order), pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[order][starts].astype(np.int32)), pa.array([words] * len(starts), pa.int32()),
                pa.array([lang if words == 1 else None] * len(starts), pa.string()), *lists, pa.ListArray.from_arrays(offsets, texts),
            ], names=["bucket", "words", "lang", "left", "right", "n", "text"])
        pa.default_memory_pool().release_unused()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            held.setdefault(lang, []).append(text.as_py() or b"")
            size[lang] = size.get(lang, 0) + len(held[lang][-1]) + 1
            if sum(size.values()) >= shard_bytes:
                yield from counted(max(size, key=size.get))
    for lang in list(held):
        yield from counted(lang)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy() for c in ("left", "right"))
        keys = np.where(batch.column("words").to_numpy() == 1, left, combined_key(left, right))
        yield batch.append_column("key", pa.array(keys))


def phrase_counts(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``words``, ``left``, ``right``, ``key``, ``n`` and, for single words, ``lang`` and ``text``.

    Holds all sequences of up to three words that occur ``least`` times, and for each
    language the number of its words, with an empty ``text``.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With at least as many buckets as partitions, and few enough that a shard fills them well.
    bits = min(max(partitions.bit_length(), 8), 16)
    shards = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text_col).mapInArrow(
        lambda batches: _count(batches, bits, shard_bytes),
        "bucket int, words int, lang string, left array<long>, right array<long>, n array<long>, text array<string>")
    # Buckets keep equal keys together, so the sums need no further exchange.
    counts = (shards.repartition("bucket").select("bucket", "words", "lang", F.inline(F.arrays_zip("left", "right", "n", "text")))
              .groupBy("bucket", "words", "lang", "left", "right", "text").agg(F.sum("n").alias("n"))
              .where((F.col("n") >= least) | (F.col("text") == "")).drop("bucket"))
    return counts.mapInArrow(_with_keys, counts.select("*", F.col("left").alias("key")).schema)


def _score(whole: str, first: str, rest: str) -> Column:
    """a * a / (first * rest) in millionths, in exact arithmetic."""
    a, l, r = (f"cast({c} as decimal(19, 0))" for c in (whole, first, rest))
    return F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how closely their words belong together.

    A-Z are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs; phrases lie within a piece. A candidate occurs ``a`` times,
    at least ``least``. Cut in two, with parts that occur ``l`` and ``r`` times, it scores
    a * a / (l * r) in millionths, rounded down; the lowest-scoring cut counts, the first of
    equal ones. A phrase is left out if a longer candidate holds it in ``covered_percent`` of
    its occurrences or more.

    Returns ``lang`` (null is ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. A null text has no words. Repeated rows count as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    counts = scratch.write(phrase_counts(docs, least, lang_col, text_col, shard_bytes), "counts")
    total = counts.where("words = 1 and text = ''").select("lang", F.col("n").alias("all_words"))
    words = counts.where("words = 1 and text <> ''")

    def part(table: DataFrame, side: str, *columns: str) -> DataFrame:
        return table.select(F.col("key").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns))

    pairs = counts.where("words = 2").select("key", "left", "right", "n")
    pairs = scratch.write(lookup(pairs, part(words, "left", "lang", "text", "n"), "left"), "pairs_left")
    pairs = scratch.write(lookup(pairs, part(words, "right", "text", "n"), "right")
                          .select("key", F.col("left_lang").alias("lang"), "n", "left_text", "right_text", "left_n", "right_n"), "pairs")
    triples = counts.where("words = 3").select("left", "right", "n")
    triples = scratch.write(lookup(triples, part(pairs, "left", "lang", "left_text", "right_text", "left_n", "n"), "left"), "triples_left")
    triples = scratch.write(lookup(triples, part(pairs, "right", "right_text", "right_n", "n"), "right"), "triples")

    covered = (triples.select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("longer"))
               .groupBy("key").agg(F.max("longer").alias("longer")))
    kept = (pairs.join(covered, "key", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
            .select("lang", F.concat_ws(" ", "left_text", "right_text").alias("phrase"), F.col("n").alias("a"),
                    F.struct(_score("n", "left_n", "right_n").alias("score"), F.lit(1).alias("cut"),
                             F.col("left_n").alias("l"), F.col("right_n").alias("r")).alias("lowest")))
    cuts = [F.struct(_score("n", l, r).alias("score"), F.lit(i).alias("cut"), F.col(l).alias("l"), F.col(r).alias("r"))
            for i, (l, r) in enumerate((("left_left_n", "right_n"), ("left_n", "right_right_n")), 1)]
    longer = triples.select(F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_left_text", "left_right_text", "right_right_text").alias("phrase"),
                            F.col("n").alias("a"), F.least(*cuts).alias("lowest"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (kept.union(longer).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
