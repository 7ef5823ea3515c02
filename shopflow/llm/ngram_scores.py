"""Language-model scores of documents from n-gram counts, with stupid backoff.

The model counts every word and word pair of all documents. A document is scored
by what the others hold: its own uses are taken off each count, so no text vouches
for itself. A pair that no other document has backs off to its second word, and a
word that no other document has counts as seen once.

Documents come in blocks. A block sends each of its distinct n-grams once, as a
64-bit hash with a count, to the bucket of that hash. The bucket adds up the counts
of all blocks and sends the totals back in the same order. Frequent words are
therefore one entry per block, and texts are never shuffled: a block travels as
word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.phrases import combined_key, word_ids

BACKOFF = 0.4
BLOCK_BYTES = 2**23  # of text; a longer document is a block of its own
BUCKET_BYTES = 2**22  # of text, whose n-grams one bucket counts on average
LEAST_BUCKETS = 64
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed by byte position, as the high bytes are mostly zero."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


class Block:
    """The n-grams of some texts, given as word numbers with a 0 before, between and after the texts.

    ``hashes`` belong to the word numbers. The n-grams are the words by number, then the
    distinct pairs; number 0 counts all words.
    """

    def __init__(self, words: np.ndarray, hashes: np.ndarray):
        self.words, self.distinct = words.astype(np.int64), len(hashes)
        self.inside = (self.words[:-1] > 0) & (self.words[1:] > 0)
        codes = (self.words[:-1] * self.distinct + self.words[1:])[self.inside]
        codes, self.pairs, pair_counts = np.unique(codes, return_inverse=True, return_counts=True)
        counts = np.bincount(self.words, minlength=self.distinct)
        counts[0] = counts[1:].sum()
        signed = hashes.view(np.int64)
        pair_keys = combined_key(signed[codes // self.distinct], signed[codes % self.distinct])
        keys = np.concatenate([hashes, pair_keys.view(np.uint64)])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.counts = keys[self.order], np.concatenate([counts, pair_counts])[self.order]

    def scores(self, sorted_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its number of words and the log2 of its score, given the totals of ``keys``."""
        totals = np.empty(len(sorted_totals), np.int64)
        totals[self.order] = sorted_totals
        real, text = self.words > 0, np.cumsum(self.words == 0) - 1
        lengths = np.bincount(text[real], minlength=text[-1])

        def elsewhere(ngrams: np.ndarray, owner: np.ndarray, total: np.ndarray) -> np.ndarray:
            _, at, own = np.unique(owner * len(totals) + ngrams, return_inverse=True, return_counts=True)
            return total[ngrams] - own[at]

        word = elsewhere(self.words, text, totals[: self.distinct])
        pair = elsewhere(self.pairs, text[1:][self.inside], totals[self.distinct :])
        score = BACKOFF * np.maximum(word, 1) / np.maximum(totals[0] - np.append(lengths, 0), 1)[text]
        seen, second = pair > 0, np.flatnonzero(self.inside) + 1
        # A pair is never more frequent than its first word, unless hashes collide.
        score[second[seen]] = pair[seen] / np.maximum(word[second[seen] - 1], pair[seen])
        return lengths, np.bincount(text[real], np.log2(score[real]), minlength=len(lengths)).astype(np.float64)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    # Numbers of partition and block, so that a block computed again keeps its name.
    name = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0

    def block(id_type: pa.DataType) -> pa.RecordBatch:
        words, distinct = word_ids(texts, _SPACES)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in [b"", *distinct]), np.uint64, len(distinct) + 1)
        return pa.RecordBatch.from_arrays([
            pa.array([name]), pa.array([ids], pa.list_(id_type)), pa.array([len(words)]), pa.array([_pack(words)]), pa.array([hashes.tobytes()]),
        ], names=["block", "ids", "length", "words", "hashes"])

    for batch in batches:
        id_type = batch.column(0).type
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            ids.append(i)
            texts.append(text.as_py() or b"")
            size += len(texts[-1]) + 1
            if size >= block_bytes:
                yield block(id_type)
                ids, texts, size, name = [], [], 0, name + 1
    if ids:
        yield block(id_type)


def _read_block(row: dict) -> Block:
    return Block(_unpack(row["words"], row["length"]), np.frombuffer(row["hashes"], np.uint64))


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block by bucket, which is a range of hashes."""
    firsts = np.array([-(-(i << 64) // buckets) for i in range(buckets)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            block = _read_block(row)
            bounds = [*np.searchsorted(block.keys, firsts).tolist(), len(block.keys)]
            rows = [{"bucket": i, "block": row["block"], "size": b - a, "counts": _pack(block.counts[a:b]),
                     "keys": _pack(np.diff(block.keys[a:b], prepend=np.uint64(0)))} for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("size", pa.int64()),
                                                              ("keys", pa.binary()), ("counts", pa.binary())]))


def _add_up(parts: pa.Table) -> pa.Table:
    """The totals of one bucket, for each block in the order of its keys."""
    sizes = parts["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k.as_py(), n)) for k, n in zip(parts["keys"], sizes)])
    counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(parts["counts"], sizes)])
    _, at = np.unique(keys, return_inverse=True)
    totals = np.split(np.bincount(at, counts).astype(np.int64)[at], np.cumsum(sizes)[:-1])
    return pa.table({"block": parts["block"], "bucket": parts["bucket"], "size": parts["size"], "totals": pa.array([_pack(t) for t in totals])})


def _score(block: pa.Table, totals: pa.Table) -> pa.Table:
    row = block.to_pylist()[0]
    parts = totals.sort_by("bucket").to_pylist()
    n_words, log_score = _read_block(row).scores(np.concatenate([_unpack(p["totals"], p["size"]) for p in parts]))
    return pa.table({"doc_id": pa.array(row["ids"], block["ids"].type.value_type), "n_words": n_words, "log_score": log_score})


def ngram_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_score`` (sum of log2 scores) and ``bits_per_word``.

    The higher ``bits_per_word``, the less the text is like the others. Texts without
    words, null included, have a score of 0 and no bits per word. Every row is a document
    of its own, also where rows repeat, so copies make each other look usual.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    id_type = texts.schema["doc_id"].dataType
    # Both uses of the blocks read the same exchange.
    blocks = texts.mapInArrow(
        lambda batches: _blocks(batches, block_bytes), T.StructType().add("block", "long").add("ids", T.ArrayType(id_type))
        .add("length", "long").add("words", "binary").add("hashes", "binary")).repartition("block")
    totals = (blocks.mapInArrow(lambda batches: _deal(batches, buckets), "bucket int, block long, size long, keys binary, counts binary")
              .groupBy("bucket").applyInArrow(_add_up, "block long, bucket int, size long, totals binary"))
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score, T.StructType().add("doc_id", id_type).add("n_words", "long").add("log_score", "double"))
    return scored.withColumn("bits_per_word", F.when(F.col("n_words") > 0, -F.col("log_score") / F.col("n_words")))
