"""Packing documents into training windows next to lexically similar ones.

Documents are tokenized once and sorted by the smallest hashes of their rarer words,
over the whole table. Similar documents often agree on these, so they come to stand together,
wherever they stood before. Those of a partition are then taken in shards. A shard has an inverted index
of its token ids with BM25 weights. The window of a seed document is filled with
the unused documents that score highest against it; the last one is cut where the
window ends, and its rest seeds the next window. So every window is full but the
last of each partition, and a document's pieces lie in consecutive windows.

Shards hold a fixed number of tokens, so memory and time per document do not
depend on the size of the table.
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

from shopflow.llm.word_ids import WordBlock, WordEncoder, word_blocks
from shopflow.scratch import Scratch

SHARD_TOKENS = 2**19
K1, B = 1.2, 0.75
COMMON_SHARE = 100  # a word that more than one in so many documents has doesn't tell what they are like


def _distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which takes many times as long for plain integers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


class LexicalIndex:
    """Postings of a shard's documents: for each token id the documents and their BM25 weights."""

    def __init__(self, docs: list[np.ndarray]):
        self.size = len(docs)
        lengths = np.fromiter(map(len, docs), np.int64, len(docs))
        pairs = np.concatenate(docs).astype(np.int64) * self.size + np.repeat(np.arange(self.size), lengths)
        pairs, count = np.unique(pairs, return_counts=True)
        term, self.doc = np.divmod(pairs, self.size)
        self.terms, start, found_in = np.unique(term, return_index=True, return_counts=True)
        # A token in more than half of the documents says nothing about similarity: its weight is 0.
        rarity = np.maximum(np.log((self.size - found_in + 0.5) / (found_in + 0.5)), 0)
        self.start, self.found_in = start, np.where(rarity > 0, found_in, 0)
        length_norm = K1 * (1 - B + B * lengths[self.doc] / lengths.mean())
        self.weight = np.repeat(rarity, found_in) * count * (K1 + 1) / (count + length_norm)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document of the shard for the distinct ids of ``query``."""
        query = _distinct(query)
        at = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        at = at[self.terms[at] == query]
        many = self.found_in[at]
        ends = np.cumsum(many)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[at] - ends + many, many)
        return np.bincount(self.doc[postings], self.weight[postings], self.size)


class Packer:
    """Fills windows one after the other; pieces are (row, start, length, window, offset)."""

    def __init__(self, window: int):
        self.window, self.number, self.filled = window, 0, 0
        self.last: np.ndarray | None = None  # the document the open window ends with

    def _take(self, row: int, start: int, length: int) -> tuple[int, int, int, int, int]:
        length = min(length - start, self.window - self.filled)
        piece = (row, start, length, self.number, self.filled)
        self.filled += length
        if self.filled == self.window:
            self.number, self.filled = self.number + 1, 0
        return piece

    def pack(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
        """Places every id of ``docs``; the last window stays open for the next shard."""
        index, unused, first = LexicalIndex(docs), np.ones(len(docs), bool), 0
        ranked: list[int] = []
        while True:
            if self.filled == 0:
                while first < len(docs) and not unused[first]:
                    first += 1
                row, ranked = first, []
            else:
                if not ranked:
                    order = np.argsort(-np.where(unused, index.scores(self.last), -1), kind="stable")
                    ranked = order[: np.count_nonzero(unused)][::-1].tolist()
                row = ranked.pop() if ranked else len(docs)
            if row == len(docs):
                return
            unused[row], self.last, start = False, docs[row], 0
            while start < len(docs[row]):
                opens = self.filled == 0
                piece = self._take(row, start, len(docs[row]))
                start += piece[2]
                if opens:
                    ranked = []  # a new window has a new seed
                yield piece


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    packer, first_window = Packer(window), TaskContext.get().partitionId() << 33

    def packed(ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
        row, start, length, number, offset = map(np.array, zip(*packer.pack(docs)))
        return pa.RecordBatch.from_arrays([
            pa.array([ids[r] for r in row], id_type), pa.array(start), pa.array(length),
            pa.array([docs[r][s : s + n].astype("<u4").tobytes() for r, s, n in zip(row, start, length)], pa.binary()),
            pa.array([len(docs[r]) for r in row], pa.int64()), pa.array(number + first_window), pa.array(offset),
        ], names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    ids, docs, held = [], [], 0
    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, wide, tokens in zip(*(batch.column(i).to_pylist() for i in range(3))):
            ids.append(doc_id)
            docs.append(np.frombuffer(tokens, "<u4" if wide else "<u2"))
            held += len(docs[-1])
            if held >= SHARD_TOKENS:
                yield packed(ids, docs)
                ids, docs, held = [], [], 0
    if docs:
        yield packed(ids, docs)


def _word_hashes(block: WordBlock) -> np.ndarray:
    """A hash of each distinct word in lower case; 0 for the empty one."""
    words = block.distinct.to_numpy(zero_copy_only=False).tolist()
    return np.fromiter((0 if w == " " else xxhash.xxh3_64_intdigest(w.lower()) for w in words), np.uint64, len(words))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a block each word stands."""
    for batch in batches:
        for block in word_blocks(batch.column(0)):
            hashes, word = np.unique(_word_hashes(block), return_inverse=True)
            text = np.repeat(np.arange(len(block.ends)), np.diff(block.ends, prepend=0))
            found = _distinct(text * len(hashes) + word[block.which]) % len(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(found, minlength=len(hashes)))],
                                             names=["word", "documents"])


def _common_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that more than one in ``COMMON_SHARE`` documents have.

    There are fewer of them than ``COMMON_SHARE`` times the distinct words of an average document.
    """
    counts = texts.mapInArrow(_count_documents, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    least = max(texts.count() / COMMON_SHARE, 1)
    return np.sort(np.array([r.word for r in counts.where(F.col("documents") > least).select("word").collect()], np.int64).view(np.uint64))


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    encoder, most = WordEncoder(tokenizer), np.uint64(2**64 - 1)
    for batch in batches:
        first = 0
        for block in word_blocks(batch.column(1)):
            docs = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(block)]
            wide = [bool(ids.max() >= 2**16) for ids in docs]
            hashes = _word_hashes(block)
            known = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else False
            usual = known | (hashes == 0)
            starts = np.append(0, block.ends[:-1])
            # Every text holds one place at least. Mixed once more, the same words have another order.
            orders = [np.minimum.reduceat(np.where(usual, most, h)[block.which], starts) for h in (hashes, hashes * np.uint64(0x9E3779B97F4A7C15))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(docs)), pa.array(wide),
                pa.array([ids.astype("<u4" if w else "<u2").tobytes() for ids, w in zip(docs, wide)], pa.binary()),
                *(pa.array(order.view(np.int64)) for order in orders),
            ], names=["doc_id", "wide", "tokens", "least_word", "next_word"])
            first += len(docs)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence of at most ``window`` tokens.

    A document is the token ids of its text and ``end_id``; a null text counts as
    empty, so its document is ``end_id`` alone. Returns ``doc_id``, ``start`` (ids of
    the document before the piece), ``length``, ``token_ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (position there). Every id
    of every row, repeated rows included, lies in exactly one piece. ``tokenizer`` is
    a ``tokenizers`` JSON file that every executor can read and that drops white space.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    long, id_field = T.LongType(), T.StructField("doc_id", docs.schema[id_col].dataType)
    common = _common_words(docs.select(text_col))
    tokenized = scratch.write(docs.select(id_col, text_col).mapInArrow(
        lambda batches: _tokenize(batches, tokenizer, end_id, common),
        T.StructType([id_field, T.StructField("wide", T.BooleanType()), T.StructField("tokens", T.BinaryType()),
                      T.StructField("least_word", long), T.StructField("next_word", long)])), "tokenized")
    # The hash of the id comes last in the order, so a large group of similar documents can fill many partitions.
    order = ("least_word", "next_word", F.xxhash64("doc_id"))
    together = (tokenized.repartitionByRange(max(tokenized.rdd.getNumPartitions(), 1), *order).sortWithinPartitions(*order)
                .select("doc_id", "wide", "tokens"))
    schema = T.StructType([
        id_field, T.StructField("start", long), T.StructField("length", long),
        T.StructField("token_ids", T.BinaryType()), T.StructField("doc_tokens", long),
        T.StructField("sequence_id", long), T.StructField("offset", long)])
    return together.mapInArrow(lambda batches: _pack(batches, window), schema)
