"""Packing whole documents into as few training sequences as possible by local search.

Pieces of documents are dealt at random into shards of a fixed number, and each
shard is packed on its own. Its pieces first go where they fit best, in the order
they come. Then the search takes the emptiest sequence and tries to move its pieces
into the others: into a gap, in exchange for a smaller piece, or two pieces for one.
Every step makes a fuller sequence fuller still, so the sum of squared fills grows,
the search ends, and sequences run empty.

A shard leaves at most a few sequences underfull, whatever the size of the table.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopflow.llm.word_ids import WordEncoder
from shopflow.scratch import Scratch

SHARD_PIECES = 2**13
DOCS_AT_ONCE = 256
PAIRED = 12  # the largest pieces of an emptied sequence are also tried in pairs


def first_packing(lengths: np.ndarray, window: int) -> np.ndarray:
    """A sequence for each piece: the fullest one with room for it, or a new one."""
    place, count = np.empty(len(lengths), np.int64), 0
    gaps: list[tuple[int, int]] = []
    for piece, length in enumerate(lengths.tolist()):
        at = bisect_left(gaps, (length, -1))
        if at < len(gaps):
            gap, place[piece] = gaps.pop(at)
        else:
            gap, place[piece], count = window, count, count + 1
        if gap > length:
            insort(gaps, (gap - length, int(place[piece])))
    return place


class Search:
    """Exchanges between the sequences of a shard that are not full."""

    def __init__(self, lengths: np.ndarray, place: np.ndarray, window: int):
        self.lengths, self.place = lengths, place
        self.fill = np.bincount(place, lengths).astype(np.int64)
        self.window = window
        used = np.flatnonzero(self.fill < window)
        # Each open sequence also holds a piece of length 0, so that a move is an exchange for it.
        self.piece = np.concatenate([np.flatnonzero(self.fill[place] < window), np.full(len(used), -1)])
        self.length = np.where(self.piece < 0, 0, lengths[self.piece])
        self.home = np.where(self.piece < 0, 0, place[self.piece])
        self.home[self.piece < 0] = used

    def _best(self, source: int, length: int) -> int:
        """The piece to take for pieces of ``length`` tokens from ``source``, or -1: the one that raises squared fill most."""
        more = length - self.length
        fill = self.fill[self.home]
        gain = np.where((more > 0) & (fill + more <= self.window) & (self.home != source), more * (fill - self.fill[source] + more), 0)
        best = int(gain.argmax())
        return best if gain[best] > 0 else -1

    def _exchange(self, source: int, given: list[int], taken: int) -> None:
        target, moved = self.home[taken], self.length[given].sum() - self.length[taken]
        self.home[given] = target
        if self.length[taken]:
            self.home[taken] = source
        self.fill[source] -= moved
        self.fill[target] += moved

    def empty(self, source: int) -> bool:
        """Whether all pieces of ``source`` found another place."""
        while self.fill[source]:
            own = np.flatnonzero((self.home == source) & (self.length > 0))
            own = own[np.argsort(-self.length[own], kind="stable")]
            # Of pieces with the same length, one speaks for all.
            single = own[np.unique(-self.length[own], return_index=True)[1]].tolist()
            for given in chain(([a] for a in single), map(list, combinations(own[:PAIRED].tolist(), 2))):
                taken = self._best(source, int(self.length[given].sum()))
                if taken >= 0:
                    self._exchange(source, given, taken)
                    break
            else:
                return False
        return True

    def run(self) -> np.ndarray:
        """The place of each piece once no sequence can be emptied any more."""
        stuck = np.zeros(len(self.fill), bool)
        while True:
            source = int(np.where(stuck | (self.fill == 0), self.window, self.fill).argmin())
            if stuck[source] or self.fill[source] in (0, self.window):
                break
            stuck[source] = not self.empty(source)
        real = self.piece >= 0
        self.place[self.piece[real]] = self.home[real]
        return self.place


def _split(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = WordEncoder(tokenizer), np.array([end_id], np.uint32)

    def rows(doc_ids: list[pa.Scalar], docs: list[np.ndarray]) -> pa.RecordBatch:
        cuts = [(d, n, n * window) for d, ids in enumerate(docs) for n in range(-(-len(ids) // window))]
        parts = [docs[d][start : start + window] for d, _, start in cuts]
        return pa.RecordBatch.from_arrays([
            pa.array([doc_ids[d] for d, _, _ in cuts], id_type), pa.array([n for _, n, _ in cuts], pa.int32()),
            pa.array([start for _, _, start in cuts], pa.int64()), pa.array(map(len, parts), pa.int64()),
            pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
        ], names=["doc_id", "piece", "start", "length", "token_ids"])

    for batch in batches:
        id_type, doc_ids, docs, first = batch.column(0).type, batch.column(0).to_pylist(), [], 0
        for ids in encoder.ids(batch.column(1)):
            docs.append(np.concatenate([ids, end]))
            if len(docs) == DOCS_AT_ONCE:
                yield rows(doc_ids[first : first + len(docs)], docs)
                first, docs = first + len(docs), []
        if docs:
            yield rows(doc_ids[first:], docs)


def document_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document and ``end_id``, cut only where they exceed ``window``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit). A null text counts as empty,
    so its document is ``end_id`` alone. Repeated rows are documents of their own.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(lambda batches: _split(batches, tokenizer, window, end_id), schema)


def _place(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 33

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal first
        shard = pa.Table.from_batches(held)
        lengths = shard["length"].to_numpy()
        place = Search(lengths, first_packing(lengths, window), window).run()
        order = np.argsort(place, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        opens = np.flatnonzero(np.diff(place[order], prepend=-1))
        offset = before - np.repeat(before[opens], np.diff(np.append(opens, len(order))))
        result = shard.take(order).append_column("sequence_id", pa.array(place[order] + first)).append_column("offset", pa.array(offset))
        first += len(lengths)
        yield from result.to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 2 * SHARD_PIECES:
            yield from packed(held)
            held, rows = [], 0
    if rows:
        yield from packed(held)


def place_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is packed into and its ``offset`` there, without gaps.

    ``pieces`` has a ``length`` of 1 to ``window`` in each row; its other columns stay as they are.
    """
    scratch = Scratch(pieces.sparkSession, "best_fit")
    pieces = scratch.write(pieces, "pieces")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    shards = -(-pieces.count() // SHARD_PIECES)
    return pieces.repartition(max(shards, 1)).mapInArrow(lambda batches: _place(batches, window), schema)


def pack_best_fit(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of ``document_pieces`` with their places in as few sequences as the search finds.

    An empty table gives an empty result.
    """
    return place_pieces(document_pieces(docs, tokenizer, window, end_id, id_col, text_col), window)
