"""Best-fit packing: exact ids, sequences without gaps, and few of them. All texts are made up for the test."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopflow.llm.best_fit import Search, first_packing, pack_best_fit, place_pieces
from shopflow.llm.word_ids import WordEncoder

DOCS = "doc_id long, text string, length string, shard int"
PARTS = ["a", "B", "it's", "'S", "'sun", "\"'re", " ", "  ", "\t", "\n", "é", "É", "İ", "İ", "ß", "n", "̃",
         "<|endoftext|>", "<|ENDOFTEXT|>", "1", "23", "٣", " ", "　", "中文", "\x00", "\x85", "?!", "'", "😀", "<", "|>",
         "ΑΣ", "​", "</w>", "×", "Þ", "ÿ"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library(tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(5000)] + ["word, " * 50_000]
    library = Tokenizer.from_file(tokenizer)
    found = list(WordEncoder(tokenizer).ids(pa.array([*texts, None])))
    assert [ids.tolist() for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] + [[]]


def test_tokenizers_of_other_kinds_are_refused():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        WordEncoder(path)


def least_sequences(lengths, window):
    """By trying every way to pack a few pieces."""
    best = len(lengths)
    def fill(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + rest[0] <= window:
                fill(rest[1:], [*bins[:i], bins[i] + rest[0], *bins[i + 1:]])
        fill(rest[1:], [*bins, rest[0]])
    fill(sorted(lengths, reverse=True), [])
    return best


def test_search_comes_near_the_least_number_of_sequences():
    rng, more = np.random.default_rng(5), 0
    for _ in range(200):
        lengths = rng.integers(1, 21, 9)
        place = Search(lengths, first_packing(lengths, 20), 20).run()
        fill = np.bincount(place, lengths)
        assert fill.max() <= 20 and fill.sum() == lengths.sum()
        more += (fill > 0).sum() - least_sequences(lengths.tolist(), 20)
    assert more <= 10  # one case in twenty


def test_search_empties_sequences_that_best_fit_leaves():
    lengths = np.random.default_rng(6).integers(1, 1500, 4000)
    first = first_packing(lengths, 2048)
    place = Search(lengths, first.copy(), 2048).run()
    assert len(set(place)) <= -(-lengths.sum() // 2048) + 2 < len(set(first))


@pytest.mark.parametrize("length", [1, 1100, 2048])
def test_equal_pieces_end_the_search(length):
    lengths = np.full(5000, length)
    place = Search(lengths, first_packing(lengths, 2048), 2048).run()
    assert len(set(place)) == -(-5000 // (2048 // length))


def test_every_id_lies_in_one_place(spark, tokenizer):
    texts = ["", None, "a b c", "a b c", "one two three " * 100, "x<|endoftext|>y", *("word " * (n % 30) for n in range(60))]
    rows = [(i, t, "other", 7) for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, "a b c", "again", None)]
    docs = spark.createDataFrame(rows, DOCS)
    packed = pack_best_fit(docs, tokenizer, window=64).collect()
    library = Tokenizer.from_file(tokenizer)
    want = sorted([*library.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows)
    found = []
    for p in sorted(packed, key=lambda p: (str(p.doc_id), p.piece)):
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == 64 * p.piece
        if p.piece:
            found[-1] += ids
        else:
            found.append(ids)
    assert sorted(found) == want
    sequences = itertools.groupby(sorted(packed, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id)
    fills = []
    for _, pieces in sequences:
        at = 0
        for p in pieces:
            assert p.offset == at
            at += p.length
        fills.append(at)
    assert max(fills) <= 64 and len(fills) <= -(-sum(fills) // 64) + 1


def test_an_empty_table_gives_no_sequences(spark, tokenizer):
    assert pack_best_fit(spark.createDataFrame([], DOCS), tokenizer).count() == 0


def test_columns_of_pieces_stay(spark):
    pieces = spark.range(100).selectExpr("id as length", "'x' as place", "id as shard").where("length > 0")
    placed = place_pieces(pieces, window=100)
    assert placed.columns == ["length", "place", "shard", "sequence_id", "offset"]
    assert placed.agg({"length": "sum"}).first()[0] == 4950
