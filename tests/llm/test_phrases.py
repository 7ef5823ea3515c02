"""Phrases and their figures equal those of plain counting. All texts are made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import phrases
from shopflow.llm.phrases import collocations

DOCS = "lang string, text string, n int, key string, rank string"


def counted(rows):
    """Words and word sequences of each language."""
    found = {}
    for lang, text in rows:
        own = found.setdefault("und" if lang is None else lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return found


def plain_collocations(rows, least, top):
    result = []
    for lang, counts in counted(rows).items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            if any(len(o) > len(phrase) and phrase in (o[:-1], o[1:]) and 100 * n >= 50 * a for o, n in candidates.items()):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up_rows(seed, size=250):
    rng = np.random.default_rng(seed)
    words = np.array(["the", "The", "new", "york", "city", "of", "a", "zug", "é", "\x85", "don't", "-"])
    gaps = np.array([" ", " ", " ", "  ", "\t", ". ", "\n", "!"])
    texts = ["".join(np.stack([rng.choice(words, 20), rng.choice(gaps, 20)], 1).ravel()) for _ in range(size)]
    return list(zip(rng.choice(["en", "fr", ""], size).tolist(), texts))


def rows_of(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("shard_bytes", [2**24, 500])
def test_collocations_equal_plain_counting(spark, shard_bytes):
    rows = made_up_rows(1) + [(None, "x y z " * 40), (None, None), ("en", ""), ("de", "once only"), ("fr", "a a a a a a a a a a a a")]
    docs = spark.createDataFrame([(l, t, 1, "other", "other") for l, t in rows], DOCS).repartition(3)
    want = plain_collocations(rows, 10, 40)
    assert len({r[0] for r in want}) >= 4
    assert rows_of(collocations(docs, top=40, shard_bytes=shard_bytes)) == want


def test_more_words_than_fit_into_one_sort_key(monkeypatch):
    texts = [t.encode() for _, t in made_up_rows(2)]
    want = [[np.sort(c).tolist() for c in level[1:4]] for level in phrases.shard_counts(texts, "en")]
    monkeypatch.setattr(phrases, "_ID_BITS", 2)
    assert [[np.sort(c).tolist() for c in level[1:4]] for level in phrases.shard_counts(texts, "en")] == want


def test_products_beyond_64_bits_are_exact(spark):
    n = 3_000_000_019
    row = spark.createDataFrame([(n, n + 2, n + 4)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 10**6 * n * n // ((n + 2) * (n + 4))


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
