"""Tokens, packing, quality, scores, pseudonyms, page text and vector search on small made-up rows."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.main_text import main_text, page_texts
from shopflow.llm.ngram_scores import ngram_scores
from shopflow.llm.packing import pack_documents
from shopflow.llm.pseudonyms import pseudonymize
from shopflow.llm.quality import drop_low_quality, estimate_labels
from shopflow.llm.token_counts import token_counts
from shopflow.llm.top_matches import top_matches

DOCS = "doc_id long, text string"
ODD = ["", None, "a  b", "a\n b", "  a", "a ", "x<|endoftext|> y  <|endoftext|>", "don't  STOP", "\x1c a\x85b 한국어", "word " * 5000,
       "a \u00a0 \u00a0 b", "a\u00a0\u00a0\u00a0\u00a0b", "a \u00a0 \u00a0 \u00a0 \u00a0 b", "a \n b \tc\u3000 d"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(list(enumerate([*ODD, "a  b"])) + [(None, "last one")], DOCS)


def test_token_counts_equal_the_library(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(odd_docs, path).collect()}
    assert found == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}


def test_packing_places_every_token_once(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(odd_docs, path, window=64).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
        by_doc.setdefault(p.doc_id, []).append(p)
    for r in odd_docs.collect():
        ids, at = [*library.encode(r.text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(by_doc[r.doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert np.frombuffer(p.token_ids, "<u4").tolist() == ids[at : at + p.length]
            at += p.length
        assert at == len(ids)
    partitions = odd_docs.rdd.getNumPartitions()
    assert max(by_sequence.values()) <= 64 and sum(n < 64 for n in by_sequence.values()) <= partitions
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_packing_brings_similar_documents_together(spark, tokenizer_dir):
    rng = np.random.default_rng(4)
    words = [[f"w{w}" for w in rng.integers(0, 50_000, 40)] for _ in range(300)]
    texts = [" ".join(["the", *ws]) for ws in words] + [" ".join([*rng.permutation(ws), "the"]) for ws in words]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartitionByRange(4, "doc_id")
    pieces = pack_documents(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).collect()
    found = {}
    for p in pieces:
        found.setdefault(p.doc_id, set()).add(p.sequence_id)
    near = sum(min(abs(a - b) for a in found[i] for b in found[i + 300]) <= 1 for i in range(300))
    assert len(found) == 600 and near > 270


def test_labeller_accuracies_separate_the_classes():
    rng = np.random.default_rng(1)
    bad = rng.random(4000) < 0.2
    votes = np.stack([np.where(bad, rng.random(4000) < hit, rng.random(4000) < false) for hit, false in ((0.9, 0.02), (0.7, 0.1), (0.8, 0.05))], 1)
    assert ((estimate_labels(votes.astype(float), np.ones(4000)) > 0.5) == bad).mean() > 0.95


def test_quality_filter_on_reviewed_documents_it_has_not_seen(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    half = labels.where("doc_id % 2 = 0")
    kept = {r.doc_id for r in drop_low_quality(docs, half).select("doc_id").collect()}
    rest = labels.where("doc_id % 2 = 1").collect()
    good = [r.doc_id in kept for r in rest if r.quality and not r.toxic]
    bad = [r.doc_id in kept for r in rest if not r.quality or r.toxic]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.2
    assert drop_low_quality(docs.limit(0)).count() == 0


def test_quality_filter_with_hardly_any_reviewed_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    noise = {r.doc_id for r in labels.where("quality = 0").collect()}
    good = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    for few in (labels.limit(0), labels.withColumn("doc_id", -1 - F.col("doc_id")), labels.where("quality = 1").limit(3)):
        kept = {r.doc_id for r in drop_low_quality(docs, few).select("doc_id").collect()}
        assert len(noise & kept) < 0.2 * len(noise) and len(good & kept) > 0.98 * len(good)


@pytest.mark.parametrize("block_bytes", [1, 20, 2**20])
def test_ngram_scores_equal_plain_counting(spark, block_bytes):
    texts = ["a b a b", "A b c", None, "", "c c c b", "odd odd words", "x", "\u00c4 a\tb\n c", "\u00e4 a b " * 50, "x", " "]
    words = [(t or "").lower().split() for t in texts]

    def score(i, before, word):
        others = [ws for j, ws in enumerate(words) if j != i]
        pairs = sum(list(zip(ws, ws[1:])).count((before, word)) for ws in others)
        if pairs:
            return pairs / sum(ws.count(before) for ws in others)
        return 0.4 * max(sum(ws.count(word) for ws in others), 1) / sum(map(len, others))

    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS + ", block int")
    found = {r.doc_id: r for r in ngram_scores(docs, block_bytes=block_bytes).collect()}
    assert len(found) == len(texts)
    for i, ws in enumerate(words):
        assert found[i].n_words == len(ws)
        assert math.isclose(found[i].log_score, sum(math.log2(score(i, b, x)) for b, x in zip([None, *ws], ws)), abs_tol=1e-9)
        assert (found[i].bits_per_word is None) == (not ws)
    assert found[5].bits_per_word > found[0].bits_per_word
    assert ngram_scores(docs.limit(0)).count() == 0


def test_ngram_scores_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([("p", "one two"), ("p", "one two"), (None, "three")], "name string, body string")
    found = sorted((r.doc_id or "", r.n_words, r.log_score) for r in ngram_scores(docs, "name", "body").collect())
    assert [f[:2] for f in found] == [("", 1), ("p", 2), ("p", 2)]
    assert math.isclose(found[1][2], math.log2(0.4 / 3)) and found[1] == found[2]


def test_pseudonyms_keep_format_checks_and_links(spark):
    # Personal data made up for the test.
    text = ("Card 4111 1111 1111 1111, order 4111111111111112, on 2024-02-29 or 31/12/1999, not 2024-02-30; "
            "+1 (415) 555-0100, 192.168.0.1, 999.1.1.1, 123-45-6789, anna.b@mail.example.com.")
    docs = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111"), (3, None), (4, "")], DOCS)
    changed, count = pseudonymize(docs, "key")
    rows = {r.doc_id: r for r in changed.collect()}
    new = rows[1].text
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", new)[1]
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert card != "4111 1111 1111 1111" and rows[2].text == f"again {card}"
    assert "order 4111111111111112" in new and "not 2024-02-30" in new and "999.1.1.1" in new
    for old in ("2024-02-29", "31/12/1999", "(415) 555-0100", "192.168.0.1", "123-45-6789", "anna.b@"):
        assert old not in new
    assert re.sub(r"\d", "0", re.sub(r"\S+@", "@", new.split("192.")[0]))[:100] == re.sub(r"\d", "0", text)[:100]
    assert rows[1][count] == 7 and rows[3].text is None and rows[4].text == "" and rows[3][count] == 0


def test_cards_beside_other_numbers(spark):
    # Card numbers, dates and phone numbers made up for the test.
    card, spaced, short = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    forms = ["{} 12/27", "{} 123", "2 {}", "{}-12-27", "{} 1227 123", "2027 {}", "12/27 {} 123", "{}", "no. {}, {}", "{} {}"]
    texts = [(form, c) for form in forms for c in (card, spaced, short)]
    beside = [f"{card} 415-555-0100", f"415-555-0100 {spaced}", f"{spaced} 12/31/1999", f"12/31/1999 {spaced}", f"{card} 192.168.0.1",
              f"a.{card}@example.com", "41111111 11111111", "4111 1111 1111 1112 100"]
    docs = spark.createDataFrame(list(enumerate([f.replace("{}", c) for f, c in texts] + beside)), DOCS)
    changed, count = pseudonymize(docs, "key")
    rows = {r.doc_id: r for r in changed.collect()}
    new = {c: rows[texts.index(("{}", c))].text for c in (card, spaced, short)}
    for i, (form, c) in enumerate(texts):
        assert new[c] != c and rows[i].text == form.replace("{}", new[c]) and rows[i][count] == form.count("{}")
    found = [rows[len(texts) + i] for i in range(len(beside))]
    assert [r[count] for r in found] == [2, 2, 2, 2, 2, 1, 1, 1]
    assert all(card not in r.text and spaced not in r.text and "555-0100" not in r.text and "/1999" not in r.text for r in found)


def test_pseudonyms_are_distinct(spark):
    cards = spark.range(3000).selectExpr("id AS doc_id", "concat('+1 (415) 555-', lpad(id, 4, '0')) AS text")
    assert pseudonymize(cards, "k")[0].select("text").distinct().count() == 3000


def test_mail_names_stay_distinct_and_long_ones_do_no_harm(spark):
    # Addresses made up for the test.
    names = [*"abcdefghijklmnopqrstuvwxyz", *(f"a.{i}" for i in range(200)), "A"]
    odd = ["x@" + "a." * 500_000 + "com", "y" * 1_000_000 + "@example.com", "\u00e4nne@example.com", "__@example.com"]
    docs = spark.createDataFrame(list(enumerate([f"{n}@example.com" for n in names] + odd)), DOCS)
    new = [r.text for r in pseudonymize(docs, "key")[0].orderBy("doc_id").collect()]
    mails = new[: len(names)]
    assert len(set(mails)) == len(names) - 1 and mails[-1] == mails[0]
    assert all(re.fullmatch(r"[a-z0-9]@example\.com|a?.\.[a-z0-9]{1,3}@example\.com", m) for m in mails)
    assert [len(t) for t in new[len(names):]] == [len(t) for t in odd] and "\u00e4nne" not in new[-2]
    assert pseudonymize(docs.limit(0), "key")[0].count() == 0


def test_international_formats(spark):
    # Numbers and dates made up for the test; the accounts are the usual printed examples.
    texts = ["+44 20 7946 0958", "+442079460958", "12.03.2024", "version 1.12.03.2024", "32.13.2024", "GB29 NWBK 6016 1331 9268 19",
             "GB29NWBK60161331926819", "DE89 3704 0044 0532 0130 00", "GB28 NWBK 6016 1331 9268 19"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS + ", n_replaced int")
    new = [r.text for r in pseudonymize(docs, "key")[0].orderBy("doc_id").collect()]
    assert [a != b for a, b in zip(new, texts)] == [True, True, True, False, False, True, True, True, False]
    assert new[0].replace(" ", "") == new[1] and new[5].replace(" ", "") == new[6] and new[0].startswith("+44 ")
    for old, account in zip(texts[5:8], new[5:8]):
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        assert re.sub(r"\d", "0", account) == re.sub(r"\d", "0", old)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home, sweet, home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
<div id="main"><h1>Head &amp; tail</h1><p>First, long   paragraph<br>with a <a href="x">link</a>, and more.<p><b>Second, one.
<ul><li>Item</ul></div><form><p>Name, please</p></form><div class="comments"><p>Nice, very, very nice!</p></div>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "Head & tail\n\nFirst, long paragraph with a link, and more.\n\nSecond, one.\n\nItem"
    assert main_text("") == "" and main_text("<nav>a</nav>") == "" and main_text("plain &lt; text") == "plain < text"
    assert main_text("<div>" * 3000 + "deep") == "deep"


STORY = "<h1>Title</h1>" + "<p>A paragraph, with commas, and some length to it.</p>" * 4
STORY_TEXT = "\n\n".join(["Title"] + ["A paragraph, with commas, and some length to it."] * 4)


@pytest.mark.parametrize("around", ['<div class="content-sidebar-wrap">{}</div>', '<div class="has-sidebar">{}</div>', "<form id='f'>{}</form>",
                                    '<form><div class="no-ads"><main>{}</main></div></form>'])
def test_main_text_inside_a_wrapper(around):
    clutter = '<div class="sidebar"><p>Other things, told here, at length.</p></div><form><p>Your name, please</p></form>'
    assert main_text("<body><p>Our site</p>" + around.format(f"<div>{STORY}</div>{clutter}") + "<footer>us</footer>") == STORY_TEXT
    comments = '<div class="comments">' + '<article class="comment"><p>Nice, very, very nice!</p></article>' * 30 + "</div>"
    assert main_text(f"<body><div>{STORY}</div>{comments}") == STORY_TEXT
    advert = '<div class="{}"><p>Buy this, that, and more, today, here, now.</p></div>'
    assert main_text(f"<body>{advert.format('ad')}<div><p>Short.</p></div>") == "Short."
    assert main_text(f"<body>{advert.format('sidebar')}<article><p>Short.</p></article>") == "Short."


def test_main_text_beside_the_longest_part():
    body = "<div>" + "<p>A paragraph, with commas, and some length to it.</p>" * 9 + "</div>"
    parts = ["Title", "The lead.", *["A paragraph, with commas, and some length to it."] * 9, "The end."]
    inner = f"<h1>Title</h1><p>The lead.</p>{body}<p>The end.</p>"
    assert main_text(f"<body><article>{inner}</article>") == "\n\n".join(parts)
    assert main_text(f'<body><div>{inner}<h3>More</h3><p><a href="x">Another story.</a></p></div>') == "\n\n".join(parts)
    sections = body.replace("div>", "section>") + "<section><h2>Last</h2><p>The end.</p></section>"
    assert main_text(f"<body><main>{sections}</main>") == "\n\n".join([*parts[2:-1], "Last", "The end."])
    assert main_text(f"<body><div>{sections}</div>") == "\n\n".join([*parts[2:-1], "Last", "The end."])


def test_main_text_keeps_all_parts_of_an_article():
    story = "<p>A paragraph, with commas, and some length to it.</p>" * 4
    text = "\n\n".join(["A paragraph, with commas, and some length to it."] * 4)
    for header in ("<header><h1>Title</h1></header>", '<div class="entry-header"><h1>Title</h1></div>'):
        assert main_text(f"<body><header><p>Our site</p></header><article>{header}{story}</article>") == f"Title\n\n{text}"
    history = '<p class="social-history">He smoked, once, long ago, and then gave it up.</p>'
    assert main_text(f'<article>{story}{history}<p class="cookie-notice">We use cookies, too.</p></article>') == \
        f"{text}\n\nHe smoked, once, long ago, and then gave it up."
    assert main_text(f"<article>{story}<p>Press <button>OK</button> <label>now</label>.</p><button>Buy</button></article>") == f"{text}\n\nPress OK now."


def test_main_text_of_a_long_page_without_whole_tags():
    assert len(main_text('<a b="' * 200_000)) == 6 * 200_000


def test_page_texts_return_every_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    assert sorted((r.page_id, len(r.text) > 0) for r in page_texts(pages).collect()) == [(1, True), (2, False), (2, False)]


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (700, 12)).round(1).astype(np.float32)  # rounded, for ties
    odd = [(9000, None), (9050, [None] * 12), (9100, [float("nan")] * 12), (9150, [float("inf")] * 12), (9200, []), (9250, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(np.float64) * 256).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    found = {tuple(r) for r in top_matches(table, F.col("vec_id") % 50 == 0).collect()}
    assert found == want
    assert top_matches(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
