"""Exact and near duplicates and the source mix, against plain Python on small made-up rows."""

import hashlib
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from shopflow.llm import near_duplicates as near
from shopflow.operators.components import connected_components
from shopflow.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from shopflow.llm.mixing import mix_sources, sample_counts, source_targets
from shopflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shopflow.scratch import Scratch

DOCS = "doc_id long, text string, source string, kept string"


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _varied(seed=5):
    """Texts with copies, small edits and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = ["", None, " \n", "one", "One", "É a", "é a", "two words", "words two"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 60))]
        for edits in (0, 0, 1, 2, 4, 9):
            other = list(base)
            for _ in range(edits):
                other[rng.randrange(len(other))] = word()
            texts.append(" ".join(other) if edits else " ".join(other).title())
    return [(i, t, "s", "clash") for i, t in enumerate(texts)]


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = _varied()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_duplicates_with_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", None, ""), (1, "a", None, ""), (None, "A", None, ""), (None, "b", None, "")], DOCS)
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_duplicates(docs).collect()) == [(0, "b"), (1, "a")]
    assert exact_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rows = _varied()
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 2).collect()}
    assert found == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_links_within_a_bucket_are_found_without_pairs_of_texts(spark, monkeypatch):
    """Texts that share a bucket but no component yet are compared in parts, with few links as the result."""
    monkeypatch.setattr(near, "SHINGLES_AT_ONCE", 200)
    texts = spark.createDataFrame([(i, t) for i, t, *_ in _varied(8) if t and t.strip()], "node long, text string")
    placed = texts.select(F.lit(1).alias("bucket"), "node", F.greatest(F.size(F.split("text", " ")) - 1, F.lit(1)).cast("long").alias("n"),
                          F.col("node").alias("component"))
    scratch = Scratch(spark, "test")
    links = near._missed_links(placed, texts, 2, scratch)
    sets = {r.node: set(near.shingle_hashes(r.text.encode(), 2).tolist()) for r in texts.collect()}
    linked = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert linked and set(map(tuple, links.collect())) <= {p for a, b in linked for p in ((a, b), (b, a))}
    of = lambda edges, name: {(r.node, r.component) for r in connected_components(edges, scratch, name).collect()}
    assert of(links, "found") == of(spark.createDataFrame(linked, "a long, b long"), "wanted")


def test_near_duplicates_with_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", None, ""), (4, "a b c", None, ""), (9, "a b c", None, "")], DOCS)
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs, 2).collect()) == [0, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100 + i, 100) for i in range(1, 30)]
    edges = spark.createDataFrame(path[::-1] + star + [(7, 7), (1, 0)], "a long, b long")
    found = {(r.node, r.component) for r in connected_components(edges, Scratch(spark, "test"), "c").collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 40, None: 650}
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, (3, 1, 2, 3, 1)))
    target, open_ = {}, set(order)
    while True:  # share by weight, fix what exceeds its limit, share the rest again
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            target |= share
            break
        target |= {s: 2 * sizes[s] for s in over}
        open_ -= over
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert found.keys() == target.keys() and all(abs(found[s] - target[s]) < 1e-6 for s in found)


def test_mix_takes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "a", "a", "b", None]), "clash") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed, new = sample_counts(docs)
    first = {r.doc_id: r.asDict() for r in mixed.collect()}
    assert first == {r.doc_id: r.asDict() for r in sample_counts(docs)[0].collect()}
    taken, target = {}, {}
    for r in first.values():
        assert r[new["size"]] == len(r["text"].split()) and 0 <= r[new["copies"]] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r[new["copies"]] * r[new["size"]]
        target[r["source"]] = r[new["target"]]
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)
    mix = mix_sources(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r[new["copies"]] for r in first.values())
    assert mix_sources(docs.limit(0)).count() == 0
