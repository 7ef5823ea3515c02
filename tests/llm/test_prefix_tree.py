"""The tree of shared beginnings on small conversations made up for the test."""

import hashlib
import itertools
import random

from shopflow.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"


def sha(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def tree(spark, turns, others=()):
    rows = [(c, t, r, x, "other", 1) for c, t, r, x in turns]
    more = spark.createDataFrame([(c,) for c in others], "conv_id long") if others else None
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_tree(spark.createDataFrame(rows, TURNS), more).collect()}


def test_figures_of_a_small_tree(spark):
    found = tree(spark, [
        (7, 0, "user", "two words"), (7, 1, "bot", "a b c"),
        (3, 5, "user", "two words"),                              # a beginning of the others
        (9, None, "user", "two words"), (9, 2, "bot", "a b c"),   # the same as 7
        (12, 0, "user", "two words"), (12, 1, "bot", None),
        (None, 0, "user", "nobody's"),
    ], others=[3, 20, 5])
    assert found == {
        (3, 0): (None, 6, 1, 2, 3 * 2 + 3, sha(5, 20)),
        (3, 1): (3, 4, 2, 2, 3 * 2 + 3, sha(3)),
        (7, 2): (3, 2, 0, 1, 3, sha(7, 9)),
        (12, 2): (3, 1, 0, 1, 0, sha(12)),
    }


def test_role_and_text_are_told_apart_and_nulls_count_as_empty(spark):
    found = tree(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, None, None), (4, 0, "", "")])
    assert {k: v[1] for k, v in found.items()} == {(1, 0): 4, (1, 1): 1, (2, 1): 1, (3, 1): 2}


def test_repeated_turn_numbers_have_one_order(spark):
    turns = [(c, 1, "user", str(t)) for c in (1, 2) for t in range(6)]
    shuffled = random.Random(2).sample(turns, len(turns))
    found = tree(spark, shuffled)
    assert len(found) == 7 and all(v[1] == 2 for v in found.values())


def test_many_conversations_end_at_one_node(spark):
    ids = [*range(-3, 9000), 10**12]
    found = tree(spark, [(c, 0, "user", "hi") for c in ids])
    assert found[-3, 1] == (-3, len(ids), 0, 1, len(ids) - 1, sha(*ids))


def test_busy_parents_and_long_conversations(spark):
    many = [(c, t, "user", x) for c in range(3000) for t, x in ((0, "same"), (1, str(c)))]
    long = [(5000, t, "user", str(t)) for t in range(3000)]
    found = tree(spark, itertools.chain(many, long))
    assert found[0, 1] == (0, 3000, 3000, 3000, 2999, sha())
    assert all(found[c, 2][:2] == (0, 1) for c in range(3000))
    assert all(found[5000, d][:4] == ((0 if d == 1 else 5000), 1, int(d < 3000), 1) for d in range(1, 3001))


def test_no_conversations_give_no_tree(spark):
    assert tree(spark, []) == {}
