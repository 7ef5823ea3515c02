"""User versions and account rings on small inputs with results worked out by hand.

All rows below are made up for the tests.
"""

import datetime as dt

from shopflow.operators.rings import abuse_rings
from shopflow.operators.users import user_history

IMAGE = "array<struct<name: string, value: string>>"
SCHEMA = f"seq long, pos int, execute_ts timestamp, table_name string, event_type string, before {IMAGE}, after {IMAGE}"


def _at(minute):
    return dt.datetime(2024, 3, 10, 12, minute)


def _user(user_id, level, gender="F", nick="x"):
    return [("id", user_id), ("login_name", "n"), ("user_level", level), ("birthday", None), ("gender", gender), ("nick_name", nick)]


def _history(spark, rows):
    df = spark.createDataFrame([(seq, 1, _at(seq), "user_info", kind, before, after) for seq, kind, before, after in rows], SCHEMA)
    return sorted(((r.id, r.version, r.user_level, r.valid_from and r.valid_from.minute, r.valid_to and r.valid_to.minute)
                   for r in user_history(df).collect()), key=lambda r: r[:2])


def test_versions_of_users(spark):
    one, two, three = _user("1", "1"), _user("1", "2"), _user("1", "3")
    rows = [
        (9, "INSERT", None, three),
        (1, "INSERT", None, one), (1, "INSERT", None, one),
        (2, "UPDATE", one, _user("1", "1", nick="y")),  # no column of a version changes
        (4, "UPDATE", one, two), (7, "DELETE", two, []),
        (3, "UPDATE", _user("2", "4"), _user("2", "5")),  # created before the log begins
        (5, "DELETE", _user("3", "1"), []), (5, "DELETE", _user("3", "1"), []),
        (6, "UPDATE", _user("4", "1"), _user("4", "1")),
    ]
    assert _history(spark, rows) == [
        ("1", 1, "1", 1, 4), ("1", 2, "2", 4, 7), ("1", 3, "3", 9, None),
        ("2", 1, "4", None, 3), ("2", 2, "5", 3, None),
        ("3", 1, "1", None, 5),
        ("4", 1, "1", None, None),
    ]
    assert _history(spark, []) == []


def test_rings(spark):
    alerts = [("m2", ["d", "e", "f", "g"]), ("m1", ["a", "b", "c", "d"]), ("m3", ["h", "i", "j", "m1"]),
              ("m1", ["a", "b", "c", "d"])]
    df = spark.createDataFrame(alerts, "mid string, uids array<string>")
    got = {r.uid: (r.ring_id, r.devices, r.accounts) for r in abuse_rings(df).collect()}
    assert got == {**dict.fromkeys("abcdefg", ("m1", 2, 7)), **dict.fromkeys(["h", "i", "j", "m1"], ("m3", 1, 4))}
    assert abuse_rings(df.limit(0)).collect() == []
