"""Boundary cases of the business rules, on small inputs built here.

All rows below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from shopflow.functions.text import mask_phone, tokens
from shopflow.operators import activity, logs, orders, sales, search
from shopflow.plans import activity as act_jobs


def test_mask_phone(spark):
    df = spark.createDataFrame([("13812345678",), ("12345",), ("",), (None,)], "tel string")
    got = [r[0] for r in df.select(mask_phone(F.col("tel"))).collect()]
    assert got == ["138****5678", "123****", "****", None]


def test_tokens(spark):
    df = spark.createDataFrame([("Red  widget-X 雅山 ＡＢ 12ab",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["red", "widget", "x", "雅", "山", "ａｂ", "12ab"]


LOG_SCHEMA = "log_id bigint, received_at timestamp, landed_at timestamp, body string"
T = dt.datetime(2024, 3, 10, 12, 0, 0)


def _logs(spark, bodies):
    return spark.createDataFrame([(i, T, T, b) for i, b in enumerate(bodies)], LOG_SCHEMA)


def test_log_reasons_and_routes(spark):
    bodies = [
        None, "", '{"type":"startup","mid":"m1"', "[1,2]", '"x"', '{"a":1} tail',
        '{"mid":"m1"}', '{"type":null,"mid":"m1"}', '{"type":"","mid":"m1"}',
        '{"type":"event"}', '{"type":"event","mid":""}', '{"type":"event","mid":null}',
        '{"type":"startup","mid":"m1","uid":12}', '{"type":"Startup","mid":"m1"}',
        '{"type":"crash","mid":"m2","uid":"7"}',
    ]
    df = _logs(spark, bodies)
    reasons = {r["log_id"]: r["reason"] for r in logs.log_rejects(df).collect()}
    assert reasons == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json",
                       5: "bad_json", 6: "no_type", 7: "no_type", 8: "no_type", 9: "no_mid",
                       10: "no_mid", 11: "no_mid"}
    routed = {r["log_id"]: (r["topic"], r["uid"]) for r in logs.collected_logs(df).collect()}
    assert routed == {12: ("startup", "12"), 13: ("event", None), 14: ("event", "7")}


def test_client_clock_is_replaced_and_ms_floored(spark):
    t = dt.datetime(2024, 3, 10, 23, 59, 59, 999999)
    df = spark.createDataFrame([(1, t, t, '{"type":"startup","mid":"m","ts":5}')], LOG_SCHEMA)
    row = logs.startup_logs(df).first()
    assert row["ts"] == int(dt.datetime(2024, 3, 10, 23, 59, 59, 999000,
                                        tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert (row["log_date"], row["log_hour"]) == (dt.date(2024, 3, 10), "23")


def test_earliest_launch_wins_ties_to_smallest_log_id(spark):
    rows = [(3, 1000, "a"), (2, 1000, "b"), (1, 2000, "c")]
    df = spark.createDataFrame(
        [(i, "m", u, None, None, None, None, None, ts, dt.date(2024, 3, 10), "00") for i, ts, u in rows],
        "log_id bigint, mid string, uid string, os string, appid string, area string, ch string, "
        "vs string, ts bigint, log_date date, log_hour string")
    got = activity.daily_first_launch(df).first()
    assert (got["uid"], got["ts"]) == ("b", 1000)


def test_order_rejects_reasons(spark):
    def image(ct, amount):
        return [{"name": "id", "value": "1"}, {"name": "create_time", "value": ct},
                {"name": "total_amount", "value": amount}]
    rows = [(1, 1, T, image("2024-03-10 10:00:00", "12.50")), (2, 1, T, image(None, "1")),
            (3, 1, T, image("2024-03-10T10:00:00", "1")), (4, 1, T, image("2024-03-10 10:00:00", "N/A")),
            (5, 1, T, image("2024-03-10 10:00:00", "")), (6, 1, T, image("2024-03-10 10:00:00", None))]
    df = spark.createDataFrame(rows, "seq bigint, pos int, arrival_ts timestamp, "
                                     "after array<struct<name:string,value:string>>")
    got = {r["seq"]: (r["reason"], r["raw_value"]) for r in orders.order_rejects(df).collect()}
    assert got == {2: ("bad_create_time", None), 3: ("bad_create_time", "2024-03-10T10:00:00"),
                   4: ("bad_amount", "N/A")}
    table = {r["id"]: r for r in orders.order_table(df).collect()}
    assert table["1"]["total_amount"] is None and table["1"]["create_hour"] == "10"


def test_first_order_ties_by_numeric_id(spark):
    when = dt.datetime(2024, 3, 10, 10, 0, 0)
    df = spark.createDataFrame([("10", "u", when), ("9", "u", when), ("11", "v", when)],
                               "id string, user_id string, create_time timestamp_ntz")
    got = {r["id"]: r["is_first"] for r in orders.first_order_flag(df).collect()}
    assert got == {"9": True, "10": False, "11": True}


def test_user_age_is_whole_365_day_years(spark):
    df = spark.createDataFrame([("2000-03-18",), ("0000-00-00",), (None,), ("1990",)], "b string")
    got = [r[0] for r in df.select(sales.user_age(F.col("b"), "2024-03-18")).collect()]
    assert got == [24, None, None, None]


def _pair_rows(spark, line_offsets):
    def image(**kv):
        return [{"name": k, "value": v} for k, v in kv.items()]
    order = [(1, 1, T, image(id="o1", user_id="u1", order_status="1001",
                                create_time="2024-03-10 12:00:00"))]
    lines = [(10 + i, 1, T + dt.timedelta(seconds=off), image(id=f"d{i}", order_id="o1", sku_id="s",
                                                                 sku_name="x", order_price="1.00"))
             for i, off in enumerate(line_offsets)]
    schema = "seq bigint, pos int, arrival_ts timestamp, after array<struct<name:string,value:string>>"
    return spark.createDataFrame(order, schema), spark.createDataFrame(lines, schema)


def test_interval_join_bound_is_inclusive(spark):
    o, lines = _pair_rows(spark, [-600, 600, 601])
    got = sorted(r["order_detail_id"] for r in sales.order_line_interval_join(o, lines).collect())
    assert got == ["d0", "d1"]


def test_sale_rejects_reasons(spark):
    o, lines = _pair_rows(spark, [0, 700])
    versions = spark.createDataFrame([("u1", "n", "2", "2000-01-01", "F", 1, 1, T + dt.timedelta(hours=1))],
                                     "id string, login_name string, user_level string, birthday string, "
                                     "gender string, seq bigint, pos int, arrival_ts timestamp")
    sale, rejects = sales.sale_details(o, lines, versions, "2024-03-18")
    assert sale.count() == 0
    assert {r["order_detail_id"]: r["reason"] for r in rejects.collect()} == {
        "d0": "unknown_buyer", "d1": "no_order"}
    early = versions.withColumn("arrival_ts", F.lit(T).cast("timestamp"))
    sale, rejects = sales.sale_details(o, lines, early, "2024-03-18")
    assert [r["order_detail_id"] for r in sale.collect()] == ["d0"]


SALE_SCHEMA = "order_detail_id string, sku_name string, dt date, user_id string, " \
              "sku_price decimal(16,2), user_gender string, user_age int"
DAY = dt.date(2024, 3, 10)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALE_SCHEMA)


def test_search_laws(spark):
    s = _sales(spark, [("1", "Widget RED", DAY, "u", None, "M", 19),
                       ("2", "widget blue", DAY, "u", None, "F", 20),
                       ("3", "ＲＥＤ widget", DAY, "u", None, None, None)])

    def hits(kw):
        return sorted(r["order_detail_id"] for r in search.search_hits(s, "2024-03-10", kw).collect())

    assert hits("red widget") == hits("  WIDGET   red red ") == ["1"]
    assert hits("wid") == []
    assert hits("") == hits(None) == hits("   ") == []
    assert hits("ｒｅｄ") == ["3"]


def test_pages_partition_the_hits(spark):
    rows = [(f"{i:02d}", "red widget" + " red" * (i % 3), DAY, "u", None, "M", 30) for i in range(25)]
    s = _sales(spark, rows)
    scored = search.scored_hits(s, "2024-03-10", "red")
    sizes = [search.ranked_page(scored, p, 10).count() for p in (1, 2, 3, 4, 0)]
    assert sizes == [10, 10, 5, 0, 0]
    ids = [r["order_detail_id"] for p in (1, 2, 3) for r in search.ranked_page(scored, p, 10).collect()]
    assert sorted(ids) == sorted(r[0] for r in rows)
    ranks = [r["rank"] for p in (1, 2, 3) for r in search.ranked_page(scored, p, 10).collect()]
    assert ranks == list(range(1, 26))


def test_shares_examples(spark):
    s = _sales(spark, [("1", "x", DAY, "u", None, "M", 19), ("2", "x", DAY, "u", None, "M", 20),
                       ("3", "x", DAY, "u", None, "F", 29), ("4", "x", DAY, "u", None, None, 30)])
    hits = search.search_hits(s, "2024-03-10", "x")
    ages = {r["band"]: r["pct"] for r in search.age_share(search.age_terms(hits), search.hit_total(hits)).collect()}
    assert ages == {"<20": 25.0, "20-29": 50.0, ">=30": 25.0}
    genders = {r["gender"]: r["pct"] for r in
               search.gender_share(search.gender_terms(hits), search.hit_total(hits)).collect()}
    assert genders == {"M": 50.0, "F": 25.0}
    none = search.search_hits(s, "2024-03-11", "x")
    assert {r["pct"] for r in search.age_share(search.age_terms(none), search.hit_total(none)).collect()} == {0.0}


def test_replay_matches_single_searches(spark):
    rows = [(f"{i}", ["red widget", "blue widget", "红色 外套"][i % 3], DAY, "u", None,
             ["M", "F", None][i % 3], 15 + i) for i in range(30)]
    s = _sales(spark, rows)
    reqs = spark.createDataFrame(
        [(1, "2024-03-10", "Widget", 1, 10), (2, "2024-03-10", "widget ", 2, 10),
         (3, "2024/03/10", "widget", 1, 10), (4, "2024-03-10", None, 1, 10),
         (5, "2024-03-10", "红色", 1, 5), (6, "2024-03-10", "widget", 0, 10)],
        "req_id bigint, dt string, keyword string, startpage int, size int")
    got = {r["req_id"]: r for r in search.answer_requests(s, reqs).collect()}
    assert got[1]["total"] == got[2]["total"] == 20
    assert not set(got[1]["page_ids"]) & set(got[2]["page_ids"])
    assert got[3]["total"] == 0 and got[3]["page_ids"] == []
    assert got[4]["total"] == 0
    assert got[5]["total"] == 10 and len(got[5]["page_ids"]) == 5
    assert got[6]["total"] == 20 and got[6]["page_ids"] == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sketch_estimates_within_bounds(spark, which):
    from conftest import data_dir
    base = data_dir(which)
    exact = {(r[0], r[1]): r[2] for r in act_jobs.hourly_active(spark, base).collect()}
    est = {(r[0], r[1]): r[2] for r in act_jobs.approx_hourly_active(spark, base).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n
    launches = {r[0]: r[1] for r in act_jobs.launch_count(spark, base).collect()}
    for r in act_jobs.approx_dau_daily(spark, base).collect():
        assert r["devices_est"] <= launches[r["log_date"]]


def test_sketches_are_exact_for_small_days(spark):
    df = spark.range(5000).select(F.col("id").alias("log_id"),
                                  F.concat(F.lit("m"), (F.col("id") % 3000).cast("string")).alias("mid"),
                                  F.lit(DAY).alias("log_date"), F.lit("01").alias("log_hour"))
    assert activity.approx_dau_daily(df).first()["devices_est"] == 3000


def test_local_date_hour_for_another_zone(spark):
    from shopflow.functions.timecols import local_date_hour

    ms = int(dt.datetime(2024, 3, 10, 20, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,)], "ms bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The session's own zone must not shift the result.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        utc = df.select(*local_date_hour(F.col("ms"))).first()
        east = df.select(*local_date_hour(F.col("ms"), "Asia/Shanghai")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(utc) == (dt.date(2024, 3, 10), "20")
    assert tuple(east) == (dt.date(2024, 3, 11), "04")


def test_hourly_sketches_merge_into_days(spark):
    from conftest import data_dir
    from shopflow.plans import inputs

    startups = inputs.startups(spark, data_dir("sf0.01"))
    merged = (activity.hourly_device_sketches(startups).groupBy("log_date")
              .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch")).cast("bigint").alias("n")))
    exact = startups.groupBy("log_date").agg(F.count_distinct("mid").alias("n"))
    assert sorted(merged.collect()) == sorted(exact.collect())


def test_only_one_well_formed_object_is_json(spark):
    # Bodies made up for the test.
    bad = ["{'type':'startup','mid':'m'}", '{"type":"startup","mid":"m"}{"type":"a","mid":"m"}',
           '{"type":"startup","mid":"m"} x}', '{"type":"startup","mid":', '[{"type":"a","mid":"m"}]', "", None]
    good = '{"type":"startup","mid":"m"}'
    reasons = {r.log_id: r.reason for r in logs.stamp_logs(_logs(spark, [*bad, good])).select("log_id", "reason").collect()}
    assert reasons == {**dict.fromkeys(range(len(bad)), "bad_json"), len(bad): None}


def test_messages_keep_value_types_and_the_last_of_repeated_keys(spark):
    body = '{"type":"startup","mid":"m","net":"a","n":41,"net":"b","more":{"x":[1,null]},"ts":"5"}'
    value = json.loads(logs.stamped_messages(logs.usable_logs(_logs(spark, [body]))).first().value)
    assert isinstance(value.pop("ts"), int)
    assert value == {"type": "startup", "mid": "m", "net": "b", "n": 41, "more": {"x": [1, None]}}


def test_numbers_that_json_lacks_and_nested_repeated_keys(spark):
    bodies = ['{"type":"startup","mid":"m","x":NaN}', '{"type":"startup","mid":"m","x":-Infinity}',
              '{"type":"startup","mid":"m","ts":5,"n":{"a":1,"a":2}} ']
    lines = spark.createDataFrame(list(enumerate(bodies)), "log_id long, body string").selectExpr(
        "log_id", "TIMESTAMP '2024-03-04 00:00:00' AS received_at", "TIMESTAMP '2024-03-04 00:00:00' AS landed_at", "body")
    assert [r.reason for r in logs.log_rejects(lines).orderBy("log_id").collect()] == ["bad_json", "bad_json"]
    message = logs.stamped_messages(logs.usable_logs(lines)).first()
    assert message.value == '{"type":"startup","mid":"m","ts":5,"n":{"a":1,"a":2},"ts":1709510400000}'


def test_a_line_is_parsed_once_for_its_message(spark):
    lines = logs.usable_logs(_logs(spark, ['{"type": "event", "mid": "m", "a": 1, "a": 2}']))
    plan = logs.stamped_messages(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType") == 1


def test_lines_of_one_product_are_one_hit_and_pages_mix_equal_scores(spark):
    rows = [(f"{i:02}", ["red widget", "big widget"][i % 2], DAY, "u", None, "M", 30) for i in range(40)]
    s = _sales(spark, rows)
    searches = spark.createDataFrame([(1, DAY, ["widget"])], "search bigint, day date, q array<string>")
    assert [r["total"] for r in search.title_hits(s, searches).collect()] == [20, 20]
    reqs = spark.createDataFrame([(i, "2024-03-10", "widget", i, 15) for i in (1, 2, 3)],
                                 "req_id bigint, dt string, keyword string, startpage int, size int")
    pages = {r["req_id"]: r["page_ids"] for r in search.answer_requests(s, reqs).collect()}
    assert pages[1] + pages[2] + pages[3] == [f"{i:02}" for i in range(40)]
