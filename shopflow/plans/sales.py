"""Jobs over order lines: order/line joins, the sale-detail table and sale search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import cdc, sales as sale_ops, search, users
from shopflow.plans import defaults, inputs
from shopflow.plans.changes import LINES, USERS
from shopflow.plans.sqlparts import ROW_CHANGES, after, with_
from shopflow.sources.tables import read_table

D = defaults.REPORT_DATE
KW = defaults.SEARCH_KEYWORD
PAGE = defaults.SEARCH_PAGE
SIZE = defaults.SEARCH_SIZE


def _sides(spark, base_dir):
    return inputs.topic(spark, base_dir, "order"), inputs.topic(spark, base_dir, "order_detail")


def order_detail_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every new order paired with each of its lines, whenever they arrived."""
    return sale_ops.order_detail_inner(*_sides(spark, base_dir))


ORDER_SIDE = f"""
order_side AS (
    SELECT seq AS order_seq, pos AS order_pos, arrival_ts AS order_arrival, {after('id')} AS o_id,
           {after('order_status')} AS order_status, {after('user_id')} AS user_id,
           {after('create_time')} AS create_time
    FROM routed WHERE topic = 'order'
)
"""

ORDER_DETAIL_INNER_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES) + """
SELECT l.order_id, l.id AS order_detail_id, o.order_status, l.sku_id, o.order_seq, l.seq AS line_seq
FROM line_rows l JOIN order_side o ON o.o_id = l.order_id
"""


def order_detail_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines matched, with unmatched ones on either side labelled."""
    return sale_ops.order_detail_full(*_sides(spark, base_dir))


ORDER_DETAIL_FULL_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES) + """
SELECT coalesce(l.order_id, o.o_id) AS order_id, l.id AS order_detail_id, o.order_status, l.sku_id,
       o.order_seq, l.seq AS line_seq,
       CASE WHEN l.seq IS NULL THEN 'order_only' WHEN o.order_seq IS NULL THEN 'line_only' ELSE 'both' END
         AS match
FROM line_rows l FULL OUTER JOIN order_side o ON o.o_id = l.order_id
"""


def order_line_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines whose arrivals lie within ten minutes (batch form)."""
    return sale_ops.order_line_interval_join(*_sides(spark, base_dir))


ORDER_LINE_INTERVAL_JOIN_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES) + """
SELECT l.order_id, l.id AS order_detail_id, o.order_arrival, l.arrival_ts AS line_arrival
FROM line_rows l JOIN order_side o ON o.o_id = l.order_id
 AND l.arrival_ts BETWEEN o.order_arrival - INTERVAL 600 SECOND AND o.order_arrival + INTERVAL 600 SECOND
"""


def sale_tables(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF):
    """(sale rows, rejects) built from the change log.

    The routed row changes are computed once and written below the
    checkpoint folder: orders, lines and user versions all read them, so the
    change log is scanned and exploded once.
    """
    routed = cdc.routed_changes(inputs.changes(spark, base_dir)).checkpoint()

    def topic(name):
        return routed.where(F.col("topic") == F.lit(name))

    versions = users.user_versions(topic("user"))
    return sale_ops.sale_details(topic("order"), topic("order_detail"), versions, as_of)


def sale_detail_stream(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Enriched sale rows, one per matched line (batch form of the sale stream)."""
    return sale_tables(spark, base_dir, as_of)[0]


def sale_snapshot(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The sale table, computed once and written below the checkpoint folder.

    Search jobs read it several times (statistics, hits, pages), so the
    lineage is cut after one computation.
    """
    return sale_detail_stream(spark, base_dir, as_of).checkpoint()


def sale_detail_rejects(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Order lines that yield no sale row, with the reason."""
    return sale_tables(spark, base_dir, as_of)[1]


_MATCHED = """
matched AS (
    SELECT l.seq AS line_seq, l.pos AS line_pos, l.arrival_ts AS line_arrival, l.id AS order_detail_id,
           l.order_id, l.sku_id, l.sku_name, l.price, o.order_seq, o.order_pos, o.order_arrival, o.order_status,
           o.user_id, o.create_time
    FROM line_rows l JOIN order_side o ON o.o_id = l.order_id
     AND l.arrival_ts BETWEEN o.order_arrival - INTERVAL 600 SECOND AND o.order_arrival + INTERVAL 600 SECOND
),
bought AS (
    SELECT m.*, v.gender, v.user_level, v.birthday,
           row_number() OVER (PARTITION BY m.order_detail_id ORDER BY m.line_seq DESC, m.line_pos DESC,
                              m.order_seq DESC, m.order_pos DESC, v.seq DESC, v.pos DESC) AS rn
    FROM matched m JOIN user_versions v
      ON v.id = m.user_id AND v.arrival_ts <= greatest(m.order_arrival, m.line_arrival)
)
"""

SALES = ("sales AS (\n" + f"""
    SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id, m.sku_name,
           m.price AS sku_price, m.gender AS user_gender, m.user_level,
           CAST(floor(date_diff('day',
                CASE WHEN regexp_full_match(m.birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                     THEN TRY_CAST(m.birthday AS DATE) END,
                DATE '{defaults.AS_OF}') / 365) AS INTEGER) AS user_age,
           CASE WHEN regexp_full_match(m.create_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN CAST(TRY_CAST(m.create_time AS TIMESTAMP) AS DATE) END AS dt
    FROM bought m WHERE rn = 1
)""")

SALE_DETAIL_STREAM_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES, USERS, _MATCHED, SALES) + "SELECT * FROM sales"

SALE_DETAIL_REJECTS_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES, USERS, _MATCHED) + """
SELECT l.id AS order_detail_id, l.order_id,
       CASE WHEN (l.seq, l.pos) IN (SELECT (line_seq, line_pos) FROM matched) THEN 'unknown_buyer' ELSE 'no_order' END AS reason
FROM line_rows l
WHERE (l.seq, l.pos) NOT IN (SELECT (line_seq, line_pos) FROM bought)
"""


def sale_reject_replay(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Sale rows of rejected lines whose order or buyer is known by now, with the reason of the reject."""
    routed = cdc.routed_changes(inputs.changes(spark, base_dir)).checkpoint()
    topic = lambda name: routed.where(F.col("topic") == F.lit(name))
    versions = users.user_versions(topic("user"))
    return sale_ops.recovered_sales(topic("order"), topic("order_detail"), versions, users.current_users(versions), as_of)


# ------------------------------------------------------------------ search

def sale_search_hits(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """Sale lines of ``date`` whose product name holds every keyword word."""
    return search.search_hits(sale_detail_stream(spark, base_dir), date, keyword).select(
        "order_detail_id", "sku_name", "dt")


# One token per Han character, one per run of other letters or digits.
TOKEN_RE = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+"


def _search_sql(date: str = D, keyword: str | None = KW) -> str:
    kw = "NULL" if keyword is None else "'" + keyword.replace("'", "''") + "'"
    return f"""
, sales_t AS (SELECT *, regexp_extract_all(lower(sku_name), '{TOKEN_RE}') AS toks FROM sales),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower({kw}), '{TOKEN_RE}')) AS t),
hits AS (
    SELECT * FROM sales_t
    WHERE dt = DATE '{date}' AND (SELECT count(*) FROM q) > 0
      AND NOT EXISTS (SELECT 1 FROM q WHERE NOT list_contains(sales_t.toks, q.t))
),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avglen FROM sales_t),
dfs AS (SELECT q.t, count(*) FILTER (WHERE list_contains(s.toks, q.t)) AS df FROM q, sales_t s GROUP BY q.t),
scored AS (
    SELECT h.order_detail_id,
           round(sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5))
                     * len(list_filter(h.toks, lambda x: x = q.t)) * 2.2
                     / (len(list_filter(h.toks, lambda x: x = q.t))
                        + 1.2 * (0.25 + 0.75 * len(h.toks) / stats.avglen))), 6) AS score
    FROM hits h, q, dfs, stats WHERE dfs.t = q.t
    GROUP BY h.order_detail_id
),
total AS (SELECT count(*) AS total FROM hits),
gender_terms AS (
    SELECT user_gender AS gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL
    GROUP BY 1 ORDER BY hits DESC, gender LIMIT 2
),
age_terms AS (
    SELECT user_age AS age, count(*) AS hits FROM hits WHERE user_age IS NOT NULL
    GROUP BY 1 ORDER BY hits DESC, age LIMIT 120
)
"""


def _pct(n: str) -> str:
    return (f"CASE WHEN (SELECT total FROM total) > 0 THEN floor(CAST({n} AS DOUBLE) * 1000.0 "
            f"/ (SELECT total FROM total) + 0.5) / 10.0 ELSE 0.0 END")


_SEARCH_BASE = with_(ROW_CHANGES, ORDER_SIDE, LINES, USERS, _MATCHED, SALES) + _search_sql()

SALE_SEARCH_HITS_SQL = _SEARCH_BASE + "SELECT order_detail_id, sku_name, dt FROM hits"


def sale_hit_count(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """Number of sale lines matching the search."""
    return search.hit_total(search.search_hits(sale_detail_stream(spark, base_dir), date, keyword))


SALE_HIT_COUNT_SQL = _SEARCH_BASE + "SELECT total FROM total"


def sale_gender_terms(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """The two most frequent buyer genders among the hits."""
    return search.gender_terms(search.search_hits(sale_detail_stream(spark, base_dir), date, keyword))


SALE_GENDER_TERMS_SQL = _SEARCH_BASE + "SELECT gender, hits FROM gender_terms"


def sale_age_terms(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """The 120 most frequent buyer ages among the hits."""
    return search.age_terms(search.search_hits(sale_detail_stream(spark, base_dir), date, keyword))


SALE_AGE_TERMS_SQL = _SEARCH_BASE + "SELECT age, hits FROM age_terms"


def sale_age_share(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """Percent of hits per age band."""
    hits = search.search_hits(sale_detail_stream(spark, base_dir), date, keyword)
    return search.age_share(search.age_terms(hits), search.hit_total(hits))


SALE_AGE_SHARE_SQL = _SEARCH_BASE + f"""
SELECT '<20' AS band, {_pct("(SELECT coalesce(sum(hits), 0) FROM age_terms WHERE age < 20)")} AS pct
UNION ALL SELECT '20-29', {_pct("(SELECT coalesce(sum(hits), 0) FROM age_terms WHERE age >= 20 AND age < 30)")}
UNION ALL SELECT '>=30', {_pct("(SELECT coalesce(sum(hits), 0) FROM age_terms WHERE age >= 30)")}
"""


def sale_gender_share(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """Percent of hits bought by male and by female buyers."""
    hits = search.search_hits(sale_detail_stream(spark, base_dir), date, keyword)
    return search.gender_share(search.gender_terms(hits), search.hit_total(hits))


SALE_GENDER_SHARE_SQL = _SEARCH_BASE + f"""
SELECT 'M' AS gender, {_pct("(SELECT coalesce(sum(hits), 0) FROM gender_terms WHERE gender = 'M')")} AS pct
UNION ALL SELECT 'F', {_pct("(SELECT coalesce(sum(hits), 0) FROM gender_terms WHERE gender = 'F')")}
"""


def sale_relevance(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW) -> DataFrame:
    """BM25 relevance of each hit to the keyword."""
    return search.scored_hits(sale_snapshot(spark, base_dir), date, keyword).select(
        "order_detail_id", "score")


SALE_RELEVANCE_SQL = _SEARCH_BASE + "SELECT order_detail_id, score FROM scored"


def sale_page(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW,
              page: int = PAGE, size: int = SIZE) -> DataFrame:
    """One page of hits in relevance order."""
    sales = sale_snapshot(spark, base_dir)
    return search.ranked_page(search.scored_hits(sales, date, keyword), page, size)


SALE_PAGE_SQL = _SEARCH_BASE + f"""
SELECT CAST(rank AS INTEGER) AS rank, order_detail_id, score, sku_name, user_id, sku_price FROM (
    SELECT row_number() OVER (ORDER BY s.score DESC, s.order_detail_id) AS rank, s.order_detail_id, s.score,
           h.sku_name, h.user_id, h.sku_price
    FROM scored s JOIN hits h ON h.order_detail_id = s.order_detail_id)
WHERE rank > {(PAGE - 1) * SIZE} AND rank <= {PAGE * SIZE}
"""


def sale_report(spark: SparkSession, base_dir: str, date: str = D, keyword: str | None = KW,
                page: int = PAGE, size: int = SIZE) -> DataFrame:
    """One dashboard sale search: total, age and gender shares and one page of ids."""
    requests = spark.createDataFrame([(0, date, keyword, page, size)],
                                     "req_id bigint, dt string, keyword string, startpage int, size int")
    return search.answer_requests(sale_snapshot(spark, base_dir), requests).drop("req_id")


def _report_sql_tail(pct_of_hits: bool = True) -> str:
    return f"""
SELECT (SELECT total FROM total) AS total,
       {_pct("(SELECT count(*) FROM hits WHERE user_age < 20)")} AS age_under_20,
       {_pct("(SELECT count(*) FROM hits WHERE user_age >= 20 AND user_age < 30)")} AS age_20_29,
       {_pct("(SELECT count(*) FROM hits WHERE user_age >= 30)")} AS age_30_up,
       {_pct("(SELECT count(*) FROM hits WHERE user_gender = 'M')")} AS male_pct,
       {_pct("(SELECT count(*) FROM hits WHERE user_gender = 'F')")} AS female_pct,
       coalesce((SELECT list(order_detail_id ORDER BY score DESC, order_detail_id)
                 FROM (SELECT * FROM scored ORDER BY score DESC, order_detail_id
                       LIMIT {SIZE} OFFSET {(PAGE - 1) * SIZE})), []) AS page_ids
"""


SALE_REPORT_SQL = _SEARCH_BASE + _report_sql_tail()


def search_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged dashboard search answered in one batch."""
    return search.answer_requests(sale_snapshot(spark, base_dir), read_table(spark, base_dir, "search_log"))


def _pct_of(n: str) -> str:
    return f"CASE WHEN f.total > 0 THEN floor(CAST({n} AS DOUBLE) * 1000.0 / f.total + 0.5) / 10.0 ELSE 0.0 END"


SEARCH_LOG_REPLAY_SQL = with_(ROW_CHANGES, ORDER_SIDE, LINES, USERS, _MATCHED, SALES) + f"""
, sales_t AS (SELECT *, regexp_extract_all(lower(sku_name), '{TOKEN_RE}') AS toks FROM sales),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avglen FROM sales_t),
reqs AS (
    SELECT req_id,
           CASE WHEN regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(dt AS DATE) END AS day,
           list_distinct(regexp_extract_all(lower(keyword), '{TOKEN_RE}')) AS q, startpage AS page, size
    FROM search_log
),
hits AS (
    SELECT r.req_id, s.* FROM reqs r JOIN sales_t s ON s.dt = r.day
    WHERE len(r.q) > 0 AND list_has_all(s.toks, r.q)
),
req_terms AS (SELECT req_id, unnest(q) AS t FROM reqs),
dfs AS (
    SELECT t, (SELECT count(*) FROM sales_t WHERE list_contains(toks, t)) AS df
    FROM (SELECT DISTINCT t FROM req_terms)
),
scored AS (
    SELECT h.req_id, h.order_detail_id,
           round(sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5))
                     * len(list_filter(h.toks, lambda x: x = rt.t)) * 2.2
                     / (len(list_filter(h.toks, lambda x: x = rt.t))
                        + 1.2 * (0.25 + 0.75 * len(h.toks) / stats.avglen))), 6) AS score
    FROM hits h JOIN req_terms rt ON rt.req_id = h.req_id JOIN dfs ON dfs.t = rt.t, stats
    GROUP BY h.req_id, h.order_detail_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY req_id ORDER BY score DESC, order_detail_id) AS rank FROM scored
),
figs AS (
    SELECT req_id, count(*) AS total,
           count(*) FILTER (WHERE user_age < 20) AS a1,
           count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS a2,
           count(*) FILTER (WHERE user_age >= 30) AS a3,
           count(*) FILTER (WHERE user_gender = 'M') AS m,
           count(*) FILTER (WHERE user_gender = 'F') AS fe
    FROM hits GROUP BY req_id
)
SELECT r.req_id, CAST(coalesce(f.total, 0) AS BIGINT) AS total,
       coalesce({_pct_of('f.a1')}, 0.0) AS age_under_20, coalesce({_pct_of('f.a2')}, 0.0) AS age_20_29,
       coalesce({_pct_of('f.a3')}, 0.0) AS age_30_up, coalesce({_pct_of('f.m')}, 0.0) AS male_pct,
       coalesce({_pct_of('f.fe')}, 0.0) AS female_pct,
       coalesce((SELECT list(k.order_detail_id ORDER BY k.rank) FROM ranked k
                 WHERE k.req_id = r.req_id AND r.page >= 1
                   AND k.rank > (r.page - 1) * r.size AND k.rank <= r.page * r.size), []) AS page_ids
FROM reqs r LEFT JOIN figs f ON f.req_id = r.req_id
"""
