"""Order-line joins, the sale-detail table and sale search against the SQL statements of their results."""

import pytest

from conftest import assert_same_rows, duck
from shopflow.plans import sales

CASES = [
    (sales.order_detail_inner, sales.ORDER_DETAIL_INNER_SQL),
    (sales.order_detail_full, sales.ORDER_DETAIL_FULL_SQL),
    (sales.order_line_interval_join, sales.ORDER_LINE_INTERVAL_JOIN_SQL),
    (sales.sale_detail_stream, sales.SALE_DETAIL_STREAM_SQL),
    (sales.sale_detail_rejects, sales.SALE_DETAIL_REJECTS_SQL),
    (sales.sale_search_hits, sales.SALE_SEARCH_HITS_SQL),
    (sales.sale_hit_count, sales.SALE_HIT_COUNT_SQL),
    (sales.sale_gender_terms, sales.SALE_GENDER_TERMS_SQL),
    (sales.sale_age_terms, sales.SALE_AGE_TERMS_SQL),
    (sales.sale_age_share, sales.SALE_AGE_SHARE_SQL),
    (sales.sale_gender_share, sales.SALE_GENDER_SHARE_SQL),
    (sales.sale_relevance, sales.SALE_RELEVANCE_SQL),
    (sales.sale_page, sales.SALE_PAGE_SQL),
    (sales.sale_report, sales.SALE_REPORT_SQL),
    (sales.search_log_replay, sales.SEARCH_LOG_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_result_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)
