"""Default parameters of the jobs: one dashboard day and one search request."""

# Day shown by the dashboard and used by day-scoped reports.
REPORT_DATE = "2024-03-10"
# Inclusive day range a backfill recomputes.
BACKFILL_START = "2024-03-08"
BACKFILL_END = "2024-03-12"
# Instant separating already loaded logs from the next incremental batch (UTC).
LOAD_CUTOFF = "2024-03-12 00:00:00"
# Day that user ages are computed on.
AS_OF = "2024-03-18"
# Dashboard sale search.
SEARCH_KEYWORD = "black"
SEARCH_PAGE = 1
SEARCH_SIZE = 10
# Distinct coupon accounts on one device within a window that raise an alert.
MIN_ACCOUNTS = 4
