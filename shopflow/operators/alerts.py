"""Coupon-abuse alerts over sliding event-time windows.

Windows last 300 s and start every 5 s at multiples of 5 s since the
epoch (start included, end excluded), so each event lies in 60 windows.
Per (device, window) the profile holds the distinct coupon accounts and
items, every event kind in (ts, log_id) order and whether an item was
clicked.  A window alerts when at least ``min_accounts`` accounts claimed
coupons and nothing was clicked.  Alerts are throttled to one per device
and UTC minute of (window end - 1 ms): the latest-ending window wins, and
its alert id is '<mid>_<epoch minute>'.

Windows are worked out in blocks: 60 windows in a row, which start within
300 s of each other. An event is copied to the one or two blocks whose windows
hold it, not to 60 windows, and a (device, block) group is bounded by what the
device sends in 600 s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

COUPON = "coupon"
CLICK = "clickItem"
PROFILE_COLUMNS = ("window_start", "window_end", "mid", "uids", "item_ids", "events", "clicked")
ALERT_COLUMNS = ("alert_id", "mid", "uids", "item_ids", "events", "ts")


WINDOW_MS = 300_000
SLICE_MS = 5_000
SLICES = WINDOW_MS // SLICE_MS
SPAN_MINUTES = 5


def event_slice(ts_ms: Column) -> Column:
    """The number since the epoch of the 5-second slice that holds a time."""
    return F.floor(ts_ms / SLICE_MS).cast("bigint")


def block_of(first: Column) -> Column:
    """The block of the window that starts with slice ``first``."""
    return F.floor(first / SLICES).cast("bigint")


def copied_to_blocks(events: DataFrame) -> DataFrame:
    """The events with their ``slice``, once per ``block`` that has a window holding them."""
    timed = events.withColumn("slice", event_slice(F.col("ts")))
    return timed.withColumn("block", F.explode(
        F.sequence(block_of(F.col("slice") - (SLICES - 1)), block_of(F.col("slice")))))


def in_window(slice_: Column, first: Column) -> Column:
    return (slice_ >= first) & (slice_ < first + SLICES)


def values_in_window(found: Column, first: Column) -> Column:
    """The distinct values of (slice, value) pairs that lie in a window."""
    return F.array_distinct(F.transform(F.filter(found, lambda x: in_window(x["slice"], first)), lambda x: x["value"]))


def claimed(name: str) -> Column:
    """The (slice, value) pairs of a column of coupon claims."""
    return F.collect_set(F.when((F.col("evid") == F.lit(COUPON)) & F.col(name).isNotNull(),
                                F.struct("slice", F.col(name).alias("value"))))


def clicks() -> Column:
    """The slices with a click on an item."""
    return F.collect_set(F.when(F.col("evid") == F.lit(CLICK), F.col("slice")))


def block_events(copies: DataFrame) -> DataFrame:
    """What the profiles of a block's windows are made of, one row per (mid, block)."""
    # Dealt out first, events are grouped once; folding them before would sort them twice for nothing.
    return (copies.repartition("mid", "block").groupBy("mid", "block").agg(
        claimed("uid").alias("accounts"), claimed("itemid").alias("items"), clicks().alias("clicks"),
        # A set of (ts, log_id, evid): redelivered copies of a line count once.
        F.array_sort(F.collect_set(F.struct("ts", "log_id", "evid"))).alias("sent"),
        F.min("slice").alias("earliest"), F.max("slice").alias("latest")))


def profiles_of(blocks: DataFrame, firsts: Column) -> DataFrame:
    """The profiles (PROFILE_COLUMNS) of the windows that start with the slices ``firsts`` of each block."""
    def profile(first: Column) -> Column:
        start = first * SLICE_MS
        sent = F.filter("sent", lambda e: (e["ts"] >= start) & (e["ts"] < start + WINDOW_MS))
        return F.struct(
            F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + WINDOW_MS).alias("window_end"),
            F.array_sort(values_in_window(F.col("accounts"), first)).alias("uids"),
            F.array_sort(values_in_window(F.col("items"), first)).alias("item_ids"),
            F.transform(sent, lambda e: e["evid"]).alias("events"),
            F.exists("clicks", lambda c: in_window(c, first)).alias("clicked"))

    return (blocks.select("mid", F.explode(F.transform(firsts, profile)).alias("w"))
            .select(*["mid" if c == "mid" else f"w.{c}" for c in PROFILE_COLUMNS]))


def device_window_profile(events: DataFrame, time_col: str = "ts") -> DataFrame:
    """One row per (mid, window) holding any of the device's events (PROFILE_COLUMNS)."""
    slim = events.select("mid", "uid", "evid", "itemid", "log_id", F.col(time_col).alias("ts"))
    start = F.col("block") * SLICES
    reached = F.sequence(F.greatest(start, F.col("earliest") - (SLICES - 1)),
                         F.least(start + (SLICES - 1), F.col("latest")))
    return profiles_of(block_events(copied_to_blocks(slim)), reached).where(F.size("events") > 0)


def alert_windows(profiles: DataFrame, min_accounts: int = 4) -> DataFrame:
    """Windows meeting the rule: at least ``min_accounts`` coupon accounts and no click."""
    return profiles.where((F.size("uids") >= min_accounts) & ~F.col("clicked"))


def throttle(windows: DataFrame) -> DataFrame:
    """The latest-ending window of each device and minute: mid, minute, first.

    Windows are told by their first slice, so this comes before their events are collected.
    """
    return windows.groupBy("mid", "minute").agg(F.max("first").alias("first"))


def as_alerts(profiles: DataFrame) -> DataFrame:
    """Profiles of throttled windows as alerts (ALERT_COLUMNS)."""
    end_ms = F.unix_millis("window_end")
    return profiles.select(F.concat_ws("_", "mid", end_minute(end_ms).cast("string")).alias("alert_id"),
                           "mid", "uids", "item_ids", "events", (end_ms - 1).alias("ts"))


def coupon_alerts(events: DataFrame, min_accounts: int = 4, time_col: str = "ts") -> DataFrame:
    """Throttled alerts of a set of events (batch form)."""
    timed = events if time_col == "ts" else events.withColumn("ts", F.col(time_col))
    return minute_alerts(*_events_and_candidates(timed, min_accounts), min_accounts)


# ------------------------------------------------------ candidate minutes
#
# Most windows cannot meet the rule.  A window ending in minute m (of end - 1 ms)
# only holds events of minutes m-5 .. m, so if a device's coupon claims with
# an account over those six minutes number fewer than ``min_accounts``, no
# window of that minute can alert.  Only windows of candidate minutes are
# looked at; the bound needs one cheap aggregation per (device, minute).

def event_minute(ts_ms: Column) -> Column:
    return F.floor(ts_ms / 60_000).cast("bigint")


def end_minute(window_end_ms: Column) -> Column:
    """The throttling minute of a window: epoch minute of (end - 1 ms)."""
    return F.floor((window_end_ms - 1) / 60_000).cast("bigint")


def candidate_minutes(events: DataFrame, min_accounts: int = 4) -> DataFrame:
    """(mid, minute) keys whose windows could meet the rule (an upper bound, so exact)."""
    claims = F.count_if((F.col("evid") == F.lit(COUPON)) & F.col("uid").isNotNull())
    per_minute = (events.groupBy("mid", event_minute(F.col("ts")).alias("bucket"))
                  .agg(claims.alias("n")).where(F.col("n") > 0))
    spread = per_minute.select("mid", "n", F.explode(
        F.sequence(F.col("bucket"), F.col("bucket") + SPAN_MINUTES)).alias("minute"))
    return (spread.groupBy("mid", "minute").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_accounts).select("mid", "minute"))


def needed_minutes(candidates: DataFrame) -> DataFrame:
    """(mid, bucket) minutes whose events lie in windows of candidate minutes."""
    return (candidates.select("mid", F.explode(
        F.sequence(F.col("minute") - SPAN_MINUTES, F.col("minute"))).alias("bucket")).distinct())


def qualifying_windows(events: DataFrame, candidates: DataFrame, min_accounts: int = 4) -> DataFrame:
    """(mid, minute, first) of the windows that meet the rule; ``first`` is the number of their first slice.

    Only coupon claims and clicks matter here.
    """
    coupon, click = F.col("evid") == F.lit(COUPON), F.col("evid") == F.lit(CLICK)
    blocks = (copied_to_blocks(events.where((coupon & F.col("uid").isNotNull()) | click).select("mid", "uid", "evid", "ts"))
              .repartition("mid", "block").groupBy("mid", "block")
              .agg(claimed("uid").alias("accounts"), clicks().alias("clicks"))
              .where(F.size("accounts") >= min_accounts))
    start = F.col("block") * SLICES
    meets = lambda first: (~F.exists("clicks", lambda c: in_window(c, first))
                           & (F.size(values_in_window(F.col("accounts"), first)) >= min_accounts))
    return (blocks.select("mid", F.explode(F.filter(F.sequence(start, start + (SLICES - 1)), meets)).alias("first"))
            .select("mid", end_minute((F.col("first") + SLICES) * SLICE_MS).alias("minute"), "first")
            .join(candidates, ["mid", "minute"], "left_semi"))


def window_profiles(events: DataFrame, windows: DataFrame) -> DataFrame:
    """The profiles (PROFILE_COLUMNS) of chosen windows; only events of their blocks are collected."""
    windows = windows.checkpoint()  # read twice below
    chosen = windows.groupBy("mid", block_of(F.col("first")).alias("block")).agg(F.collect_list("first").alias("firsts"))
    copies = copied_to_blocks(events).join(chosen.select("mid", "block"), ["mid", "block"], "left_semi")
    return profiles_of(block_events(copies).join(chosen, ["mid", "block"]), F.col("firsts"))


def alerting_windows(events: DataFrame, candidates: DataFrame, min_accounts: int = 4) -> DataFrame:
    """Windows ending in a candidate minute that meet the rule (PROFILE_COLUMNS)."""
    return window_profiles(events, qualifying_windows(events, candidates, min_accounts))


def minute_alerts(events: DataFrame, candidates: DataFrame, min_accounts: int = 4) -> DataFrame:
    """The alert of each candidate minute that has one (ALERT_COLUMNS).

    Events are collected for the latest window of a minute only, the one that is reported.
    """
    latest = throttle(qualifying_windows(events, candidates, min_accounts))
    return as_alerts(window_profiles(events, latest))


def _events_and_candidates(events: DataFrame, min_accounts: int) -> tuple[DataFrame, DataFrame]:
    """The six columns the rule reads and the candidate minutes.

    Each is computed once and written below the checkpoint folder, since several
    steps read them; the log is parsed once.
    """
    slim = events.select("mid", "uid", "evid", "itemid", "log_id", "ts").checkpoint()
    return slim, candidate_minutes(slim, min_accounts).checkpoint()


def coupon_alert_windows_fast(events: DataFrame, min_accounts: int = 4) -> DataFrame:
    """Qualifying windows of a set of events, profiling only those."""
    return alerting_windows(*_events_and_candidates(events, min_accounts), min_accounts)
