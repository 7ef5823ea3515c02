"""Time columns derived with plain arithmetic, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits floored."""
    return F.unix_millis(ts)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """Two-digit UTC hour ('00'..'23') of epoch milliseconds."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")


def local_date_hour(ms: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """(date, two-digit hour) of epoch milliseconds on the wall clock of zone ``tz``."""
    if tz == "UTC":
        return utc_date_of_ms(ms), utc_hour_of_ms(ms)
    # Zone-free arithmetic on timestamps without time zone, so the session's
    # own zone never enters.
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(local), F.lpad(F.hour(local).cast("string"), 2, "0")


def day_start(date: Column) -> Column:
    """The instant a UTC calendar day starts."""
    return F.timestamp_seconds(F.unix_date(date.cast("date")).cast("bigint") * 86_400)


def day_bounds(date: str) -> tuple[Column, Column]:
    """[start, end) instants of a UTC day.

    Both fold to literals, so a filter on an instant column with them reaches
    the Parquet scan as a pushed filter.
    """
    day = F.lit(date).cast("date")
    return day_start(day), day_start(F.date_add(day, 1))
