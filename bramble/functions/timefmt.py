"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Floor of the elapsed seconds, as BIGINT."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def duration_label(seconds: Column) -> Column:
    """'Xm Ys' below an hour, else 'Xh Ym Zs'. 3600 gives '1h 0m 0s', 600 gives '10m 0s'."""
    s = seconds.cast("bigint")
    h = F.floor(s / 3600).cast("bigint")
    m = F.floor(F.pmod(s, F.lit(3600)) / 60).cast("bigint")
    sec = F.pmod(s, F.lit(60)).cast("bigint")
    return F.when(s < 3600, F.format_string("%dm %ds", F.floor(s / 60).cast("bigint"), sec)) \
        .otherwise(F.format_string("%dh %dm %ds", h, m, sec))
