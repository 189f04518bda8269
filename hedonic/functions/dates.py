"""Calendar keys computed from epoch micros, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column | str) -> Column:
    """Monday of the UTC week (weeks start Monday 00:00 UTC)."""
    d = utc_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
