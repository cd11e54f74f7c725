"""Report periods as column expressions (all in the UTC session zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekly reports count seven-day weeks from this Sunday.
WEEK_ANCHOR = dt.date(2024, 12, 29)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_bucket(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_bucket(ts: Column | str) -> Column:
    """First day of the UTC month, as a DATE."""
    return F.trunc(_col(ts), "month")


def month_start(ts: Column | str) -> Column:
    """Midnight UTC on the first of the month, as a TIMESTAMP."""
    return F.date_trunc("month", _col(ts))


def _anchor_micros(anchor: dt.date) -> int:
    epoch = dt.datetime(1970, 1, 1)
    return (dt.datetime.combine(anchor, dt.time()) - epoch) // dt.timedelta(microseconds=1)


def week_bucket(ts: Column | str, anchor: dt.date = WEEK_ANCHOR) -> Column:
    """Seven-day week of a timestamp, counted from ``anchor``.

    The time elapsed since anchor midnight is cut to whole days toward zero
    (so -7.5 days gives -7), then floored to a multiple of seven. Before the
    anchor this puts a Saturday after midnight into the following week, which
    is how the weekly reports have always bucketed such orders.
    """
    elapsed = F.unix_micros(_col(ts)) - F.lit(_anchor_micros(anchor))
    # A double-to-long cast truncates toward zero.
    days = (elapsed / F.lit(_MICROS_PER_DAY)).cast("long")
    return F.date_add(F.lit(anchor), (F.floor(days / 7) * 7).cast("int"))


def calendar_week_bucket(ts: Column | str, anchor: dt.date = WEEK_ANCHOR) -> Column:
    """Sunday-to-Saturday week (for a Sunday anchor) of the UTC date of ``ts``."""
    days = F.datediff(F.to_date(_col(ts)), F.lit(anchor))
    return F.date_add(F.lit(anchor), (F.floor(days / 7) * 7).cast("int"))
