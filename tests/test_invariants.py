"""Invariants and properties: periods add up to the total, and the column
rules agree with plain Python on random inputs."""

import datetime as dt
import decimal
import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tokoflow.functions.periods import WEEK_ANCHOR, week_bucket
from tokoflow.functions.sales import discount_value, net_amount
from tokoflow.plans import reports


def test_period_reports_add_up_to_the_total(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    total = reports.finance_performance(spark, root).first()
    for query in (reports.daily_finance_performance, reports.weekly_finance_performance,
                  reports.monthly_finance_performance, reports.weekly_finance_calendar_weeks):
        rows = query(spark, root).collect()
        assert sum(r.unit_sold for r in rows) == total.unit_sold
        assert sum(r.gmv for r in rows) == total.gmv
        assert math.isclose(sum(r.gross_profit for r in rows), total.gross_profit, rel_tol=1e-12)
        assert math.isclose(sum(r.revenue or 0 for r in rows), total.revenue, rel_tol=1e-12)


def test_branch_performance_adds_up_to_total_units(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    total = reports.finance_performance(spark, root).first()
    assert sum(r.total_sales for r in reports.branch_performance(spark, root).collect()) == total.unit_sold
    assert sum(r.jumlah_terjual for r in reports.product_performance(spark, root).collect()) == total.unit_sold


def python_week(ts: dt.datetime) -> dt.date:
    anchor = dt.datetime.combine(WEEK_ANCHOR, dt.time())
    seconds = (ts - anchor).total_seconds()
    days = int(seconds / 86400)  # toward zero
    return WEEK_ANCHOR + dt.timedelta(days=7 * math.floor(days / 7))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2026, 12, 31)),
                min_size=1, max_size=40))
def test_week_bucket_matches_python(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.w for r in df.select(week_bucket("ts").alias("w")).collect()]
    assert got == [python_week(t) for t in times]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 10**9)), st.one_of(st.none(), st.integers(0, 250)),
                          st.one_of(st.none(), st.integers(0, 150))), min_size=1, max_size=40))
def test_amounts_match_integer_arithmetic(spark, rows):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "price long, quantity int, disc int")
    out = df.select(
        net_amount(F.col("price"), F.col("quantity"), F.col("disc")).alias("net"),
        discount_value(F.col("price"), F.col("quantity"), F.col("disc")).alias("discount"),
    ).collect()
    for (price, qty, disc), r in zip(rows, out):
        if price is None or qty is None:
            assert r.net is None
            continue
        gross = price * qty
        # Truncated toward zero, also when a discount over 100% makes it negative.
        scaled = gross * (100 - disc) if disc is not None else None
        expected = gross if disc is None else (abs(scaled) // 100) * (1 if scaled >= 0 else -1)
        assert r.net == expected
        if disc is not None:
            assert r.discount == decimal.Decimal(gross * disc) / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2026, 12, 31)),
                min_size=1, max_size=40))
def test_calendar_week_bucket_matches_python(spark, times):
    from tokoflow.functions.periods import calendar_week_bucket

    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.w for r in df.select(calendar_week_bucket("ts").alias("w")).collect()]
    # The Sunday on or before each UTC date (the anchor is a Sunday).
    want = [t.date() - dt.timedelta(days=(t.date().weekday() + 1) % 7) for t in times]
    assert got == want
