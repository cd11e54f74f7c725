"""Week buckets, retention gaps and approximate distinct counts."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from tokoflow.functions.periods import calendar_week_bucket, week_bucket
from tokoflow.plans import reports


def test_week_bucket_truncates_elapsed_days_toward_zero(spark):
    times = [
        dt.datetime(2024, 12, 29, 0, 0, 0),   # the anchor
        dt.datetime(2025, 1, 4, 23, 59, 59),  # last moment of week one
        dt.datetime(2025, 1, 5, 0, 0, 0),     # next week
        dt.datetime(2024, 12, 28, 12, 0, 0),  # Saturday noon before: -0.5 days -> 0
        dt.datetime(2024, 12, 28, 0, 0, 0),   # Saturday midnight: -1 day -> previous week
        dt.datetime(2024, 12, 21, 12, 0, 0),  # -7.5 days -> -7 -> previous week
        dt.datetime(2024, 12, 21, 0, 0, 0),   # -8 days -> two weeks back
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.w for r in df.select(week_bucket("ts").alias("w")).collect()]
    assert got == [dt.date(2024, 12, 29), dt.date(2024, 12, 29), dt.date(2025, 1, 5), dt.date(2024, 12, 29),
                   dt.date(2024, 12, 22), dt.date(2024, 12, 22), dt.date(2024, 12, 15)]
    cal = [r.w for r in df.select(calendar_week_bucket("ts").alias("w")).collect()]
    assert cal[3] == dt.date(2024, 12, 22) and cal[5] == dt.date(2024, 12, 15)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_customers_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    fact = spark.read.parquet(f"{root}/warehouse_sales.parquet")
    exact = {r.m: r.n for r in fact.filter(F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.month: r.customers for r in reports.approx_monthly_active_customers(spark, root).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n
    by_branch = reports.approx_branch_monthly_customers(spark, root)
    exact_b = {(r.branch_id, r.m): r.n for r in fact.groupBy(
        "branch_id", F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert by_branch.count() == len(exact_b)
    for r in by_branch.collect():
        n = exact_b[(r.branch_id, r.month)]
        assert abs(r.customers - n) <= 0.05 * n
