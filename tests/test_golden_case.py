"""A hand-worked case: nine sales, two products, three branches, one
promotion, with the expected fact, ledger, finance, performance and
retention values worked out by hand. All rows are made up for the test."""

import datetime as dt

import pytest

from tests.records import topic_frame
from tokoflow.operators import facts, finance, performance, snapshots
from tokoflow.operators.ledger import sum_transactions
from tokoflow.operators.sales import decode_sales

D = dt.date


def sale(i, product, customer, branch, qty, when, order, pay, ship, online, fee, free):
    return {"id": i, "product_id": product, "customer_id": customer, "branch_id": branch, "quantity": qty,
            "payment_method": 1, "order_date": when, "order_status": order, "payment_status": pay,
            "shipping_status": ship, "is_online_transaction": online, "delivery_fee": fee,
            "is_free_delivery_fee": free, "created_at": when, "modified_at": None}


SALES = [
    sale(1, 1, 10, 1, 1, "2025-01-01 10:00:00", 2, 2, None, False, 0, None),
    sale(2, 2, 11, 2, 2, "2025-01-01 11:00:00", 2, 2, 2, True, 300, True),
    sale(3, 2, 10, 3, 1, "2025-02-03 09:00:00", 2, 2, None, False, 0, None),
    sale(4, 1, 10, 1, 2, "2024-12-28 12:00:00", 2, 2, 2, True, 150, False),
    sale(5, 99, 12, 2, 3, "2025-02-03 10:00:00", 2, 2, None, False, 0, None),
    sale(6, 2, 12, 9, 1, "2025-02-04 10:00:00", 2, 2, None, False, 0, None),
    sale(7, 1, 11, 1, 1, "2025-01-02 10:00:00", 1, None, None, False, 0, None),
    sale(8, 1, 11, 1, 1, "2025-01-02 10:00:00", 2, 3, None, False, 0, None),
    sale(9, 1, 11, 1, 1, "2025-01-02 10:00:00", 2, 2, 1, True, 100, True),
]

DIMENSIONS = [
    ("shop.public.product", {"id": 1, "product_name": "Coffee", "price": 1005, "profit": 20}),
    ("shop.public.product", {"id": 2, "product_name": "Tea", "price": 2000, "profit": 10}),
    ("shop.public.branch", {"id": 1, "name": "North"}),
    ("shop.public.branch", {"id": 2, "name": "South"}),
    ("shop.public.branch", {"id": 3, "name": "North"}),
    ("shop.public.promotions", {"id": 1, "event_name": "NewYear", "disc": 10, "time": "2025-01-01"}),
]


@pytest.fixture(scope="module")
def case(spark):
    dims = topic_frame(spark, DIMENSIONS)
    product = snapshots.product_snapshot(dims)
    branch = snapshots.branch_snapshot(dims)
    promotions = snapshots.promotion_snapshot(dims)
    decoded = decode_sales(topic_frame(spark, [("shop.public.sales", s) for s in SALES]))
    fact = facts.fact_sales(decoded, product, promotions).cache()
    return fact, product, branch


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_amounts(case):
    fact, _, _ = case
    assert sorted(((r.id, r.amount) for r in fact.collect()), key=lambda x: x[0]) == [
        (1, 904), (2, 3600), (3, 2000), (4, 2010), (5, None), (6, 2000)]


def test_ledger(case):
    fact, _, _ = case
    legs = sorted(((r.type, r.sales_id, r.amount) for r in sum_transactions(fact).collect()),
                  key=lambda x: (x[0], x[1], x[2] or 0))
    assert legs == [
        ("income", 1, 904.0), ("income", 2, 4000.0), ("income", 3, 2000.0), ("income", 4, 2010.0),
        ("income", 5, None), ("income", 6, 2000.0),
        ("outcome", 1, 100.5), ("outcome", 2, 300.0), ("outcome", 2, 400.0)]


def test_total_finance(case):
    fact, product, _ = case
    r = finance.finance_report(fact, product).collect()
    assert [tuple(x) for x in r] == [(10, 800.5, 11015, 10914.0, 1403.0, 602.5)]


def test_monthly_finance(case):
    fact, product, _ = case
    got = rows(finance.finance_report(fact, product, grain="month"),
               "month", "unit_sold", "gmv", "outcome", "revenue", "gross_profit", "nett_profit")
    assert got == [
        (D(2024, 12, 1), 2, 2010, None, 2010.0, 402.0, None),
        (D(2025, 1, 1), 3, 5005, 800.5, 4904.0, 601.0, -199.5),
        (D(2025, 2, 1), 5, 4000, None, 4000.0, 400.0, None)]


def test_weekly_finance_puts_saturday_before_anchor_in_next_week(case):
    fact, product, _ = case
    got = rows(finance.finance_report(fact, product, grain="week"),
               "week", "unit_sold", "gmv", "outcome", "revenue", "gross_profit", "nett_profit")
    assert got == [
        (D(2024, 12, 29), 5, 7015, 800.5, 6914.0, 1003.0, 202.5),
        (D(2025, 2, 2), 5, 4000, None, 4000.0, 400.0, None)]


def test_calendar_weeks_keep_saturday_in_its_week(case):
    fact, product, _ = case
    weeks = [r.week for r in finance.finance_report(fact, product, grain="calendar_week").collect()]
    assert D(2024, 12, 22) in weeks


def test_branch_finance_merges_namesakes_and_blanks_unknown(case):
    fact, product, branch = case
    got = finance.finance_report(fact, product, branch=branch, by_branch="name", with_units=False)
    assert sorted((tuple(r) for r in got.collect()), key=lambda t: (t[0] is None, t[0] or "")) == [
        ("North", 100.5, 5015, 4914.0, 803.0, 702.5),
        ("South", 700.0, 4000, 4000.0, 400.0, -300.0),
        (None, None, None, None, None, None)]


def test_branch_finance_by_id_keeps_unknown_branch_measures(case):
    fact, product, branch = case
    got = {r.branch_id: r for r in finance.finance_report(
        fact, product, branch=branch, by_branch="id", with_units=False).collect()}
    assert got[9].name is None and got[9].gmv == 2000 and got[9].revenue == 2000.0
    assert got[1].name == "North" and got[3].name == "North"


def test_product_performance(case):
    fact, product, _ = case
    assert rows(performance.product_performance(fact, product), "product_id", "product_name", "jumlah_terjual") == [
        (1, "Coffee", 3), (2, "Tea", 4), (99, None, 3)]


def test_branch_performance(case):
    fact, _, branch = case
    assert rows(performance.branch_performance(fact, branch), "branch_id", "branch_name", "total_sales", "amount") == [
        (1, "North", 3, 2914), (2, "South", 5, 3600), (3, "North", 1, 2000), (9, None, 1, 2000)]


def test_week_anchor_is_a_parameter(case):
    fact, product, _ = case
    weeks = rows(finance.finance_report(fact, product, grain="week", week_anchor=D(2024, 12, 30)), "week")
    # Monday 2024-12-30 as anchor: sale 4 (Saturday 2024-12-28 noon) is -1.5 days -> -1 -> week of 2024-12-23.
    assert (D(2024, 12, 23),) in weeks
    with pytest.raises(ValueError):
        finance.finance_report(fact, product, grain="week", week_anchor=D(2024, 12, 30),
                               base=finance.finance_base(fact))
