"""Ledger, finance and retention reports equal their plain Python versions."""

import os

import pytest

from tests import expected
from tokoflow.plans import reports

FINANCE = {
    "finance_performance": {},
    "daily_finance_performance": {"period": "date"},
    "weekly_finance_performance": {"period": "week"},
    "monthly_finance_performance": {"period": "month"},
    "branch_finance_performance": {"branch": "name"},
    "branch_daily_finance_performance": {"branch": "name", "period": "date"},
    "branch_weekly_finance_performance": {"branch": "name", "period": "week"},
    "branch_monthly_finance_performance": {"branch": "name", "period": "month"},
    "monthly_finance_zero_filled": {"period": "month", "zero_fill": True},
    "weekly_finance_calendar_weeks": {"period": "calendar_week"},
    "branch_finance_by_branch_id": {"branch": "branch_id"},
}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", FINANCE)
def test_finance(spark, folder, name):
    expected.assert_rows(getattr(reports, name)(spark, folder), expected.finance(folder, expected.stored_facts(folder), **FINANCE[name]))


def test_ledger(spark, folder):
    expected.assert_rows(reports.sum_transactions(spark, folder), expected.ledger(expected.stored_facts(folder)))


def test_retention(spark, folder):
    facts = expected.stored_facts(folder)
    expected.assert_rows(reports.customers_retention(spark, folder), expected.retention(facts))
    expected.assert_rows(reports.branch_monthly_retention(spark, folder), expected.retention(facts, by_branch=True))
