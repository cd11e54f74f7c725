"""Plan shape: JVM-only expressions, one scan for the ledger, one JSON parse
per decoded input, pruned scans."""

import contextlib
import io
import os

import pytest

from tokoflow.plans import reports

QUERIES = [
    "decode_sales_messages", "completed_sales", "latest_sale_versions", "build_fact_sales",
    "sum_transactions", "finance_performance", "daily_finance_performance", "branch_weekly_finance_performance",
    "product_performance", "customers_retention", "quarantine_bad_sales_messages", "sales_message_quality",
    "reversed_completed_sales", "merge_fact_into_warehouse", "promotion_performance",
]


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_text(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ledger_scans_the_fact_once(spark, data_root):
    plan = plan_text(reports.sum_transactions(spark, os.path.join(data_root, "sf0.001")), "simple")
    assert plan.count("FileScan parquet") == 1


def test_sales_values_parsed_once(spark, data_root):
    plan = plan_text(reports.completed_sales(spark, os.path.join(data_root, "sf0.001")), "simple")
    assert plan.count("from_json(") == 1


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reports.branch_performance(spark, os.path.join(data_root, "sf0.001")), "simple")
    fact_scan = next(line for line in plan.splitlines() if "warehouse_sales" in line)
    read_schema = fact_scan.split("ReadSchema:")[1]
    assert "branch_id" in read_schema and "quantity" in read_schema and "amount" in read_schema
    assert "product_name" not in read_schema and "customer_id" not in read_schema


def test_topic_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(reports.product_snapshot(spark, os.path.join(data_root, "sf0.001")), "simple")
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop.public.product)]" in plan
