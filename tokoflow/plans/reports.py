"""Batch queries over a folder of retail inputs.

Each function takes a session and the folder holding the inputs and returns
the query's DataFrame, unevaluated. The stored fact table is read whole,
repeats included; dimension lookups use the current snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokoflow.operators import facts, finance, ledger, performance, retention, sales, snapshots
from tokoflow.plans.inputs import RetailSource
from tokoflow.session import shared_dir
from tokoflow.schemas import FACT_COLUMNS, TERRITORY_TOPIC, REGION_TOPIC
from tokoflow.sources.topics import route_messages

# Default routes of the mixed CRM feed: route name, topic, marker text.
CRM_ROUTES = [
    ("territory", TERRITORY_TOPIC, '"territoryid"'),
    ("region", REGION_TOPIC, '"regionid"'),
]


# Topic decoding and sales history.

def decode_sales_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every sales record decoded into its fifteen typed fields."""
    return RetailSource(spark, root).decoded_sales()


def completed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Decoded sales records that are done, paid and delivered or unshipped."""
    return sales.completed_sales(RetailSource(spark, root).decoded_sales())


def latest_sale_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest record of every sale id with its number of distinct records."""
    return sales.latest_sale_versions(RetailSource(spark, root).decoded_sales())


def late_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, sales that reached the topic after the day ended."""
    return sales.late_sales_by_day(RetailSource(spark, root).decoded_sales())


def reversed_completed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales sent as completed and later sent with the payment rejected.

    The narrow candidate rows are checkpointed (to ``spark.checkpoint.dir``)
    so the topic is decoded once for both passes.
    """
    shared_dir(spark)
    return sales.reversed_completed_sales(RetailSource(spark, root).decoded_sales(), stage=lambda df: df.checkpoint())


def order_status_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, sales completed, rejected or open by latest record."""
    return sales.order_status_daily_funnel(RetailSource(spark, root).decoded_sales())


def quarantine_bad_sales_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sales records that can't become sales, with the reason."""
    return sales.quarantine_bad_sales_messages(RetailSource(spark, root).sales_topic())


def sales_message_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, record counts, repeats and damage counts."""
    return sales.sales_message_quality(RetailSource(spark, root).sales_topic())


def route_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """The CRM territory and region records split into named routes."""
    return route_messages(RetailSource(spark, root).dimension_topics(), CRM_ROUTES)


# Dimension snapshots.

def product_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current product table."""
    return RetailSource(spark, root).product


def promotion_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current promotion calendar."""
    return RetailSource(spark, root).promotions


def branch_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current branch table."""
    return RetailSource(spark, root).branch


def customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current customer table."""
    return RetailSource(spark, root).customers


def employee_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current employee table."""
    return RetailSource(spark, root).employee


def fact_employee(spark: SparkSession, root: str) -> DataFrame:
    """Active staff list."""
    return snapshots.fact_employee(RetailSource(spark, root).employee)


def dimension_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension topic and id, how many versions were sent and when."""
    src = RetailSource(spark, root)
    return snapshots.dimension_version_counts(src.dimension_topics(), src.customer_topic())


def promotion_day_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current promotions on days that carry more than one."""
    return snapshots.promotion_day_conflicts(RetailSource(spark, root).promotions)


# The fact table.

def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Priced fact rows of every completed record of the sales topic."""
    src = RetailSource(spark, root)
    return facts.fact_sales(src.decoded_sales(), src.product, src.promotions)


def merge_fact_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with each sale's latest completed version merged in.

    The incoming rows are read twice (for their ids and for the union), so
    they are checkpointed (to ``spark.checkpoint.dir``) and the topic is
    decoded once; ``jobs.merge_fact_into_warehouse`` stores the result.
    """
    shared_dir(spark)
    src = RetailSource(spark, root)
    latest = facts.latest_completed_records(src.decoded_sales())
    source = facts.price_sales(latest, src.product, src.promotions).checkpoint()
    return facts.merge_facts(src.warehouse_sales().select(*FACT_COLUMNS), source)


# Ledger and finance.

def sum_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The income and expense ledger of the stored fact."""
    return ledger.sum_transactions(RetailSource(spark, root).warehouse_sales())


def _finance(spark: SparkSession, root: str, **kw) -> DataFrame:
    src = RetailSource(spark, root)
    branch = src.branch if kw.get("by_branch") else None
    return finance.finance_report(src.warehouse_sales(), src.product, branch=branch, **kw)


def finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time finance totals as one row."""
    return _finance(spark, root)


def daily_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per UTC order day."""
    return _finance(spark, root, grain="day")


def weekly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per seven-day week from Sunday 2024-12-29."""
    return _finance(spark, root, grain="week")


def monthly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per calendar month."""
    return _finance(spark, root, grain="month")


def branch_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time finance measures per branch name, without units."""
    return _finance(spark, root, by_branch="name", with_units=False)


def branch_daily_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per branch name and day."""
    return _finance(spark, root, by_branch="name", grain="day")


def branch_weekly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per branch name and seven-day week."""
    return _finance(spark, root, by_branch="name", grain="week")


def branch_monthly_finance_performance(spark: SparkSession, root: str) -> DataFrame:
    """Finance measures per branch name and month."""
    return _finance(spark, root, by_branch="name", grain="month")


def monthly_finance_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    """Monthly finance with missing expenses and revenue as zero."""
    return _finance(spark, root, grain="month", zero_fill=True)


def branch_finance_by_branch_id(spark: SparkSession, root: str) -> DataFrame:
    """Branch finance grouped by branch id (namesakes stay apart)."""
    return _finance(spark, root, by_branch="id", with_units=False)


def weekly_finance_calendar_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly finance over true Sunday-to-Saturday calendar weeks."""
    return _finance(spark, root, grain="calendar_week")


def monthly_expense_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per month, income and expenses split into the four ledger kinds."""
    return ledger.monthly_expense_breakdown(RetailSource(spark, root).warehouse_sales())


# Performance, audits and customers.

def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product with the current product name."""
    src = RetailSource(spark, root)
    return performance.product_performance(src.warehouse_sales(), src.product)


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units and net amount per branch id."""
    src = RetailSource(spark, root)
    return performance.branch_performance(src.warehouse_sales(), src.branch)


def monthly_branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units and net amount per branch id and month."""
    src = RetailSource(spark, root)
    return performance.monthly_branch_performance(src.warehouse_sales(), src.branch)


def branch_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each branch and month."""
    src = RetailSource(spark, root)
    return performance.branch_best_sellers(src.warehouse_sales(), src.product)


def product_price_periods(spark: SparkSession, root: str) -> DataFrame:
    """Price history of every product with what it sold at each price."""
    src = RetailSource(spark, root)
    return performance.sales_by_price_period(src.warehouse_sales(), snapshots.price_periods(src.dimension_topics()))


def category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, list-price sales and amount per stored category and month."""
    return performance.category_monthly_sales(RetailSource(spark, root).warehouse_sales())


def payment_method_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and amount per payment method and month, named."""
    src = RetailSource(spark, root)
    return performance.payment_method_monthly_sales(src.warehouse_sales(), src.payment_methods)


def promotion_performance(spark: SparkSession, root: str) -> DataFrame:
    """What each day's promotion sold and gave away."""
    return performance.promotion_performance(RetailSource(spark, root).warehouse_sales())


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer orders, units, money, span and active months."""
    return performance.customer_purchase_summary(RetailSource(spark, root).warehouse_sales())


def unknown_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales of products without a current record."""
    src = RetailSource(spark, root)
    return performance.unknown_product_sales(src.warehouse_sales(), src.product)


def unknown_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales of branches without a current record."""
    src = RetailSource(spark, root)
    return performance.unknown_branch_sales(src.warehouse_sales(), src.branch)


def monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer and month pairs of the stored fact."""
    return retention.monthly_customers(RetailSource(spark, root).warehouse_sales())


def customers_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forward customer retention."""
    return retention.customers_retention(RetailSource(spark, root).warehouse_sales())


def branch_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forward retention per branch."""
    return retention.branch_monthly_retention(RetailSource(spark, root).warehouse_sales())


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return retention.approx_monthly_active_customers(RetailSource(spark, root).warehouse_sales())


def approx_branch_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per branch and month."""
    return retention.approx_branch_monthly_customers(RetailSource(spark, root).warehouse_sales())


def channel_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per month, online and in-store sales side by side with their expenses."""
    return performance.channel_monthly_sales(RetailSource(spark, root).warehouse_sales())


def branch_staff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active staff count and salaries per branch."""
    src = RetailSource(spark, root)
    return snapshots.branch_staff_summary(src.employee, src.branch)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month and months since, customers buying again."""
    return retention.customer_cohort_retention(RetailSource(spark, root).warehouse_sales())
