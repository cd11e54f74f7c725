"""Jobs that write: snapshots, mart refresh, exports and publishing.

The registered forms take ``(spark, folder)``, write below a fresh folder
under ``spark.checkpoint.dir`` and return a DataFrame read back from what
they wrote. The database jobs take a JDBC URL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.operators.snapshots import VERSION_ORDER, decode_dimension, latest_by_key
from tokoflow.plans import refresh, reports
from tokoflow.plans.inputs import RetailSource
from tokoflow.schemas import CUSTOMERS, CUSTOMERS_TOPIC
from tokoflow.session import run_dir
from tokoflow.sources import jdbc
from tokoflow.sources.envelopes import to_envelopes, write_envelopes
from tokoflow.sources.tables import ANALYTICS_LAYER, DIMENSION_LAYER, WAREHOUSE_LAYER, read_stored, read_table, write_table
from tokoflow.streaming.fact_stream import read_fact


def _row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table, rows`` of written tables, counted by Spark from what was
    stored (the run folder is left out, so repeated runs compare equal)."""
    parts = [
        read_stored(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def snapshot_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Store the current product, promotion, branch, employee, customer and
    payment-method tables; returns each stored table with its row count."""
    written = refresh.snapshot_dimensions(spark, RetailSource(spark, root), run_dir(spark, "snapshot_dimensions"))
    return _row_counts(spark, written)


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the ledger, staff list and twelve reports from one fact
    snapshot into the table store; returns each output with its row count."""
    written = refresh.refresh_marts(spark, RetailSource(spark, root), run_dir(spark, "refresh_marts"))
    return _row_counts(spark, written)


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Batch-build and store the fact table from the whole sales topic and
    the stored snapshots; returns the stored table."""
    path = refresh.build_fact_table(spark, RetailSource(spark, root), run_dir(spark, "build_fact_sales"))
    return read_stored(spark, path)


def merge_fact_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Merge the sales topic's latest completed versions into the stored fact
    and store the result; returns the stored table."""
    path = refresh.merge_into_warehouse(spark, RetailSource(spark, root), run_dir(spark, "merge_fact_into_warehouse"))
    return read_fact(spark, path)


def backfill_missing_sales(spark: SparkSession, root: str) -> DataFrame:
    """Append the completed sales that the stored fact lacks, priced as of the
    time they were sent; returns the added rows. The job runs twice, as it
    would after a retry: the second run adds nothing."""
    store, source = run_dir(spark, "backfill_missing_sales"), RetailSource(spark, root)
    added, again = (refresh.backfill_missing_sales(spark, source, store) for _ in range(2))
    if again.parts:
        raise RuntimeError("a second backfill found sales to add")
    return read_fact(spark, refresh.fact_table(spark, store).path, added)


def repair_stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """Clear the stored fact of rows that repeated or overlapping loads left
    behind; returns the repaired table."""
    return read_fact(spark, refresh.repair_stored_fact(spark, RetailSource(spark, root), run_dir(spark, "repair_stored_fact")))


def quarantine_bad_sales_messages(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact from the valid sales records alone and set the others
    aside in a table of their own, which is returned."""
    store = run_dir(spark, "quarantine_bad_sales_messages")
    refresh.build_fact_table(spark, RetailSource(spark, root), store, valid_only=True)
    return read_table(spark, store, WAREHOUSE_LAYER, "quarantined_sales")


def export_marts_jdbc(spark: SparkSession, root: str, url: str, store: str,
                      properties: dict[str, str] | None = None) -> dict[str, str]:
    """Refresh the marts into ``store`` and export each to the database,
    creating tables when absent and replacing their rows otherwise."""
    def export(df: DataFrame, name: str) -> None:
        jdbc.write_jdbc(df, url, name, mode="overwrite", properties=properties)

    return refresh.refresh_marts(spark, RetailSource(spark, root), store, export=export)


def upsert_customers_jdbc(spark: SparkSession, root: str, url: str, table: str = "customers",
                          batches: int = 1, properties: dict[str, str] | None = None) -> None:
    """Keep a database customer table current, keyed by customer id.

    Decoded customer records are applied in record order in ``batches``
    consecutive time slices; each slice is reduced to every id's latest
    record in it and merged with one statement.
    """
    records = decode_dimension(RetailSource(spark, root).customer_topic(), CUSTOMERS_TOPIC, CUSTOMERS)
    records = records.filter(F.col("id").isNotNull())
    # Equal time slices of the record timestamps; the two bounds come from
    # one distributed min/max aggregate.
    micros = F.unix_micros("timestamp")
    lo, hi = records.agg(F.min(micros), F.max(micros)).first()
    if lo is None:
        return
    span = float(hi - lo + 1)
    records = records.withColumn("_slice", (F.floor((micros - F.lit(lo)) / span * batches) + 1).cast("int"))
    for n in range(1, batches + 1):
        batch = records.filter(F.col("_slice") == n).drop("_slice")
        latest = latest_by_key(batch, ["id"], values=[c for c in CUSTOMERS.names if c != "id"] + VERSION_ORDER)
        jdbc.upsert_jdbc(latest.select(*CUSTOMERS.names), url, table, keys=["id"], properties=properties)


def publish_table_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current product table as keyed envelopes to files and
    return the published ``key, value`` records read back."""
    target = run_dir(spark, "publish_table_envelopes")
    records = to_envelopes(RetailSource(spark, root).product, name="product")
    write_envelopes(records, target, "shop.public.product")
    return spark.read.parquet(target).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def _stored(report: Callable[[SparkSession, str], DataFrame], layer: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that stores a report as its own table and returns that table."""

    @wraps(report)
    def job(spark: SparkSession, root: str) -> DataFrame:
        name = report.__name__
        return read_stored(spark, write_table(report(spark, root), run_dir(spark, name), layer, name))

    return job


# Snapshots and marts, each stored as its own table.
product_snapshot = _stored(reports.product_snapshot, DIMENSION_LAYER)
promotion_snapshot = _stored(reports.promotion_snapshot, DIMENSION_LAYER)
branch_snapshot = _stored(reports.branch_snapshot, DIMENSION_LAYER)
customer_snapshot = _stored(reports.customer_snapshot, DIMENSION_LAYER)
employee_snapshot = _stored(reports.employee_snapshot, DIMENSION_LAYER)
fact_employee = _stored(reports.fact_employee, ANALYTICS_LAYER)
sum_transactions = _stored(reports.sum_transactions, WAREHOUSE_LAYER)
finance_performance = _stored(reports.finance_performance, ANALYTICS_LAYER)
daily_finance_performance = _stored(reports.daily_finance_performance, ANALYTICS_LAYER)
weekly_finance_performance = _stored(reports.weekly_finance_performance, ANALYTICS_LAYER)
monthly_finance_performance = _stored(reports.monthly_finance_performance, ANALYTICS_LAYER)
branch_finance_performance = _stored(reports.branch_finance_performance, ANALYTICS_LAYER)
branch_daily_finance_performance = _stored(reports.branch_daily_finance_performance, ANALYTICS_LAYER)
branch_weekly_finance_performance = _stored(reports.branch_weekly_finance_performance, ANALYTICS_LAYER)
branch_monthly_finance_performance = _stored(reports.branch_monthly_finance_performance, ANALYTICS_LAYER)
product_performance = _stored(reports.product_performance, ANALYTICS_LAYER)
branch_performance = _stored(reports.branch_performance, ANALYTICS_LAYER)
monthly_branch_performance = _stored(reports.monthly_branch_performance, ANALYTICS_LAYER)
customers_retention = _stored(reports.customers_retention, ANALYTICS_LAYER)
