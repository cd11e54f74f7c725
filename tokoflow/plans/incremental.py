"""Period reports that are brought up to date where sales changed.

The daily, weekly and monthly finance reports note the version of the fact that
they show. The next refresh compares that version with the newest one. Only
folders that one of them has alone are read for it; the days, weeks and months
whose rows differ are computed again, and all others stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.operators.finance import GRAINS, finance_report
from tokoflow.plans.refresh import fact_table, snapshot_table
from tokoflow.schemas import FACT_COLUMNS
from tokoflow.sources.tables import ANALYTICS_LAYER, table_path
from tokoflow.sources.versions import Version, VersionedTable

REPORTS = {"daily_finance_performance": "day", "weekly_finance_performance": "week", "monthly_finance_performance": "month"}


def changed_sales(fact: VersionedTable, old: Version, new: Version) -> DataFrame:
    """Fact rows that two versions don't have equally often; a row replaced by an equal one is no change."""
    added, removed = (
        fact.read(version.since(other)).select(*FACT_COLUMNS, F.lit(sign).alias("_more")) for version, other, sign in ((new, old, 1), (old, new, -1))
    )
    counted = added.unionByName(removed).groupBy(*FACT_COLUMNS).agg(F.sum("_more").alias("_more"))
    return counted.filter("_more <> 0").select(*FACT_COLUMNS)


def refresh_changed_periods(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Bring the stored period reports up to the newest version of the fact.

    Everything is computed if a report isn't stored yet or shows another version
    of the product table, whose margins count in all periods. Returns for each
    report the periods that were computed; a period without rows is gone.
    """
    fact, product = fact_table(spark, root), snapshot_table(spark, root, "product")
    newest, margins = fact.latest(), product.latest()
    computed = {}
    for name, grain in REPORTS.items():
        column, bucket = GRAINS[grain]
        report = VersionedTable(spark, table_path(root, ANALYTICS_LAYER, name))
        shown = report.latest()
        known = shown.number and shown.notes["product"] == margins.number
        before = fact.version(shown.notes["fact"]) if known else Version()
        rows = fact.read(newest)
        changes = changed_sales(fact, before, newest) if known else rows
        periods = changes.select(bucket(F.col("order_date")).alias("_period")).distinct().checkpoint()
        touched = rows.join(periods, bucket(F.col("order_date")).eqNullSafe(F.col("_period")), "left_semi")
        fresh = finance_report(touched, product.read(margins), grain=grain)
        if known:
            fresh = report.read(shown).join(periods, F.col(column).eqNullSafe(F.col("_period")), "left_anti").unionByName(fresh)
        report.replace(fresh, {"fact": newest.number, "product": margins.number})
        computed[name] = periods.withColumnRenamed("_period", column)
    return computed
