"""Jobs that store results: dimension snapshots and the mart refresh.

``snapshot_dimensions`` turns the dimension topics into current tables.
``refresh_marts`` rebuilds every report from one version of the fact, so no
report sees a newer fact than the ledger it is combined with, while a stream may
go on writing newer versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.operators import facts, finance, performance, retention, sales, snapshots
from tokoflow.operators.as_of import price_sales_as_of
from tokoflow.operators.ledger import sum_transactions
from tokoflow.plans.inputs import RetailSource
from tokoflow import schemas as S
from tokoflow.schemas import FACT_COLUMNS, PAYMENT_METHOD_TOPIC
from tokoflow.sources import tables
from tokoflow.sources.tables import ANALYTICS_LAYER, DIMENSION_LAYER, WAREHOUSE_LAYER
from tokoflow.sources.versions import PART, Version, VersionedTable
from tokoflow.streaming.fact_stream import DEFAULT_ID_RANGE, POSITION_COLUMNS, id_part, load_fact, merge_sales

SNAPSHOTS = ["product", "promotions", "branch", "employee", "customers", "payment_method"]

# Stored snapshot layouts, so readers (every streaming micro-batch among
# them) skip schema inference.
SNAPSHOT_SCHEMAS = {
    "product": S.PRODUCT.output_schema(),
    "promotions": S.PROMOTIONS.output_schema(),
    "branch": S.BRANCH.output_schema(),
    "employee": S.EMPLOYEE.output_schema(),
    "customers": S.CUSTOMERS.output_schema(),
    "payment_method": S.CODE.output_schema(),
}


def snapshot_dimensions(
    spark: SparkSession, source: RetailSource, root: str, names: list[str] | None = None
) -> dict[str, str]:
    """Decode the dimension topics whole, keep the latest row per id, and
    store each snapshot as a table below ``root`` (all of them, or only
    ``names``). Returns table name -> path."""
    dims = source.dimension_topics()
    frames = {
        "product": lambda: snapshots.product_snapshot(dims),
        "promotions": lambda: snapshots.promotion_snapshot(dims),
        "branch": lambda: snapshots.branch_snapshot(dims),
        "employee": lambda: snapshots.employee_snapshot(dims),
        "customers": lambda: snapshots.customer_snapshot(source.customer_topic()),
        "payment_method": lambda: snapshots.code_table(dims, PAYMENT_METHOD_TOPIC),
    }
    return {
        name: tables.write_table(build(), root, DIMENSION_LAYER, name)
        for name, build in frames.items()
        if names is None or name in names
    }


def snapshot_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """A snapshot's table; empty as long as none was stored."""
    return VersionedTable(spark, tables.table_path(root, DIMENSION_LAYER, name), SNAPSHOT_SCHEMAS.get(name))


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest version of a stored snapshot."""
    return snapshot_table(spark, root, name).read()


def fact_table(spark: SparkSession, root: str) -> VersionedTable:
    """The fact that streams and jobs keep in the store."""
    return VersionedTable(spark, tables.table_path(root, WAREHOUSE_LAYER, "fact_sales"), S.FACT_SCHEMA)


def mart_builders(
    fact: DataFrame, product: DataFrame, branch: DataFrame, employee: DataFrame,
    finance_base: DataFrame | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """The refreshed outputs: ledger, staff list and the twelve reports.

    With ``finance_base`` the eight finance reports are computed from that
    shared, much smaller table instead of scanning the fact eight times.
    """
    def fin(**kw) -> Callable[[], DataFrame]:
        return lambda: finance.finance_report(
            fact, product, branch=branch if kw.get("by_branch") else None, base=finance_base, **kw
        )

    return {
        "sum_transactions": lambda: sum_transactions(fact),
        "fact_employee": lambda: snapshots.fact_employee(employee),
        "finance_performance": fin(),
        "daily_finance_performance": fin(grain="day"),
        "weekly_finance_performance": fin(grain="week"),
        "monthly_finance_performance": fin(grain="month"),
        "branch_finance_performance": fin(by_branch="name", with_units=False),
        "branch_daily_finance_performance": fin(by_branch="name", grain="day"),
        "branch_weekly_finance_performance": fin(by_branch="name", grain="week"),
        "branch_monthly_finance_performance": fin(by_branch="name", grain="month"),
        "product_performance": lambda: performance.product_performance(fact, product),
        "branch_performance": lambda: performance.branch_performance(fact, branch),
        "monthly_branch_performance": lambda: performance.monthly_branch_performance(fact, branch),
        "customers_retention": lambda: retention.customers_retention(fact),
    }


def live_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the fact in the store, if it has one."""
    table = fact_table(spark, root)
    version = table.latest()
    return table.read(version).select(*FACT_COLUMNS) if version.number else None


def refresh_marts(
    spark: SparkSession,
    source: RetailSource,
    root: str,
    export: Callable[[DataFrame, str], None] | None = None,
    fact: DataFrame | None = None,
    finance_base_path: str | None = None,
) -> dict[str, str]:
    """Rebuild the ledger, staff list and twelve reports and store each.

    The snapshots the marts use (product, branch, employee) are refreshed. All
    outputs come from one state of the fact: ``fact``, for example
    ``live_fact``, or the source's stored fact table. The files of a version
    never change, so nothing is copied and a stream can go on beside it. The
    eight finance reports are cut from one shared finance base with the current
    margins. Every output is written to the table store and, when ``export`` is
    given (for example a JDBC writer), exported from the written table, so
    nothing is computed twice. The first failure stops the refresh.

    ``finance_base_path`` names a finance base kept current by
    ``streaming.aggregates.start_finance_base_stream``; the finance reports
    are then cut from it and the base is not recomputed from the fact.
    """
    snapshot_dimensions(spark, source, root, names=["product", "branch", "employee"])
    fact = fact if fact is not None else source.warehouse_sales()
    product = read_snapshot(spark, root, "product")
    base_path = finance_base_path or tables.write_table(finance.finance_base(fact, product), root, WAREHOUSE_LAYER, "finance_base")
    builders = mart_builders(
        fact, product, read_snapshot(spark, root, "branch"), read_snapshot(spark, root, "employee"),
        finance_base=tables.read_stored(spark, base_path),
    )
    written = {}
    for name, build in builders.items():
        layer = WAREHOUSE_LAYER if name == "sum_transactions" else ANALYTICS_LAYER
        path = tables.write_table(build(), root, layer, name)
        written[name] = path
        if export is not None:
            export(tables.read_stored(spark, path), name)
    return written


def quarantine_sales(spark: SparkSession, source: RetailSource, root: str) -> str:
    """Store the sales records that can't become sales, with their reason,
    as their own table. Returns its path."""
    return tables.write_table(sales.quarantine_bad_sales_messages(source.sales_topic()), root, WAREHOUSE_LAYER,
                              "quarantined_sales")


def build_fact_table(spark: SparkSession, source: RetailSource, root: str, valid_only: bool = False) -> str:
    """Batch build of the fact table: store the product and promotion
    snapshots, then price every completed record of the sales topic against
    the stored snapshots and write the fact. With ``valid_only`` the
    damaged records are first set aside by ``quarantine_sales`` and only
    records that can become sales are priced. Returns its path."""
    snapshot_dimensions(spark, source, root, names=["product", "promotions"])
    records = source.decoded_sales()
    if valid_only:
        quarantine_sales(spark, source, root)
        records = sales.valid_records(records)
    fact = facts.fact_sales(records, read_snapshot(spark, root, "product"), read_snapshot(spark, root, "promotions"))
    return tables.write_table(fact, root, WAREHOUSE_LAYER, "built_sales")


def stored_fact(spark: SparkSession, source: RetailSource, root: str) -> VersionedTable:
    """The fact in the store, filled from the source's fact table if it has no rows yet."""
    table = fact_table(spark, root)
    if not table.exists():
        load_fact(table, source.warehouse_sales())
    return table


def merge_into_warehouse(spark: SparkSession, source: RetailSource, root: str) -> str:
    """Upsert each sale's latest completed version from the sales topic into
    the stored fact. Only id ranges with such sales are written again, and
    readers see all of them or none. Returns the table's path."""
    snapshot_dimensions(spark, source, root, names=["product", "promotions"])
    table = stored_fact(spark, source, root)
    merge_sales(table, source.decoded_sales(), read_snapshot(spark, root, "product"), read_snapshot(spark, root, "promotions"))
    return table.path


def backfill_missing_sales(spark: SparkSession, source: RetailSource, root: str) -> Version:
    """Append the completed sales that the stored fact lacks.

    A sale is missing if its id has no stored row. Its latest completed record is
    priced with products and promotions as they stood when it was sent, as the
    stream would have done. Stored rows never change, and a second run finds
    nothing to add. Returns a version of the added rows alone.
    """
    table = stored_fact(spark, source, root)
    before = table.latest()
    latest = facts.latest_completed_records(source.decoded_sales(), with_position=True)

    def missing(base: Version) -> tuple[DataFrame, tuple] | None:
        stored = table.read(base).select(F.col("id").alias("_stored")).distinct()
        lacking = latest.join(stored, F.col("id") == F.col("_stored"), "left_anti")
        renamed = lacking.withColumnsRenamed(dict(zip(snapshots.VERSION_ORDER, POSITION_COLUMNS)))
        priced = price_sales_as_of(renamed, source.dimension_topics(), POSITION_COLUMNS[0], POSITION_COLUMNS)
        rows = priced.withColumn(PART, id_part(DEFAULT_ID_RANGE)).checkpoint()
        return None if rows.isEmpty() else (rows, ())

    return table.change(missing).since(before)


def repair_stored_fact(spark: SparkSession, source: RetailSource, root: str) -> str:
    """Replace the stored fact by ``facts.repaired_facts`` of it; readers see the
    table before or after. Returns its path."""
    table = stored_fact(spark, source, root)

    def repaired(base: Version) -> tuple[DataFrame, None]:
        return facts.repaired_facts(table.read(base, with_part=True)), None

    table.change(repaired)
    return table.path


def compact_fact(spark: SparkSession, root: str) -> str:
    """Rewrite the small files that streams leave in the stored fact into few
    large ones; streams and readers go on. Returns the table's path."""
    table = fact_table(spark, root)
    table.compact()
    return table.path


def store_decoded_sales(spark: SparkSession, source: RetailSource, root: str) -> str:
    """Decode the whole sales topic once into a columnar table.

    JSON parsing is the dominant cost of every sales-history query; on a
    large topic, decoding once and pointing ``RetailSource(decoded_sales_path=
    ...)`` at the stored table lets the audits and fact builds read only the
    columns they need. Returns the table path.
    """
    return tables.write_table(source.decoded_sales(), root, WAREHOUSE_LAYER, "sales_records")
