"""Live ledger and running totals over the streaming fact.

The ledger is a stateless projection of each fact row, appended by the file
sink. The running totals are streaming aggregations whose state holds one
row per group (product, branch, branch name, or one row overall), so state
grows with the number of groups, never with the number of sales.

Totals of few groups are written whole in each micro-batch. Where there can be
many groups, a micro-batch carries only those that changed, and they are merged
into a table divided by a hash of the group or by its month, so that only parts
with changes are written again. All tables are versioned: readers see the totals
before or after a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokoflow.operators import finance, performance
from tokoflow.operators.ledger import sum_transactions
from tokoflow.session import shared_dir
from tokoflow.sources.versions import PART, VersionedTable, merge_rows

#: Parts of a table of totals by key.
TOTAL_PARTS = 64


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_ledger_stream(fact_stream: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the ledger legs of every streamed fact row to a file table."""
    writer = (
        sum_transactions(fact_stream).writeStream.format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_complete_totals(
    totals: DataFrame,
    target: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode; each micro-batch replaces
    ``target`` with the current totals (after ``finish``, e.g. a name
    lookup). A replayed batch writes the same totals again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        VersionedTable(batch.sparkSession, target).replace(out)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_keyed_totals(
    totals: DataFrame, keys: list[str], target: str, checkpoint: str, trigger: dict | None = None,
    part: Column | None = None, after_batch: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate whose changed groups replace those stored.

    ``part`` divides the table and depends on ``keys`` alone; by default it is
    one of ``TOTAL_PARTS`` hashes. ``after_batch`` gets the changed groups once
    they are stored. A replayed batch carries the same totals again.
    """
    shared_dir(totals.sparkSession)
    table = VersionedTable(totals.sparkSession, target)
    part = F.pmod(F.xxhash64(*keys), F.lit(TOTAL_PARTS)) if part is None else part

    def merge(updated: DataFrame, batch_id: int) -> None:
        rows = updated.withColumn(PART, part).checkpoint()
        merge_rows(table, rows, keys)
        if after_batch is not None:
            after_batch(rows)

    writer = totals.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def month_part(day: str) -> Column:
    """The part of a table divided by month that a day belongs to; 0 without a day."""
    return F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0))


def product_totals(fact_stream: DataFrame) -> DataFrame:
    """Running units per product id."""
    return fact_stream.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("jumlah_terjual"))


def name_products(totals: DataFrame, product: DataFrame) -> DataFrame:
    """Product totals with the current product names."""
    names = product.select(F.col("id").alias("_k"), "product_name")
    return totals.join(names, F.col("product_id") == F.col("_k"), "left").select("product_id", "product_name", "jumlah_terjual")


def branch_totals(fact_stream: DataFrame) -> DataFrame:
    """Running units and net amount per branch id."""
    return fact_stream.groupBy("branch_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_sales"), F.try_sum("amount").alias("amount")
    )


def name_branches(totals: DataFrame, branch: DataFrame) -> DataFrame:
    """Branch totals with the current branch names."""
    names = branch.select(F.col("id").alias("_k"), F.col("name").alias("branch_name"))
    return totals.join(names, F.col("branch_id") == F.col("_k"), "left").select("branch_id", "branch_name", "total_sales", "amount")


def start_promotion_totals(fact_stream: DataFrame, sales_target: str, target: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the performance of every day's promotions current in ``target``.

    The stream's state has one row for each promotion and sale id, so a sale that
    is sent again is known. These rows are stored in ``sales_target``, by month;
    the months that a micro-batch changes are summed up anew.
    """
    sales = VersionedTable(fact_stream.sparkSession, sales_target)
    totals = VersionedTable(fact_stream.sparkSession, target)

    def sum_up(changed: DataFrame) -> None:
        months = [row[0] for row in changed.select(PART).distinct().collect()]
        if months:
            current = sales.read(parts=months, with_part=True)
            totals.change(lambda _: (performance.promotion_performance_of_sales(current, PART), months))

    return start_keyed_totals(performance.promotion_sales(fact_stream), [*performance.PROMOTION_KEYS, "id"], sales_target,
                              checkpoint, trigger, month_part("day"), after_batch=sum_up)


def finance_totals(fact_stream: DataFrame, product: DataFrame, branch: DataFrame | None = None) -> DataFrame:
    """Running all-time finance (one row), or per branch name with ``branch``.

    The same single-pass report as the batch job: per-row measure
    contributions joined with the static product (and branch) snapshots,
    then one streaming aggregation.
    """
    if branch is None:
        return finance.finance_report(fact_stream, product)
    return finance.finance_report(fact_stream, product, branch=branch, by_branch="name", with_units=False)


def start_finance_base_stream(
    fact_stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the finance base (sums per product, branch id, order day
    and week) of a fact stream as a stored table, divided by month.

    The running sums live in the stream's state (one row per group, never
    per sale; RocksDB on a cluster). Every finance report can then be cut
    from the stored base with ``finance.finance_report(base=...)`` without
    scanning the fact. No watermark: late sales update their day's groups.
    """
    return start_keyed_totals(finance.finance_base(fact_stream), finance.BASE_KEYS, target, checkpoint, trigger, month_part("day"))
