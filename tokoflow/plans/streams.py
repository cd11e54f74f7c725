"""Streaming queries over a folder of retail inputs.

Each function runs its streaming job to completion over the stored topic
records (``availableNow``: everything present, then stop) and returns the
sink's table. Dimension snapshots are first stored by ``snapshot_dimensions``
and the streams look them up from there. Checkpoints, sinks and snapshots go
to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokoflow.operators import finance, performance
from tokoflow.operators.ledger import sum_transactions
from tokoflow.plans.inputs import DIMENSION_TOPICS_TABLE, SALES_TOPIC_TABLE, RetailSource
from tokoflow.plans.refresh import snapshot_dimensions, snapshot_table
from tokoflow import schemas as S
from tokoflow.schemas import RECORD_SCHEMA
from tokoflow.session import run_dir
from tokoflow.sources import jdbc
from tokoflow.sources.topics import path_exists, read_topic_stream
from tokoflow.sources.tables import DIMENSION_LAYER, table_path
from tokoflow.sources.versions import VersionedTable
from tokoflow.streaming import aggregates, fact_stream, territory
from tokoflow.streaming import snapshots as snapshot_stream


class StreamRun:
    """Folders and inputs of one run of a streaming job."""

    def __init__(self, spark: SparkSession, root: str, job: str, snapshots: tuple = ("product", "promotions"),
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = RetailSource(spark, root)
        self.dir = run_dir(spark, job)
        self.options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
        self.snapshots = f"{self.dir}/store"
        if snapshots:
            snapshot_dimensions(spark, self.source, self.snapshots, names=list(snapshots))

    def stream(self, table: str = SALES_TOPIC_TABLE) -> DataFrame:
        return read_topic_stream(self.spark, self.source.path(table), options=self.options)

    def lookup(self, name: str) -> VersionedTable:
        """A stored snapshot, empty as long as none was written."""
        return snapshot_table(self.spark, self.snapshots, name)

    def snapshot(self, name: str) -> DataFrame:
        return self.lookup(name).read()

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def fact(self, records: DataFrame | None = None) -> DataFrame:
        """Fact rows of the sales stream (or of ``records``, e.g. none)."""
        return fact_stream.fact_stream(
            self.stream() if records is None else records, self.snapshot("product"), self.snapshot("promotions")
        )

    def no_records(self) -> DataFrame:
        return self.spark.createDataFrame([], RECORD_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _drained(spark: SparkSession, path: str, empty: Callable[[], DataFrame]) -> DataFrame:
    """The sink table, or, when the stream had no micro-batch at all (an
    empty topic), the same result computed over no records."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return empty()


def _totals(spark: SparkSession, path: str, empty: Callable[[], DataFrame]) -> DataFrame:
    """Stored running totals, or those of no records when nothing was streamed."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else empty()


def stream_fact_sales_append(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales streamed, priced and appended to the fact table."""
    run = StreamRun(spark, root, "stream_fact_sales_append")
    _run(fact_stream.start_fact_append(
        run.stream(), run.snapshot("product"), run.snapshot("promotions"), run.path("fact"), run.path("checkpoint")
    ))
    return _drained(spark, run.path("fact"), lambda: run.fact(run.no_records()))


def stream_fact_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Sales streamed and merged on id: each sale's latest completed version."""
    run = StreamRun(spark, root, "stream_fact_sales_upsert")
    _run(fact_stream.start_fact_upsert(
        run.stream(), run.lookup("product"), run.lookup("promotions"),
        run.path("fact"), run.path("checkpoint"),
    ))
    return fact_stream.read_fact(spark, run.path("fact"))


def stream_dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Fact stream whose product and promotion lookups are kept current by
    snapshot streams over the dimension topic: each re-published row
    replaces its id in the stored snapshot, and every fact micro-batch
    re-reads the snapshots, so changes apply without restarting anything.
    (Run one after the other here; on a cluster the streams run side by
    side.)"""
    run = StreamRun(spark, root, "stream_dimension_refresh", snapshots=())
    for name, topic, payload in [("product", S.PRODUCT_TOPIC, S.PRODUCT),
                                 ("promotions", S.PROMOTIONS_TOPIC, S.PROMOTIONS)]:
        _run(snapshot_stream.start_snapshot_stream(
            run.stream(DIMENSION_TOPICS_TABLE), topic, payload,
            table_path(run.snapshots, DIMENSION_LAYER, name), run.path(f"checkpoint-{name}"),
        ))
    _run(fact_stream.start_fact_append_refreshing(
        run.stream(), run.lookup("product"), run.lookup("promotions"), run.path("fact"), run.path("checkpoint"),
    ))
    return fact_stream.read_fact(spark, run.path("fact"))


def stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger legs of the live fact stream, appended to a file table."""
    run = StreamRun(spark, root, "stream_ledger")
    _run(aggregates.start_ledger_stream(run.fact(), run.path("ledger"), run.path("checkpoint")))
    return _drained(spark, run.path("ledger"), lambda: sum_transactions(run.fact(run.no_records())))


def stream_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running units per product over the live fact stream."""
    run = StreamRun(spark, root, "stream_product_totals")
    _run(aggregates.start_keyed_totals(
        aggregates.product_totals(run.fact()), ["product_id"], run.path("totals"), run.path("checkpoint"),
    ))
    totals = _totals(spark, run.path("totals"), lambda: aggregates.product_totals(run.fact(run.no_records())))
    return aggregates.name_products(totals, run.snapshot("product"))


def stream_branch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running units and net amount per branch over the live fact stream."""
    run = StreamRun(spark, root, "stream_branch_totals", snapshots=("product", "promotions", "branch"))
    _run(aggregates.start_keyed_totals(
        aggregates.branch_totals(run.fact()), ["branch_id"], run.path("totals"), run.path("checkpoint"),
    ))
    totals = _totals(spark, run.path("totals"), lambda: aggregates.branch_totals(run.fact(run.no_records())))
    return aggregates.name_branches(totals, run.snapshot("branch"))


def stream_promotion_performance(spark: SparkSession, root: str) -> DataFrame:
    """Running sales and discounts of each day's promotion over the live fact
    stream; a sale that is sent twice counts once."""
    run = StreamRun(spark, root, "stream_promotion_performance")
    _run(aggregates.start_promotion_totals(run.fact(), run.path("sales"), run.path("totals"), run.path("checkpoint")))
    return _totals(spark, run.path("totals"), lambda: performance.promotion_performance(run.fact(run.no_records())))


def stream_finance_total(spark: SparkSession, root: str) -> DataFrame:
    """Running all-time finance totals over the live fact stream."""
    run = StreamRun(spark, root, "stream_finance_total")
    _run(aggregates.start_complete_totals(
        aggregates.finance_totals(run.fact(), run.snapshot("product")), run.path("totals"), run.path("checkpoint")
    ))
    return _totals(spark, run.path("totals"),
                   lambda: aggregates.finance_totals(run.fact(run.no_records()), run.snapshot("product")))


def stream_branch_finance(spark: SparkSession, root: str) -> DataFrame:
    """Running finance per branch name over the live fact stream."""
    run = StreamRun(spark, root, "stream_branch_finance", snapshots=("product", "promotions", "branch"))
    _run(aggregates.start_complete_totals(
        aggregates.finance_totals(run.fact(), run.snapshot("product"), run.snapshot("branch")),
        run.path("totals"), run.path("checkpoint"),
    ))
    return _totals(spark, run.path("totals"), lambda: aggregates.finance_totals(
        run.fact(run.no_records()), run.snapshot("product"), run.snapshot("branch")))


def territory_region_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Territory and region streams joined on region id (unbounded state)."""
    run = StreamRun(spark, root, "territory_region_stream_join", snapshots=())
    joined = territory.territory_region_join(
        territory.territories(run.stream(DIMENSION_TOPICS_TABLE)), territory.regions(run.stream(DIMENSION_TOPICS_TABLE))
    )
    _run(territory.start_join_to_files(joined, run.path("pairs"), run.path("checkpoint")))
    return _drained(spark, run.path("pairs"), lambda: territory.territory_region_join(
        territory.territories(run.no_records()), territory.regions(run.no_records())))


def territory_region_stream_join_bounded(spark: SparkSession, root: str) -> DataFrame:
    """The territory-region join with watermarks and a time bound."""
    run = StreamRun(spark, root, "territory_region_stream_join_bounded", snapshots=())
    joined = territory.bounded_territory_region_join(
        territory.territories(run.stream(DIMENSION_TOPICS_TABLE)), territory.regions(run.stream(DIMENSION_TOPICS_TABLE))
    )
    _run(territory.start_join_to_files(joined, run.path("pairs"), run.path("checkpoint")))
    return _drained(spark, run.path("pairs"), lambda: territory.territory_region_join(
        territory.territories(run.no_records()), territory.regions(run.no_records())))



def territory_region_stream_to_jdbc(spark: SparkSession, root: str, url: str, table: str = "territory_region",
                                    properties: dict[str, str] | None = None) -> None:
    """The territory-region stream join appended, micro-batch by
    micro-batch, to a database table (created when absent). Delivery is at
    least once: a batch replayed after a restart is appended again."""
    run = StreamRun(spark, root, "territory_region_stream_to_jdbc", snapshots=())
    joined = territory.territory_region_join(
        territory.territories(run.stream(DIMENSION_TOPICS_TABLE)), territory.regions(run.stream(DIMENSION_TOPICS_TABLE))
    )
    _run(jdbc.start_stream_to_jdbc(joined, url, table, run.path("checkpoint"), properties=properties))


def stream_daily_finance(spark: SparkSession, root: str) -> DataFrame:
    """Daily finance cut from a finance base kept current by a streaming
    aggregation of the live fact (no full recomputation per refresh)."""
    run = StreamRun(spark, root, "stream_daily_finance")
    _run(aggregates.start_finance_base_stream(run.fact(), run.path("base"), run.path("checkpoint")))
    product = run.snapshot("product")
    base = _totals(spark, run.path("base"), lambda: finance.finance_base(run.fact(run.no_records())))
    return finance.finance_report(base, product, grain="day", base=base)
