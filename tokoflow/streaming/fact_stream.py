"""Streaming ingest of the sales topic into the fact table.

All sinks share one pricing step (``tokoflow.operators.facts.price_sales``):

* **append**: every completed record becomes fact rows. Spark's file sink
  writes them with fixed lookups; the refreshing form appends each micro-batch
  as one change of a versioned table, which can be compacted between batches.
* **upsert**: each micro-batch is merged on sale id, keeping for every id the
  rows of its latest completed record (by timestamp, partition, offset).
  The winning record's position is stored with the rows, so the outcome does
  not depend on how records fall into micro-batches and a replayed batch
  changes nothing.

The merged table is divided by id range: live sale ids grow over time, so a
micro-batch reads and writes only the few ranges it touches, once, and its
version appears when all of them are written.

Lookups that are versioned tables are read anew for every micro-batch, and the
batch notes which versions priced it: replayed after a refresh, it gets the same
prices.

No watermark is set: late sales are always accepted.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokoflow import schemas as S
from tokoflow.operators.facts import fact_sales, latest_completed_records, price_sales
from tokoflow.operators.sales import SALE_FIELDS, decode_sales
from tokoflow.operators.snapshots import VERSION_ORDER
from tokoflow.session import shared_dir
from tokoflow.sources.versions import PART, Files, Version, VersionedTable, noted_once

POSITION_COLUMNS = ["_ts", "_partition", "_offset"]
DEFAULT_ID_RANGE = 1_000_000

#: A merge is divided into so many shares for each core, at least, to keep tasks even.
SHARES_PER_CORE = 4

#: The part of rows without an id.
NO_ID = -1

Lookup = VersionedTable | Callable[[], DataFrame]


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """What tells a stream from others, over its restarts: the id in its checkpoint."""
    return json.loads(Files(spark, checkpoint).text("metadata"))["id"]


class BatchLookups:
    """Product and promotions as they stood when a micro-batch was first priced."""

    def __init__(self, product: Lookup, promotions: Lookup, checkpoint: str):
        self.lookups = {"product": product, "promotions": promotions}
        self.checkpoint = checkpoint

    def __call__(self, spark: SparkSession, batch_id: int) -> list[DataFrame]:
        tables = {name: table for name, table in self.lookups.items() if isinstance(table, VersionedTable)}
        noted = noted_once(
            spark, f"{self.checkpoint}/priced_by", str(batch_id), lambda: {name: table.latest().number for name, table in tables.items()}
        ) if tables else {}
        return [
            table.read(table.version(noted[name]) if noted[name] else Version()) if name in tables else table()
            for name, table in self.lookups.items()
        ]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def fact_stream(raw_stream: DataFrame, product: DataFrame, promotions: DataFrame) -> DataFrame:
    """Streaming fact rows: decode, keep completed, price (stream-static joins)."""
    return fact_sales(decode_sales(raw_stream), product, promotions)


def start_fact_append(
    raw_stream: DataFrame,
    product: DataFrame,
    promotions: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append fact rows of every completed record to a Parquet table."""
    fact = fact_stream(raw_stream, product, promotions)
    writer = (
        fact.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_fact_append_refreshing(
    raw_stream: DataFrame,
    product: Lookup,
    promotions: Lookup,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    before_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append fact rows, looking up product and promotions afresh per batch.

    ``product`` and ``promotions`` are read for every micro-batch, so a snapshot
    refreshed while the stream runs is used from the next batch on;
    ``before_batch`` (for example a ``SnapshotRefresher``) runs first. Each
    micro-batch is one change of the versioned table at ``target``, which notes
    it, so a replay adds nothing.
    """
    decoded = decode_sales(raw_stream)
    lookups = BatchLookups(product, promotions, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if before_batch is not None:
            before_batch()
        stream = stream_id(spark, checkpoint)

        def added(base: Version) -> tuple[DataFrame, tuple] | None:
            return None if base.notes.get(stream, -1) >= batch_id else (fact_sales(batch, *lookups(spark, batch_id)), ())

        VersionedTable(spark, target).change(added, {stream: batch_id})

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def id_part(id_range: int) -> Column:
    """The part of the fact table that a sale id belongs to."""
    return F.coalesce(F.floor(F.col("id") / id_range), F.lit(NO_ID)).cast("long").alias(PART)


def load_fact(table: VersionedTable, fact: DataFrame, id_range: int = DEFAULT_ID_RANGE) -> Version:
    """Fill a fact table that sales will be merged into. Any merged record replaces the rows of its id."""
    positions = [F.lit(None).cast(kind).alias(name) for name, kind in zip(POSITION_COLUMNS, ("timestamp", "int", "long"))]
    return table.replace(fact.select(*S.FACT_COLUMNS, *positions, id_part(id_range)))


def merge_sales(
    table: VersionedTable, records: DataFrame, product: DataFrame, promotions: DataFrame,
    id_range: int = DEFAULT_ID_RANGE, notes: dict[str, object] | None = None,
) -> Version:
    """Merge the latest completed record of every sale id into a fact table, as one change.

    All rows of a merged id are replaced, unless they come from a later record.
    Rows of other ids, and those without an id, stay as they are.
    Rows move once, to the task that merges and writes their ids. Few large parts
    are dealt out in shares, so that they keep all cores busy.
    """
    latest = latest_completed_records(records, with_position=True)
    sales = latest.select(*SALE_FIELDS, *[F.col(c).alias(p) for c, p in zip(VERSION_ORDER, POSITION_COLUMNS)])
    priced = price_sales(sales, product, promotions, carry=POSITION_COLUMNS)
    rows = priced.select(*S.FACT_COLUMNS, *POSITION_COLUMNS, id_part(id_range)).checkpoint()
    # One number for each range that the sales touch: the folders to read and write.
    parts = [row[0] for row in rows.select(PART).distinct().collect()]
    shares = -(-SHARES_PER_CORE * table.spark.sparkContext.defaultParallelism // max(1, len(parts)))

    def dealt(rows: DataFrame) -> DataFrame:
        share = F.floor(F.col("id") / id_range) * shares + F.pmod("id", F.lit(shares))
        return rows.withColumn("_share", share).repartition("_share")

    def merged(base: Version) -> tuple[DataFrame, list[int]] | None:
        if not parts:
            return None if base.number else (rows, parts)
        if not base.number:
            return dealt(rows).drop("_share"), parts
        # Per id keep the rows of the greatest (position, origin): a later
        # record replaces the stored rows, and on a tie (a replayed batch)
        # the stored rows stay. An id's rows are one sale's few rows, so
        # the window groups stay small.
        stored = table.read(base, parts, with_part=True).withColumn("_stored", F.lit(1))
        both = dealt(stored.unionByName(rows.withColumn("_stored", F.lit(0))))
        rank = F.struct(*POSITION_COLUMNS, "_stored")
        best = both.withColumn("_best", F.max(rank).over(Window.partitionBy("_share", "id"))).filter(rank == F.col("_best"))
        return best.drop("_best", "_stored", "_share"), parts

    return table.change(merged, notes, gathered=True)


class FactUpsert:
    """foreachBatch handler merging decoded sales records into the fact."""

    def __init__(self, table: VersionedTable, lookups: BatchLookups, id_range: int = DEFAULT_ID_RANGE,
                 before_batch: Callable[[], None] | None = None):
        self.table, self.lookups, self.id_range, self.before_batch = table, lookups, id_range, before_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.before_batch is not None:
            self.before_batch()
        spark = batch.sparkSession
        noted = {stream_id(spark, self.lookups.checkpoint): batch_id}
        merge_sales(self.table, batch, *self.lookups(spark, batch_id), self.id_range, noted)


def start_fact_upsert(
    raw_stream: DataFrame,
    product: Lookup,
    promotions: Lookup,
    target: str | VersionedTable,
    checkpoint: str,
    trigger: dict | None = None,
    id_range: int = DEFAULT_ID_RANGE,
    before_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Merge every micro-batch into the fact on sale id (latest version wins).

    ``product`` and ``promotions`` are read per batch; ``before_batch``
    (for example a ``SnapshotRefresher``) runs before each batch. ``target`` may
    hold rows already (see ``load_fact``).
    """
    spark = raw_stream.sparkSession
    shared_dir(spark)
    table = target if isinstance(target, VersionedTable) else VersionedTable(spark, target)
    handler = FactUpsert(table, BatchLookups(product, promotions, checkpoint), id_range, before_batch)
    writer = decode_sales(raw_stream).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_fact(spark: SparkSession, target: str, version: Version | None = None) -> DataFrame:
    """The stored fact table as its 22 fact columns."""
    return VersionedTable(spark, target, S.FACT_SCHEMA).read(version).select(*S.FACT_COLUMNS)


class SnapshotRefresher:
    """Re-store dimension snapshots when they are older than ``max_age``.

    Called between micro-batches of a stream (see ``before_batch``), it runs
    ``refresh`` (for example ``snapshot_dimensions`` over the dimension
    topics) at most once per ``max_age`` seconds, so the stream's lookups
    follow re-published products and promotions without a restart.
    """

    def __init__(self, refresh: Callable[[], object], max_age: float = 300.0):
        self.refresh = refresh
        self.max_age = max_age
        self.refreshed_at: float | None = None

    def __call__(self) -> None:
        now = time.monotonic()
        if self.refreshed_at is None or now - self.refreshed_at >= self.max_age:
            self.refresh()
            self.refreshed_at = now
