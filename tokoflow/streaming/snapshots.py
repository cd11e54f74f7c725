"""Dimension snapshots kept current by a stream.

A dimension topic is read as a stream; a streaming aggregation keeps, per
id, the latest record (greatest timestamp, partition, offset) in its state,
one row per id. In update mode each micro-batch carries the new latest rows
of the ids it changed, and they replace those ids in the next version of the
stored snapshot. A replayed batch carries the same rows.
The fact stream's per-batch lookups read that table, so re-published
products and promotions apply as they arrive, without a scheduled refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokoflow.operators.snapshots import VERSION_ORDER, decode_dimension, latest_by_key
from tokoflow.schemas import Payload
from tokoflow.session import shared_dir
from tokoflow.sources.versions import PART, WHOLE, VersionedTable, merge_rows


def start_snapshot_stream(
    raw_stream: DataFrame,
    topic: str,
    payload: Payload,
    target: str,
    checkpoint: str,
    key: str = "id",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the snapshot of one dimension topic current in ``target``.

    The state holds one row per id (never per record), so it grows with the
    dimension, not with its history of re-publications.
    """
    shared_dir(raw_stream.sparkSession)
    records = decode_dimension(raw_stream, topic, payload).filter(F.col(key).isNotNull())
    values = [n for n in payload.names if n != key] + VERSION_ORDER
    latest = latest_by_key(records, [key], values=values)
    table = VersionedTable(raw_stream.sparkSession, target)

    def merge(updated: DataFrame, batch_id: int) -> None:
        merge_rows(table, updated.select(*payload.names, F.lit(WHOLE).alias(PART)).checkpoint(), [key])

    writer = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
