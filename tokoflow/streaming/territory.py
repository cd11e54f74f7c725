"""Stream-stream join of the CRM territory and region feeds.

Both inputs are streams of topic records: territories and regions are
selected by topic and a marker text in the value, decoded, and inner-joined
on region id. Without bounds the join keeps every record of both sides in
state, because a matching record may still arrive; the bounded variant adds
event-time watermarks and a time window so Spark can drop old state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokoflow import schemas as S
from tokoflow.sources.topics import decode_topic, value_text

TERRITORY_MARKER = '"territoryid"'
REGION_MARKER = '"regionid"'
JOIN_COLUMNS = ["territoryid", "territorydescription", "regionid", "regiondescription"]


def territories(raw: DataFrame, topic: str = S.TERRITORY_TOPIC, marker: str = TERRITORY_MARKER) -> DataFrame:
    picked = raw.filter((F.col("topic") == topic) & value_text().contains(marker))
    return decode_topic(picked, S.TERRITORY, keep=["timestamp"])


def regions(raw: DataFrame, topic: str = S.REGION_TOPIC, marker: str = REGION_MARKER) -> DataFrame:
    picked = raw.filter((F.col("topic") == topic) & value_text().contains(marker))
    return decode_topic(picked, S.REGION, keep=["timestamp"])


def stream_stream_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    time: str = "timestamp",
    delay: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Inner equi-join of two streams on ``on`` (NULL keys never match).

    Without ``delay``/``within`` both sides are kept in state forever. With
    them, each side gets a watermark ``delay`` behind its latest ``time``
    and a pair must be at most ``within`` apart, so Spark can drop state
    that can no longer match. Returns ``l`` and ``r`` aliased sides.
    """
    lhs = left.filter(F.col(on).isNotNull())
    rhs = right.filter(F.col(on).isNotNull())
    if delay:
        lhs = lhs.withWatermark(time, delay)
        rhs = rhs.withWatermark(time, delay)
    lhs, rhs = lhs.alias("l"), rhs.alias("r")
    cond = F.col(f"l.{on}") == F.col(f"r.{on}")
    if within:
        cond = cond & F.col(f"l.{time}").between(
            F.col(f"r.{time}") - F.expr(f"INTERVAL {within}"), F.col(f"r.{time}") + F.expr(f"INTERVAL {within}")
        )
    return lhs.join(rhs, cond, "inner")


def territory_region_join(territory: DataFrame, region: DataFrame) -> DataFrame:
    """Inner join on equal, non-NULL region id; every record counts."""
    return stream_stream_join(territory, region, "regionid").select(
        "l.territoryid", "l.territorydescription", "l.regionid", "r.regiondescription"
    )


def bounded_territory_region_join(
    territory: DataFrame, region: DataFrame, delay: str = "7 days", within: str = "90 days"
) -> DataFrame:
    """The join with watermarks (``delay``) on record time and a time bound:
    a territory pairs with a region record published at most ``within``
    before or after it. State older than the bound plus delay is dropped."""
    return stream_stream_join(territory, region, "regionid", delay=delay, within=within).select(
        "l.territoryid", "l.territorydescription", "l.regionid", "r.regiondescription"
    )


def start_join_to_files(joined: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append joined pairs to a Parquet table (exactly once via the sink log)."""
    writer = (
        joined.writeStream.format("parquet").option("path", target)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
