"""Deal documents out to shards of near equal size, equal texts together.

Groups of equal texts are never split. Sorted by size, the largest first, each
enters the shard whose remaining room fits it most tightly; the rooms are kept
in a balanced tree. A new shard opens only when no room fits, which keeps the
number of shards of a given capacity small. For a given number of shards the
smallest capacity is searched that needs no more of them.

Only large groups are placed one by one. The small ones travel in parcels, dealt
by a hash of their text, so the number of things to place depends on the number
of shards and not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored

#: Parcels of small groups for each shard; a group larger than such a parcel is placed by itself.
PARCELS = 512
#: Bytes that a document takes in its shard besides its text.
ROW_BYTES = 8
#: Rows of a shard that are numbered together, about.
NUMBERED_ROWS = 1 << 19


class RoomTree:
    """The shards' remaining rooms in order: a tree of two levels whose leaves split when full."""

    def __init__(self, leaf: int = 512):
        self.leaf, self.leaves, self.most = leaf, [[]], [(-1, -1)]

    def add(self, room: int, shard: int) -> None:
        at = min(bisect_left(self.most, (room, shard)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, shard))
        if len(leaf) > self.leaf:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.most[at : at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.most[at] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room that holds ``size``, and its shard."""
        at = bisect_left(self.most, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.most[at] = leaf[-1]
        elif len(self.leaves) > 1:
            del self.leaves[at], self.most[at]
        else:
            self.most[at] = (-1, -1)
        return found


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Shard of each size: the tightest that still has room; what exceeds the capacity gets one of its own."""
    shards, rooms, opened = np.zeros(len(sizes), np.int64), RoomTree(), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = rooms.take(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        room, shards[item] = found
        rooms.add(room - size, int(shards[item]))
    return shards


def even_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each size, at most ``shards`` of them and as equal as whole groups allow.

    What is larger than an even share of all that isn't larger still gets a
    shard of its own; the others are packed at the smallest capacity that works.
    """
    order = np.argsort(-sizes, kind="stable")
    alone, left = 0, int(sizes.sum())
    while alone < min(shards - 1, len(sizes)) and int(sizes[order[alone]]) * (shards - alone) > left:
        left -= int(sizes[order[alone]])
        alone += 1
    found = np.zeros(len(sizes), np.int64)
    found[order[:alone]] = np.arange(alone)
    rest = order[alone:]
    if not len(rest):
        return found
    free = shards - alone
    # An even share and the largest of the rest always suffice; mostly much less does.
    low = -(-left // free)
    high = low + int(sizes[rest[0]])
    best = best_fit_decreasing(sizes[rest], high)
    while high - low > low >> 14:
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes[rest], middle)
        if packed.max() < free:
            best, high = packed, middle
        else:
            low = middle + 1
    found[rest] = best + alone
    return found


def _items(rows: DataFrame, pieces: int, total: int) -> list:
    """``large, parcel, bytes`` of what is placed: large groups by their hash, the others by parcel.

    At most two rows for each piece, whatever the number of documents.
    """
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    large = F.when(F.col("bytes") > total // pieces, F.col("group"))
    parcel = F.when(F.col("bytes") <= total // pieces, F.pmod("group", F.lit(pieces)))
    return groups.groupBy(large.alias("large"), parcel.alias("parcel")).agg(F.sum("bytes").alias("bytes")).orderBy("large", "parcel").collect()


def assign_shards(
    documents: DataFrame, shards: int | None = 24, capacity: int | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes and eight more; null counts as the empty
    text. With ``shards`` there are at most that many, near equal in size; with
    ``capacity`` instead, as few as best fit finds that hold no more bytes each.
    Equal texts share a shard, so one text with very many copies can make its
    shard larger than the others. Slots number a shard's rows from 0 without a
    gap. Every row gives one row, repeated rows and null ids too; other columns
    are ignored. An empty table gives no rows. Reruns agree if ids are unique.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = stored(
        documents.select(
            F.col(id_column).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row"),
        )
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    pieces = PARCELS * (shards if capacity is None else total // capacity + 1)
    items = _items(rows, pieces, total)
    sizes = np.array([item["bytes"] for item in items], np.int64)
    found = (even_shards(sizes, shards) if capacity is None else best_fit_decreasing(sizes, capacity)).tolist()
    spark = documents.sparkSession
    large = spark.createDataFrame([(item["large"], shard) for item, shard in zip(items, found) if item["large"] is not None], "group long, own int")
    parcels = spark.createDataFrame([(item["parcel"], shard) for item, shard in zip(items, found) if item["large"] is None], "parcel long, common int")
    placed = (
        rows.join(F.broadcast(large), "group", "left")
        .withColumn("parcel", F.pmod("group", F.lit(pieces)))
        .join(F.broadcast(parcels), "parcel", "left")
        .withColumn("shard", F.coalesce("own", "common"))
    )
    return with_slots(placed, n_rows).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(placed: DataFrame, n_rows: int) -> DataFrame:
    """The rows with ``slot``, their number in their shard.

    A shard is numbered in parts of bounded size, each from where the part before it ends.
    """
    parts = n_rows // NUMBERED_ROWS + 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("row").cast("string"))), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "row"))
    return placed.withColumn("place", place).join(begins, ["shard", "part"]).withColumn("slot", F.col("begin") + F.col("place") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes, equal texts together.

    ``law`` names what the shards are even in. ``grown_shard`` is null: after
    adding a shard, all groups are packed anew.
    """
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
