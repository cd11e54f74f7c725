"""Which texts hold listed spans, without shuffling the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored

#: Bits of the id filter, 8 MB whatever the number of ids.
FILTER_BITS = 1 << 26


def split_by_ids(texts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` whose ``id`` may be one of ``ids``, all that are among them, and the rest.

    The ids' hashes are set in a bitmap of fixed size, which goes to every task
    in pieces of 4 KB. With very many ids it fills up and lets more pass, which
    costs time but never a row.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    bitmap = stored(
        ids.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 1
    marked = texts.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
    return marked.where(held).select(texts.columns), marked.where(~held).select(texts.columns)


def with_lists(texts: DataFrame, lists: DataFrame, every_text: bool) -> DataFrame:
    """``id, data`` joined with ``id, spans``; only texts that may have a list are shuffled."""
    held, rest = split_by_ids(texts, lists)
    joined = held.join(lists, "id", "left" if every_text else "inner")
    if not every_text:
        return joined
    return joined.unionByName(rest.withColumn("spans", F.lit(None).cast(lists.schema["spans"].dataType)))


def covered(length: int, spans: list[dict] | None) -> np.ndarray:
    """Mask of the positions in the spans ``start..end``."""
    steps = np.zeros(length + 1, np.int64)
    for span in spans or ():
        steps[span["start"]] += 1
        steps[min(span["end"], length)] -= 1
    return np.cumsum(steps[:-1]) > 0


def column_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))
