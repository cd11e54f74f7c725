"""Shared helpers: text columns as byte buffers, word and n-gram hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handled in one vectorised step; a longer text is one step.
STEP_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Keep the cluster's shared checkpoint folder; set one only where none is."""
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            import tempfile

            folder = tempfile.mkdtemp(prefix="llm-checkpoints-")
        context.setCheckpointDir(folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def text_bytes(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, data``: the text as UTF-8 bytes, empty for null."""
    return texts.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("data"),
    )


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column and the offsets of its values in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(batches: Iterator[pa.RecordBatch], column: str = "data") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``STEP_BYTES`` of text, and their buffers."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + STEP_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(length, np.uint64)
    ones[1:] = _MULTIPLIER
    backwards = np.ones(length, np.uint64)
    backwards[1:] = _INVERSE
    return np.multiply.accumulate(ones), np.multiply.accumulate(backwards)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2**64."""
    size = max(STEP_BYTES * 2, 1 << int(length).bit_length())
    up, down = _powers(size)
    return up[:length], down[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of ``codes[i] * multiplier**i`` before each position, modulo 2**64."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the spans ``[start, end)``."""
    down = powers(len(sums))[1]
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_CODES[data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters stay as they are."""
    return data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's range in them.

    Words are runs of bytes other than space and the control characters 9-13;
    a word never crosses from one text into the next.
    """
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return values.view(np.int64)


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as a table below the shared checkpoint folder; read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but it
    is columnar, and so smaller and cheaper to read in part.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_all_ids(texts: DataFrame) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Number rows whose ``id`` is null above all other ids; and what turns such numbers back into null."""
    largest, nameless = texts.agg(F.max("id"), F.count_if(F.col("id").isNull())).first()
    if not nameless:
        return texts, lambda column: column
    largest = largest or 0
    # Numbered once and stored, so that every later scan sees the same; the upper bits are the partition.
    rows = stored(texts.where("id IS NULL").withColumn("id", F.monotonically_increasing_id()))
    part, begin, begins = F.shiftright("id", 33), largest + 1, []
    for number, size in sorted(rows.groupBy(part).count().collect()):
        begins += [F.lit(number), F.lit(begin)]
        begin += size
    numbered = rows.withColumn("id", F.create_map(*begins)[part] + F.col("id").bitwiseAND(F.lit((1 << 33) - 1)))
    return texts.where("id IS NOT NULL").unionByName(numbered), lambda column: F.when(column <= largest, column)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return places, table[places] == keys
