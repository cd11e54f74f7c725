"""Suffix-array deduplication of long repeated byte strings.

A text's suffixes are sampled where every long enough string holds a sampled
one, at the same place in all its occurrences. Range partitions with splitters
taken from a sample deal the suffixes out in the order of their leading
tokens' fingerprints, each bucket is sorted locally, key after key, and
neighbours are compared. The first and last suffixes of a bucket may have
equals in the next one: they are compared again in the second round.

That round looks at the strings around suffixes whose leading tokens repeat
while their surroundings differ, which is where a repeat begins or ends. All
their strings are sorted and compared in the same way, so repeats are found to
the byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm import columns
from tokoflow.llm.columns import signed, steps, stored, text_bytes, with_all_ids
from tokoflow.llm.spans import column_rows, covered, with_lists
from tokoflow.llm.windows import find_anchors


def sampled_suffixes(texts: DataFrame, length: int, k: int) -> DataFrame:
    """Sampled suffixes with the strings of ``length`` bytes that hold each one's start."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in steps(batches):
            found = find_anchors(columns.byte_sums(data), offsets, length, k)
            begin = offsets[found.text]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(signed(found.gram)),
                    pa.array(signed(found.context)),
                    pa.array(batch.column("id").to_numpy()[found.text]),
                    pa.array(found.first - begin),
                    pa.array((found.last - found.first).astype(np.int16)),
                ],
                ["lead", "context", "id", "first", "more"],
            )

    return texts.mapInArrow(rows, "lead long, context long, id long, first long, more short")


def in_suffix_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Range partitions by ``keys``, sorted; places break ties, so equal keys can be split."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(partitions, *keys, "id", "first").sortWithinPartitions(*keys, "id", "first")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool, bool]]:
    """Batches of a sorted bucket, each extended to the end of its last key.

    The key is the first column. Tells whether a batch is the first, the last.
    A key with very many rows is passed on in parts that share a row.
    """
    held, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = rows.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if rows.num_rows - cut > 4 * batch.num_rows and cut == 0:
            cut = rows.num_rows - 1
        if cut:
            yield rows.slice(0, cut + (keys[cut - 1] == keys[cut])), first, False
            first = False
        held = rows.slice(cut)
    if held is not None:
        yield held, first, True


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of each row's run of equal keys."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose surroundings repeat, and one of each kind where these differ."""
    for batch, first, last in _whole(batches):
        lead, context = batch.column("lead").to_numpy(), batch.column("context").to_numpy()
        groups, kinds = _runs(lead), _runs(lead, context)
        size = np.bincount(kinds)[kinds]
        begins = np.diff(kinds, prepend=-1) > 0
        differ = np.bincount(groups, begins)[groups] > 1
        edge = (first & (groups == 0)) | (last & (groups == groups[-1]))
        repeats, check = size > 1, begins & (differ | edge)
        kept = np.flatnonzero(repeats | check)
        rows = batch.take(pa.array(kept)).select(["id", "first", "more"])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(repeats[kept]), pa.array(check[kept])], ["id", "first", "more", "repeats", "check"])


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of equal strings; those at a bucket's edge are flagged for a last comparison."""
    for batch, first, last in _whole(batches):
        runs = _runs(batch.column("string").to_numpy())
        repeats = np.bincount(runs)[runs] > 1
        edge = (first & (runs == 0)) | (last & (runs == runs[-1]))
        kept = np.flatnonzero(repeats | edge)
        rows = batch.take(pa.array(kept))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(repeats[kept])], [*rows.schema.names, "repeats"])


def repeated_strings(texts: DataFrame, length: int = 200, k: int = 100) -> DataFrame:
    """``id, spans``: byte ranges covered by strings of ``length`` bytes that start twice or more."""
    suffixes = in_suffix_order(sampled_suffixes(texts, length, k), "lead", "context")
    compared = stored(suffixes.mapInArrow(_compare_suffixes, "id long, first long, more short, repeats boolean, check boolean"))
    whole = compared.where("repeats").select("id", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end"))
    # A set: a row that two parts of a large group share is one place, not a repeat of itself.
    to_check = compared.where("check").groupBy("id").agg(F.collect_set(F.struct(F.col("first").alias("start"), "more")).alias("spans"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in steps(batches):
            sums = columns.byte_sums(data)
            runs = [
                (text, begin, span["start"], span["more"] + 1)
                for text, (begin, (spans,)) in enumerate(zip(offsets[:-1].tolist(), column_rows(batch, "spans")))
                for span in spans
            ]
            for part in range(0, len(runs), 1_000):
                text, begin, start, count = np.array(runs[part : part + 1_000], np.int64).T
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                places = at + np.repeat(begin, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(columns.span_hashes(sums, places, places + length))), pa.array(np.repeat(batch.column("id").to_numpy()[text], count)), pa.array(at)],
                    ["string", "id", "first"],
                )

    found = with_lists(texts, to_check, every_text=False).mapInArrow(strings, "string long, id long, first long")
    ordered = in_suffix_order(found, "string")
    equal = stored(ordered.mapInArrow(_compare_strings, "string long, id long, first long, repeats boolean"))
    across = equal.where("not repeats")
    partners = equal.groupBy("string").agg(F.count("*").alias("_n")).where("_n > 1")
    single = equal.where("repeats").select("id", "first").unionByName(across.join(partners, "string", "left_semi").select("id", "first"))
    return (
        whole.unionByName(single.select("id", F.col("first").alias("start"), (F.col("first") + length).alias("end")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200, k: int = 100) -> DataFrame:
    """Take out every byte of a text that a repeated string covers.

    A string of ``length`` bytes repeats if it also starts anywhere else, in
    another text or the same one. Strings are judged on the input. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept``: ``kept`` are the remaining
    bytes and ``n_spans`` counts the gaps. Null counts as the empty text, and
    texts shorter than ``length`` stay whole. Ids must be unique or null; other
    columns are ignored; no rows give no rows.
    """
    texts, own_id = with_all_ids(text_bytes(documents, id_column, text_column))
    marked = with_lists(texts, stored(repeated_strings(texts, length, k)), every_text=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in steps(batches):
            removed, gaps, kept = [], [], []
            for data, spans in column_rows(batch, "data", "spans"):
                gone = covered(len(data), spans) if spans else np.zeros(0, bool)
                removed.append(int(gone.sum()))
                gaps.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            sizes = pa.array([len(data) for data in batch.column("data").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, pa.array(removed, pa.int64()), pa.array(gaps, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    found = marked.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.withColumn("doc_id", own_id(F.col("doc_id")))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, bytes and spans removed, and a digest of what is kept."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
