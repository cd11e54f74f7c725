"""Substring deduplication with selected word k-grams.

The word k-grams with the smallest hash of their surroundings are the nodes
through which texts pass; only these few k-grams are shuffled, not every
position, and no links between nodes are built. Where all occurrences of a node lie on the
same path, the path is compacted: one row stands for all windows on it, and
its smallest document owns them. Where paths branch, the windows around the
node are hashed one by one at their source coordinates, so every long repeat
is found exactly, to the word.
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

PATHS = "gram long, context long, id long, position long, first long, last long"


def _word_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, ranges = columns.words(data, offsets)
    return columns.prefix_sums(columns.span_hashes(columns.byte_sums(data), starts, ends)), ranges


def graph_paths(texts: DataFrame, window: int, k: int) -> DataFrame:
    """Every text's nodes with the path through each: the run of windows that it anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in steps(batches):
            sums, ranges = _word_sums(data, offsets)
            found = find_anchors(sums, ranges, window, k)
            begin = ranges[found.text]
            ids = batch.column("id").to_numpy()[found.text]
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, (signed(found.gram), signed(found.context), ids, found.position - begin, found.first - begin, found.last - begin))),
                ["gram", "context", "id", "position", "first", "last"],
            )

    return texts.mapInArrow(rows, PATHS)


def repeated_spans(texts: DataFrame, window: int = 50, k: int = 25) -> DataFrame:
    """``id, spans``: word ranges covered by windows that a smaller id also has."""
    paths = graph_paths(texts, window, k)
    nodes = paths.groupBy("gram").agg(F.min("id").alias("_low"), F.max("id").alias("_high"), F.min("context").alias("_one"), F.max("context").alias("_other"))
    shared = nodes.where("_low <> _high").select("gram", (F.col("_one") != F.col("_other")).alias("branches"))
    # Stored minima join by an exchange of their own, which Spark can split for a frequent node.
    repeated = stored(paths.join(stored(shared), "gram"))
    owners = stored(repeated.groupBy("gram", "context").agg(F.min("id").alias("owner")))
    owned = stored(repeated.join(owners, ["gram", "context"]).where("branches or id > owner").drop("gram", "context"))
    whole = owned.where("id > owner").select("id", F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    # A path's owner may still share some of its windows with another path through the node.
    open_paths = owned.where("id = owner").groupBy("id").agg(F.collect_list(F.struct("position", F.col("first").alias("start"), F.col("last").alias("end"))).alias("spans"))

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in steps(batches):
            sums, ranges = _word_sums(data, offsets)
            runs = [
                (text, begin, span["position"], span["start"], span["end"])
                for text, (begin, (spans,)) in enumerate(zip(ranges[:-1].tolist(), column_rows(batch, "spans")))
                for span in spans
            ]
            text, begin, position, first, last = np.array(runs, np.int64).reshape(-1, 5).T
            count = last - first + 1
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            starts = at + np.repeat(begin, count)
            windows = columns.span_hashes(sums, starts, starts + window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(windows)), pa.array(np.repeat(batch.column("id").to_numpy()[text], count)), pa.array(np.repeat(position, count)), pa.array(at)],
                ["window", "id", "position", "start"],
            )

    singles = with_lists(texts, open_paths, every_text=False).mapInArrow(single_windows, "window long, id long, position long, start long")
    singles = stored(singles)
    firsts = singles.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("_last")).where("owner <> _last").drop("_last")
    # All windows of a run hold its node, so those that repeat cover one range.
    partial = (
        singles.join(stored(firsts), "window")
        .where("id > owner")
        .groupBy("id", "position")
        .agg(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
        .drop("position")
    )
    return whole.unionByName(partial).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50, k: int = 25) -> DataFrame:
    """Take out words in passages that a document with a smaller id also has.

    Words are runs of anything but space and characters 9-13. A word goes if
    one of its text's windows of ``window`` words covers it whose words also
    start in a text with a smaller id. Windows are judged on the input.
    Returns ``doc_id, n_words, n_removed, kept``: ``kept`` are the remaining
    words joined by one space. Null counts as the empty text, and texts
    shorter than a window stay whole. Ids must be unique or null, and null
    comes after all others; other columns are ignored; no rows give no rows.
    """
    texts, own_id = with_all_ids(text_bytes(documents, id_column, text_column))
    marked = with_lists(texts, stored(repeated_spans(texts, window, k)), every_text=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in steps(batches):
            totals, removed, kept = [], [], []
            for data, spans in column_rows(batch, "data", "spans"):
                words = data.split()
                gone = covered(len(words), spans) if spans else np.zeros(len(words), bool)
                totals.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    found = marked.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
    return found.withColumns({"doc_id": own_id(F.col("doc_id")), "kept": F.col("kept").cast("string")})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, words removed, and a digest of what is kept."""
    kept = remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
