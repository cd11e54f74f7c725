"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Every block of vectors holds a forest: per tree, the vectors' long hash
strings in sorted order. A query descends each tree to the entries with the
longest common prefix, then all trees ascend together, one shorter prefix at
a time, until enough candidates have gathered. Candidates are scored exactly.

Inner products are searched as angles: a vector gets one more component that
brings all vectors of a block to the same length (a query gets zero there).
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BITS = 62


class PrefixForest:
    """Sorted arrays of hash strings, one per tree, over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, _BITS))
        squares = np.einsum("ij,ij->i", vectors, vectors)
        lift = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))
        codes = self._codes(np.column_stack((vectors, lift)))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)
        self.size = len(vectors)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.int64(1) << np.arange(_BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """Per query a mask of at least ``wanted`` rows (all, if there are fewer)."""
        found = np.zeros((len(queries), self.size), bool)
        if wanted >= self.size:
            return ~found
        codes = self._codes(np.column_stack((queries, np.zeros(len(queries)))))
        trees = len(codes)
        low, high = np.empty((2, trees, _BITS + 1, len(queries)), np.int64)
        for tree in range(trees):
            for length in range(_BITS + 1):
                shift = np.int64(_BITS - length)
                prefix = codes[tree] >> shift << shift
                low[tree, length] = np.searchsorted(self.codes[tree], prefix)
                high[tree, length] = np.searchsorted(self.codes[tree], prefix + (np.int64(1) << shift))
        for query in range(len(queries)):
            mask = found[query]
            # No union reaches the wanted number before the ranges' sizes do.
            sizes = (high[:, :, query] - low[:, :, query]).sum(axis=0)
            length = int(np.flatnonzero(sizes >= wanted).max())
            while True:
                for tree in range(trees):
                    mask[self.order[tree, low[tree, length, query] : high[tree, length, query]]] = True
                    if length and np.count_nonzero(mask) >= wanted:
                        break
                if not length or np.count_nonzero(mask) >= wanted:
                    break
                length -= 1
        return found


def _search_block(index: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, share: float) -> pd.DataFrame:
    """The best ``k`` rows of one block for each query of one block."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if index.empty or queries.empty:
        return empty
    index = index.sort_values("vec_id", kind="stable")
    rows = np.stack(index["vector"].to_numpy()).astype(np.float64)
    ids = index["vec_id"].to_numpy()
    forest = PrefixForest(rows, trees)
    wanted = max(int(np.ceil(share * len(rows))), 10 * k)
    out = []
    for start in range(0, len(queries), 512):
        part = queries.iloc[start : start + 512]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        asked_ids = part["vec_id"].to_numpy()
        scores = np.where(forest.candidates(asked, wanted), asked @ rows.T, -np.inf)
        scores[asked_ids[:, None] == ids[None, :]] = -np.inf
        keep = min(k, len(rows))
        floor = np.partition(scores, len(rows) - keep, axis=1)[:, len(rows) - keep]
        # A matrix product may round equal vectors differently: take near ties along, then score them alike.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
        for i, close in enumerate(scores >= (np.where(np.isfinite(floor), floor, np.finfo(float).min) - slack)[:, None]):
            rivals = np.flatnonzero(close & np.isfinite(scores[i]))
            exact = (rows[rivals] * asked[i]).sum(axis=1)
            best = np.lexsort((ids[rivals], -exact))[:keep]
            out.append(pd.DataFrame({"query_id": asked_ids[i], "vec_id": ids[rivals[best]], "score": exact[best]}))
    return pd.concat(out) if out else empty


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    trees: int = 12,
    share: float = 0.85,
    block_rows: int = 8192,
    query_block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller id, never the query's own id. ``share`` is the least part of each
    block that a query's candidates make up: nearly unstructured vectors need
    a large one for high recall, clustered ones a small one.

    Vectors that are null, zero, or hold null or non-finite components take
    no part, as row or as query. Only vectors of equal length are compared.
    An empty table gives no rows; other columns are ignored. Equal vectors
    score alike. Blocks bound every task: rows are dealt into blocks of about
    ``block_rows`` and each meets each block of queries.
    """

    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return (
            frame.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
            .where(F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("width"))
        )

    rows, asked = usable(vectors), usable(queries)
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // query_block_rows))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    keys = ["width", "row_block", "query_block"]
    found = (
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys))
        .applyInPandas(
            lambda index, part: _search_block(index, part, k, trees, share),
            "query_id long, vec_id long, score double",
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding whose id is divisible by 20, its 20 nearest rows."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
