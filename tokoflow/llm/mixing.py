"""Mix the sources of a corpus to target weights by repeating documents.

A source's documents are repeated at one rate, its target over its size. A
document is taken ``floor(rate)`` times, and once more with a probability
equal to the rate's fraction. The seed of those draws is a hash, so reruns
agree, and within small strata of similar sizes the draws are spread evenly,
which brings every source close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a stratum, about: bounds the rows that one window holds.
STRATUM_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but space and characters 9-13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, source_size, n_documents, target`` for each source.

    Sources in code-point order, null last, get the weights in turn. They
    share ``total_share`` of all words by weight, but none gets over ``most``
    times its own size: the excess is shared out again by weight until no
    source is above. So each target is ``min(weight * level, most * size)``
    with one common level, which is found from the sources sorted by the level
    at which they fill up. One row per source, not per document, is sorted.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    full_at = most * F.col("source_size") / F.col("weight")
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    levels = (
        weighted.withColumn("full_at", full_at)
        .withColumn("total", total_share * F.sum("source_size").over(everything))
        .withColumn("filled", F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open"))
        # The level is that of the first source that it doesn't fill up.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    )
    target = F.least(F.col("weight") * F.coalesce("level", F.lit(float("inf"))), most * F.col("source_size"))
    return levels.select("source", "source_size", "n_documents", target.cast("double").alias("target"))


def copies_to_take(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", row_column: str | None = None, **shares
) -> DataFrame:
    """Per document ``doc_id, size, source_size, target, copies, taken``.

    ``taken`` is the number of words that the mix takes, repeats counted. A
    null text has size 0; a null source is a source of its own. Sources
    without a word have target 0 and are not taken. An empty table gives no
    rows. ``shares`` are the parameters of :func:`source_targets`. A
    ``row_column`` tells rows with equal ids apart and comes first, as ``row``.
    """
    row = [] if row_column is None else ["row"]
    name = F.col(row_column or id_column)
    # Rows without an id are dealt to strata by their texts, so that they don't all fall into one.
    dealt = F.when(name.isNotNull(), F.xxhash64(name)).otherwise(F.xxhash64(F.col(text_column)))
    # Stored, so that the texts are read and their words counted only once, for the sources' sizes and for the documents' own.
    sizes = stored(documents.select(
        dealt.alias("dealt"),
        *(F.col(row_column).alias(name) for name in row), F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size")
    ))
    targets = source_targets(sizes, **shares).withColumnRenamed("source", "of")
    rated = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("stratum", F.pmod("dealt", F.ceil(F.col("n_documents") / STRATUM_ROWS)))
    )
    fraction = F.col("rate") - F.floor("rate")
    seed = F.pmod(F.xxhash64(F.lit("mix"), "source", "stratum"), F.lit(1 << 30)) / float(1 << 30)
    by_size = Window.partitionBy("source", "stratum").orderBy("size", F.xxhash64("doc_id"), "doc_id", *row)
    place = F.row_number().over(by_size)
    # One more copy where seed + place * fraction passes a whole number: with probability `fraction`.
    extra = F.floor(seed + place * fraction) - F.floor(seed + (place - 1) * fraction)
    copies = (F.floor("rate") + extra).cast("long")
    return rated.withColumn("copies", copies).select(
        *row, "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", row_column: str | None = None, **columns) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as taken.

    Where ids repeat or are null, ``row_column`` must name a column that is
    unique and never null.
    """
    row_column = row_column or id_column
    copies = copies_to_take(documents, id_column, row_column=row_column, **columns).where("copies > 0")
    whole = documents.select(F.col(row_column).alias("row"), F.struct("*").alias("document"))
    return (
        whole.join(copies.select("row", "copies"), "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's target and the words taken of it."""
    return copies_to_take(spark.read.parquet(f"{folder}/documents.parquet"))
