"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes the documents that the stage before it left, written as a
table and read again, and its decisions take effect: rejected documents are
gone, repeated passages are cut out, and documents of the mix are repeated.

Ids of documents may repeat or be null. The first stage numbers its rows in a
new last column, and the later ones tell them apart by it. Other columns of the
documents stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm.bpe import encode_texts
from tokoflow.llm.columns import stored
from tokoflow.llm.jaccard_join import near_duplicate_groups
from tokoflow.llm.mixing import mixed_documents
from tokoflow.llm.suffix_dedup import remove_repeated_strings
from tokoflow.llm.toxicity import fit_toxicity, remainder, score_toxicity

#: Texts that score this or more are rejected as toxic.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, lets pass, with the number of their row.

    The number is in ``row_id``, or ``row_id_`` and so on where that name is taken.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    scored = score_toxicity(docs.select("text", F.struct("*").alias("document")), fit_toxicity(docs, labels))
    name, taken = "row_id", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return scored.where(F.col("toxicity") < TOXIC).select("document.*", F.monotonically_increasing_id().alias(name))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id.

    Texts without words are near duplicates of nothing, but a row of the same
    id and text is dropped there too.
    """
    row = docs.columns[-1]
    found = near_duplicate_groups(docs, row).select(F.col("doc_id").alias("row_id"), "n_shingles", "component_id")
    named = docs.select(F.col(row).alias("row_id"), "doc_id", F.xxhash64("doc_id", "text").alias("same"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("same"))
    members = stored(named.join(found, "row_id").select("row_id", "doc_id", (F.col("n_shingles") > 0).alias("words"), group.alias("group")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_id"))["row_id"]
    kept = stored(members.groupBy("words", "group").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    others = members.join(kept, ["words", "group"]).where("row_id <> kept").select(F.col("row_id").alias(row))
    return docs.join(others, row, "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the long strings that occur more than once.

    A character that is cut in two is replaced by the replacement character.
    """
    row = docs.columns[-1]
    kept = remove_repeated_strings(docs, row).select(F.col("doc_id").alias(row), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    return docs.drop("text", "n_chars").join(kept, row).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs, row_column=docs.columns[-1])


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document of the mix with its token ids."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text")).select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", in_target_mix),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's ``documents``; each result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
