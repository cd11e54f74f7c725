"""The priced fact table of completed sales.

A completed sale record is joined to the current product on its id and to
every current promotion of its UTC order day, then priced. The same function
serves batch builds and each streaming micro-batch.

Join strategy is left to Spark: the product and promotion sides are
snapshots, one row per id, so the planner (and AQE at run time) broadcasts
them while their measured size is below the broadcast threshold and falls
back to a shuffle join beyond it; AQE's skew handling splits a partition
swollen by a very popular product or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokoflow import schemas as S
from tokoflow.functions.periods import day_bucket
from tokoflow.functions.sales import is_completed, net_amount
from tokoflow.operators.sales import SALE_FIELDS, completed_sales
from tokoflow.operators.snapshots import VERSION_ORDER


def product_columns(prefix: str = "") -> list[Column]:
    """Product columns a fact row takes at ingest, read from ``prefix``."""
    names = {"product_name": "product_name", "category": "product_category", "sub_category": "sub_category_product", "price": "price"}
    return [F.col(prefix + name).alias(taken) for name, taken in names.items()]


def product_lookup(product: DataFrame) -> DataFrame:
    return product.select(F.col("id").alias("_product_id"), *product_columns())


def promotion_lookup(promotions: DataFrame) -> DataFrame:
    """Promotion columns a fact row takes: discount and its name, per day."""
    return promotions.filter(F.col("time").isNotNull()).select(
        F.col("time").alias("_promo_day"), "disc", F.col("event_name").alias("disc_name")
    )


def price_sales(
    sales: DataFrame, product: DataFrame, promotions: DataFrame, carry: list[str] | tuple = ()
) -> DataFrame:
    """Fact rows of already-completed sales (22 columns, then ``carry``).

    An unknown product keeps its sale fields with NULL product fields and a
    NULL amount; a day with two promotions gives two rows.
    """
    joined = sales.join(
        product_lookup(product), F.col("product_id") == F.col("_product_id"), "left"
    ).join(
        promotion_lookup(promotions), day_bucket("order_date") == F.col("_promo_day"), "left"
    )
    return price_joined(joined, carry)


def price_joined(joined: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Fact rows of sales that have their product and promotion columns."""
    amount = net_amount(F.col("price"), F.col("quantity"), F.col("disc"))
    return joined.select(*SALE_FIELDS, "product_name", "product_category", "sub_category_product",
                         "price", "disc", "disc_name", amount.alias("amount"), *carry)


def fact_sales(decoded: DataFrame, product: DataFrame, promotions: DataFrame) -> DataFrame:
    """Completed sale records, priced. Nothing is deduplicated."""
    return price_sales(completed_sales(decoded), product, promotions)


def latest_completed_records(decoded: DataFrame, with_position: bool = False) -> DataFrame:
    """Per sale id, its completed record with the greatest record order
    (and, with ``with_position``, that record's timestamp, partition and
    offset).

    Later non-completed records are ignored, so a sale that fails after
    completing keeps its completed version.
    """
    kept = decoded.filter(F.col("id").isNotNull() & is_completed())
    fields = [c for c in SALE_FIELDS if c != "id"] + (VERSION_ORDER if with_position else [])
    latest = kept.groupBy("id").agg(
        F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("_l")
    )
    return latest.select("id", *[F.col("_l").getField(c).alias(c) for c in fields])


def merge_facts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` fact rows into ``target`` on sale id.

    Every target row of an id present in ``source`` is replaced (repeats and
    promotion rows included); other target rows stay as they are. A left
    anti join on the distinct source ids followed by a union: one shuffle of
    the target by id, no sort of whole id groups. ``source`` is read twice,
    so pass a stored (or checkpointed) one.
    """
    source_ids = source.select(F.col("id").alias("_merged_id")).filter(F.col("_merged_id").isNotNull()).distinct()
    kept = target.join(source_ids, F.col("id") == F.col("_merged_id"), "left_anti")
    return kept.select(*S.FACT_COLUMNS).unionByName(source.select(*S.FACT_COLUMNS))


def repaired_facts(fact: DataFrame) -> DataFrame:
    """The fact without what repeated or overlapping loads left behind.

    A sale has one row for each promotion of its day. Of the rows of one id and
    promotion only those changed last stay, and equal ones become one. Rows that
    still differ all stay, as nothing tells which is right, and rows without an
    id are left as they are.
    """
    one_row = Window.partitionBy("id", "disc_name", "disc")
    known = fact.filter(F.col("id").isNotNull()).dropDuplicates(S.FACT_COLUMNS)
    last = known.withColumn("_last", F.max("modified_at").over(one_row)).filter(F.col("modified_at").eqNullSafe(F.col("_last")))
    return last.drop("_last").unionByName(fact.filter(F.col("id").isNull()))
