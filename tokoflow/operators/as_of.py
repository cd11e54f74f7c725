"""Lookups as of a time: what a dimension said when something happened.

All versions of a key are gathered into one short list with their times of
validity, so each row meets one list instead of every version. Only versions
that change something are kept, however often a record was sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokoflow.functions.periods import day_bucket
from tokoflow.operators.facts import price_joined, product_columns
from tokoflow.operators.snapshots import decode_product, decode_promotions, latest_by_key


def versions(records: DataFrame, columns: list[str]) -> DataFrame:
    """``id, since, until`` and ``columns`` of every version of each id.

    Of records sent at one time the last position counts. A version holds from
    its time until the next one's; the last has no end.
    """
    sent = latest_by_key(records.filter(F.col("id").isNotNull()), ["id", "timestamp"], values=columns, order=["partition", "offset"])
    in_time = Window.partitionBy("id").orderBy("timestamp")
    held = F.struct(*columns)
    changed = sent.withColumn("_changed", F.coalesce(~held.eqNullSafe(F.lag(held).over(in_time)), F.lit(True))).filter("_changed")
    return changed.select("id", F.col("timestamp").alias("since"), F.lead("timestamp").over(in_time).alias("until"), *columns)


def histories(found: DataFrame, key: str, columns: list[str], since: str = "since", until: str = "until") -> DataFrame:
    """One row for each ``key``, with the list ``_history`` of its versions."""
    version = F.struct(F.col(since).alias("since"), F.col(until).alias("until"), *columns)
    return found.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.collect_list(version).alias("_history"))


def valid_at(time: Column) -> Column:
    """Those versions of the row's ``_history`` that hold at ``time``."""
    return F.filter("_history", lambda version: (version["since"] <= time) & (version["until"].isNull() | (time < version["until"])))


def price_sales_as_of(sales: DataFrame, dimension_topics: DataFrame, time: str, carry: list[str]) -> DataFrame:
    """Fact rows of completed sales, priced with products and promotions as they stood at ``time``.

    A product first sent later is unknown, and a promotion counts on the day
    that it was announced for by then.
    """
    columns = ["product_name", "category", "sub_category", "price"]
    products = histories(versions(decode_product(dimension_topics), columns), "id", columns)
    promoted = versions(decode_promotions(dimension_topics), ["time", "disc", "event_name"])
    promotions = histories(promoted, "time", ["disc", "event_name"])
    with_product = (
        sales.join(products, F.col("product_id") == F.col("_key"), "left")
        .withColumn("_product", F.get(valid_at(F.col(time)), F.lit(0)))
        .drop("_key", "_history")
    )
    with_promotion = with_product.join(promotions, day_bucket("order_date") == F.col("_key"), "left").select(
        *sales.columns, *product_columns("_product."), F.explode_outer(valid_at(F.col(time))).alias("_promotion")
    )
    return price_joined(with_promotion.withColumns({"disc": F.col("_promotion.disc"), "disc_name": F.col("_promotion.event_name")}), carry)
