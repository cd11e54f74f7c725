"""Sales performance marts and data audits over the stored fact table.

Each mart aggregates the fact first and only then looks up names in a
dimension snapshot, so the join sees one row per group instead of one row per
sale, and popular products or branches are combined map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokoflow.functions.periods import day_bucket, month_bucket
from tokoflow.functions.sales import discount_value, gross_value
from tokoflow.operators.as_of import histories, valid_at
from tokoflow.operators.ledger import delivery_expense, discount_expense


def _name_lookup(dim: DataFrame, key: str, name: str, alias: str) -> DataFrame:
    return dim.select(F.col(key).alias("_k"), F.col(name).alias(alias))


def _with_name(agg: DataFrame, key: str, dim: DataFrame, name: str, alias: str) -> DataFrame:
    return agg.join(_name_lookup(dim, "id", name, alias), F.col(key) == F.col("_k"), "left").drop("_k")


def product_performance(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units sold per product id, named from the current product table."""
    units = fact.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("jumlah_terjual"))
    named = _with_name(units, "product_id", product, "product_name", "product_name")
    return named.select("product_id", "product_name", "jumlah_terjual")


def branch_performance(fact: DataFrame, branch: DataFrame) -> DataFrame:
    """Units and net amount per branch id, with the current branch name."""
    totals = fact.groupBy("branch_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_sales"),
        F.try_sum("amount").alias("amount"),
    )
    named = _with_name(totals, "branch_id", branch, "name", "branch_name")
    return named.select("branch_id", "branch_name", "total_sales", "amount")


def monthly_branch_performance(fact: DataFrame, branch: DataFrame) -> DataFrame:
    """Units and net amount per branch id and calendar month."""
    totals = fact.groupBy("branch_id", month_bucket("order_date").alias("bulan")).agg(
        F.sum(F.col("quantity").cast("long")).alias("total_sales"),
        F.try_sum("amount").alias("amount"),
    )
    named = _with_name(totals, "branch_id", branch, "name", "branch_name")
    return named.select("branch_id", "branch_name", "bulan", "total_sales", "amount")


def category_monthly_sales(fact: DataFrame) -> DataFrame:
    """Units, list-price sales and net amount per stored category and month."""
    return fact.groupBy("product_category", month_bucket("order_date").alias("month")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum(gross_value(F.col("price"), F.col("quantity"))).alias("gmv"),
        F.try_sum("amount").alias("amount"),
    )


def payment_method_monthly_sales(fact: DataFrame, methods: DataFrame) -> DataFrame:
    """Units and net amount per payment method and month, with the method name."""
    totals = fact.groupBy("payment_method", month_bucket("order_date").alias("month")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum("amount").alias("amount"),
    )
    named = _with_name(totals, "payment_method", methods, "name", "method_name")
    return named.select("payment_method", "month", "method_name", "units", "amount")


PROMOTION_KEYS = ["day", "disc_name", "disc"]


def _promotion_sums(fact: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Promoted fact rows with their day, and the sums that describe a promotion."""
    promoted = fact.filter(F.col("disc").isNotNull() | F.col("disc_name").isNotNull()).withColumn("day", day_bucket("order_date"))
    return promoted, [
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum(gross_value(F.col("price"), F.col("quantity"))).alias("gmv"),
        F.sum(discount_value(F.col("price"), F.col("quantity"), F.col("disc"))).alias("discount"),
        F.try_sum("amount").alias("amount"),
    ]


def promotion_performance(fact: DataFrame) -> DataFrame:
    """What each day's promotion sold and what it gave away."""
    promoted, sums = _promotion_sums(fact)
    return promoted.groupBy(*PROMOTION_KEYS).agg(F.count_distinct("id").alias("sales"), *sums).withColumn("discount", F.col("discount").cast("double"))


def promotion_sales(fact: DataFrame) -> DataFrame:
    """The sums of each promotion and sale, from which a sale that is sent twice still counts once."""
    promoted, sums = _promotion_sums(fact)
    return promoted.groupBy(*PROMOTION_KEYS, "id").agg(*sums)


def promotion_performance_of_sales(sales: DataFrame, *more_keys: str) -> DataFrame:
    """``promotion_performance`` from stored ``promotion_sales``."""
    return sales.groupBy(*PROMOTION_KEYS, *more_keys).agg(
        F.count("id").alias("sales"), F.sum("units").alias("units"), F.try_sum("gmv").alias("gmv"),
        F.sum("discount").cast("double").alias("discount"), F.try_sum("amount").alias("amount"),
    )


def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, rows, units, money, first and last order, and
    active months."""
    return fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("id").alias("orders"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum("amount").alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(month_bucket("order_date")).alias("active_months"),
    )


def unknown_product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Stored sales whose product id has no current product record."""
    per_product = fact.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    known = product.select(F.col("id").alias("_k"))
    return per_product.join(known, F.col("product_id") == F.col("_k"), "left_anti")


def unknown_branch_sales(fact: DataFrame, branch: DataFrame) -> DataFrame:
    """Stored sales whose branch id has no current branch record."""
    per_branch = fact.filter(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum("amount").alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    known = branch.select(F.col("id").alias("_k"))
    return per_branch.join(known, F.col("branch_id") == F.col("_k"), "left_anti")


def channel_monthly_sales(fact: DataFrame) -> DataFrame:
    """Per month and sales channel (``online``, ``in_store``, NULL when the
    flag is missing): sales, units, list-price value, net amount and the
    delivery and discount expenses booked for them.

    Online income is booked at list price and in-store income net of
    discount, so this is where the two channels can be compared on equal
    terms.
    """
    online = F.col("is_online_transaction")
    channel = F.when(online == F.lit(True), F.lit("online")).when(online == F.lit(False), F.lit("in_store"))
    grouped = fact.groupBy(month_bucket("order_date").alias("month"), channel.alias("channel")).agg(
        F.count_distinct("id").alias("sales"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.try_sum(gross_value(F.col("price"), F.col("quantity"))).alias("gmv"),
        F.try_sum("amount").alias("amount"),
        F.sum(delivery_expense()).alias("_delivery"),
        F.sum(discount_expense()).alias("_discount"),
    )
    return grouped.select(
        "month", "channel", "sales", "units", "gmv", "amount",
        F.col("_delivery").cast("double").alias("delivery_expense"),
        F.col("_discount").cast("double").alias("discount_expense"),
    )


def branch_best_sellers(fact: DataFrame, product: DataFrame, positions: int = 10) -> DataFrame:
    """The best-selling products of each branch and month.

    Products with equal units share a position and are all listed. Only rows
    with a branch, a product and a date count. The rank limit is applied
    before the shuffle as well, so few products of a branch are moved.
    """
    known = fact.filter(F.col("branch_id").isNotNull() & F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    sold = known.groupBy("branch_id", month_bucket("order_date").alias("month"), "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units")
    ).filter(F.col("units").isNotNull())
    by_units = Window.partitionBy("branch_id", "month").orderBy(F.desc("units"))
    best = sold.withColumn("position", F.rank().over(by_units)).filter(F.col("position") <= positions)
    named = _with_name(best, "product_id", product, "product_name", "product_name")
    return named.select("branch_id", "month", "position", "product_id", "product_name", "units")


def sales_by_price_period(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Units and net amount that each product sold at each of its prices.

    ``periods`` comes from ``snapshots.price_periods``. Each sale meets its
    product's list of periods once. Sales are summed per period before they are
    joined back, so periods without sales stay.
    """
    prices = histories(periods, "product_id", [], since="valid_from", until="valid_to")
    during = fact.join(prices, F.col("product_id") == F.col("_key")).withColumn("_from", F.get(valid_at(F.col("order_date")), F.lit(0))["since"])
    sold = during.filter(F.col("_from").isNotNull()).groupBy(F.col("_key").alias("_product"), "_from").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.try_sum("amount").alias("amount")
    )
    same = (F.col("product_id") == F.col("_product")) & (F.col("valid_from") == F.col("_from"))
    return periods.join(sold, same, "left").drop("_product", "_from")
