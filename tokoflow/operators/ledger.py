"""The income and expense ledger derived from fact rows.

Each fact row yields up to three legs: income (in-store at the net amount,
online at list price), a delivery expense when the delivery was free for the
customer, and a discount expense when a promotion applied. The legs are
built in a single scan as an array of optional structs that is inlined,
instead of one scan per leg and a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoflow.functions import sales as R
from tokoflow.functions.periods import month_bucket


def _leg(cond: Column, kind: str, description: Column, amount: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(kind).alias("type"),
            F.col("id").cast("long").alias("sales_id"),
            F.col("branch_id").cast("int").alias("branch_id"),
            F.lit(None).cast("int").alias("employee_id"),
            description.alias("description"),
            F.col("order_date").alias("date"),
            amount.cast("double").alias("amount"),
        ),
    )


def income_amount() -> Column:
    """Income of a sale: net amount in store, list price online, else NULL."""
    online = F.col("is_online_transaction")
    return F.when(online == F.lit(False), F.col("amount").cast(R.CENTS)).when(
        online == F.lit(True), R.gross_value(F.col("price"), F.col("quantity")).cast(R.CENTS)
    )


def delivery_expense() -> Column:
    """Delivery fee borne by the shop (free delivery for the customer)."""
    return F.when(F.col("is_free_delivery_fee") == F.lit("true"), F.col("delivery_fee").cast(R.CENTS))


def discount_expense() -> Column:
    """Discount given, with its fraction (a leg exists whenever disc is set)."""
    return F.when(
        F.col("disc").isNotNull(), R.discount_value(F.col("price"), F.col("quantity"), F.col("disc"))
    )


def ledger_legs() -> Column:
    """Array of the up-to-three ledger legs of a fact row."""
    sale_text = F.concat(
        F.lit(R.SALE_TEXT), F.col("product_name"), F.lit(R.SALE_QTY_TEXT), F.col("quantity").cast("string")
    )
    legs = F.array(
        _leg(F.col("is_online_transaction").isNotNull(), R.INCOME, sale_text, income_amount()),
        _leg(F.col("is_free_delivery_fee") == F.lit("true"), R.OUTCOME, F.lit(R.DELIVERY_TEXT), delivery_expense()),
        _leg(
            F.col("disc").isNotNull(),
            R.OUTCOME,
            F.concat(F.lit(R.DISCOUNT_TEXT), F.col("disc_name")),
            discount_expense(),
        ),
    )
    return F.filter(legs, lambda leg: leg.isNotNull())


def sum_transactions(fact: DataFrame) -> DataFrame:
    """Ledger rows ``type, sales_id, branch_id, employee_id, description, date,
    amount``. Nothing is summed, despite the name the job has always had."""
    return fact.select(F.inline(ledger_legs()))


def monthly_expense_breakdown(fact: DataFrame) -> DataFrame:
    """Per month: in-store income, online income, delivery and discount
    expenses, each the sum of that kind of ledger leg (NULL if none)."""
    online = F.col("is_online_transaction")
    return fact.groupBy(month_bucket("order_date").alias("month")).agg(
        F.sum(F.when(online == F.lit(False), income_amount())).cast("double").alias("instore_income"),
        F.sum(F.when(online == F.lit(True), income_amount())).cast("double").alias("online_income"),
        F.sum(delivery_expense()).cast("double").alias("delivery_expense"),
        F.sum(discount_expense()).cast("double").alias("discount_expense"),
    )
