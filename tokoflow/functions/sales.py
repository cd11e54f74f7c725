"""Column rules for sales: completion, pricing and ledger legs.

Money is exact: every amount is a whole number of hundredths, so fractional
measures are computed as DECIMAL and turned into DOUBLE only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order, payment and shipping status code for done / paid / delivered.
DONE = 2.0
# Payment or shipping status code for rejected / returned.
REJECTED = 3.0

# Ledger leg types and their fixed descriptions.
INCOME = "income"
OUTCOME = "outcome"
SALE_TEXT = "Penjualan "
SALE_QTY_TEXT = " sejumlah "
DELIVERY_TEXT = "Pengeluaran untuk biaya ongkir"
DISCOUNT_TEXT = "Pengeluaran diskon "

CENTS = "decimal(30,2)"


def is_completed(
    order_status: str = "order_status",
    payment_status: str = "payment_status",
    shipping_status: str = "shipping_status",
) -> Column:
    """Order done, payment paid, and shipping delivered or absent.

    Never NULL: a NULL order or payment status is simply not completed.
    """
    ship = F.col(shipping_status)
    return F.coalesce(
        (F.col(order_status) == DONE)
        & (F.col(payment_status) == DONE)
        & (ship.isNull() | (ship == DONE)),
        F.lit(False),
    )


def net_amount(price: Column, quantity: Column, disc: Column) -> Column:
    """``price * quantity`` less ``disc`` percent, truncated toward zero.

    Computed on whole numbers, ``price * quantity * (100 - disc)`` divided by
    100, so there is no floating-point rounding; NULL when price or quantity
    is NULL, the full price when there is no discount.
    """
    gross = price.cast("decimal(20,0)") * quantity.cast("decimal(10,0)")
    discounted = gross * (F.lit(100) - disc).cast("decimal(11,0)") / F.lit(100).cast("decimal(3,0)")
    value = F.when(disc.isNull(), gross).otherwise(discounted)
    # A decimal-to-BIGINT cast truncates toward zero; try_cast keeps a value
    # beyond the BIGINT range from failing the whole job.
    return value.try_cast("long")


def gross_value(price: Column, quantity: Column) -> Column:
    """List-price value ``quantity * price`` as BIGINT; NULL beyond its range."""
    return F.try_multiply(quantity.cast("long"), price.cast("long"))


def _hundredths(whole: Column) -> Column:
    # ``whole`` is an exact integer number of hundredths.
    return (whole / F.lit(100).cast("decimal(3,0)")).cast(CENTS)


def discount_value(price: Column, quantity: Column, disc: Column) -> Column:
    """``price * quantity * disc / 100`` with its fraction kept (DECIMAL)."""
    return _hundredths(
        price.cast("decimal(20,0)") * quantity.cast("decimal(10,0)") * disc.cast("decimal(10,0)")
    )


def margin_value(price: Column, profit: Column, quantity: Column) -> Column:
    """Gross profit of a sale, ``price * profit / 100 * quantity`` (DECIMAL)."""
    return _hundredths(
        price.cast("decimal(20,0)") * profit.cast("decimal(10,0)") * quantity.cast("decimal(10,0)")
    )
