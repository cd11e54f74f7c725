"""Finance reports: units, sales at list price, expenses, revenue and profit.

Every ledger leg comes from exactly one fact row and carries that row's order
time and branch, so it always falls in the same report group as its fact row.
A report therefore needs no ledger scan, union or join chain: each fact row
is joined with its product's margin and its branch's name (small tables, which
Spark broadcasts while they are), given its own contribution to every measure,
and summed by the report's own groups, combined map-side. Only those few
groups are shuffled.

Measures follow the ledger's rules:

* ``unit_sold`` = sum of quantity; ``gmv`` = sum of ``quantity * price``.
* ``outcome`` = sum of the expense legs (free delivery and discount).
* ``revenue`` = sum of the income legs of rows with a sale id.
* ``gross_profit`` = sum of ``price * profit / 100 * quantity``, with the
  margin looked up in the current product table at report time.
* net profit = ``gross_profit - outcome``.

A sum with no non-NULL term is NULL, so a group without expenses has NULL
``outcome`` and net profit (unless ``zero_fill``). Money is summed exactly
as DECIMAL and returned as DOUBLE.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoflow.functions import sales as R
from tokoflow.functions.periods import WEEK_ANCHOR, calendar_week_bucket, day_bucket, month_bucket, week_bucket
from tokoflow.operators.ledger import delivery_expense, discount_expense, income_amount

# Period grains: output column name and bucket expression of the order time.
GRAINS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "day": ("date", day_bucket),
    "week": ("week", week_bucket),
    "calendar_week": ("week", calendar_week_bucket),
    "month": ("month", month_bucket),
}

MONEY = ["gmv", "outcome", "revenue", "gross_profit"]


def _sum_or_null(a: Column, b: Column) -> Column:
    """``a + b`` treating a NULL side as absent; NULL only if both are."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def measure_columns(fact: DataFrame) -> list[Column]:
    """Per-row contributions of a fact row (which must carry ``profit``)."""
    return [
        F.col("quantity").cast("long").alias("_units"),
        (R.gross_value(F.col("price"), F.col("quantity"))).alias("_gmv"),
        _sum_or_null(delivery_expense(), discount_expense()).alias("_outcome"),
        F.when(F.col("id").isNotNull(), income_amount()).alias("_revenue"),
        R.margin_value(F.col("price"), F.col("profit"), F.col("quantity")).alias("_gross"),
    ]


# Grain of the shared finance base: every period of every report can be
# derived from the order day and the seven-day week (which depends on the
# time of day before the anchor, so it is kept alongside the day).
BASE_KEYS = ["product_id", "branch_id", "day", "week"]
_FROM_BASE: dict[str, Callable[[], Column]] = {
    "day": lambda: F.col("day"),
    "week": lambda: F.col("week"),
    "calendar_week": lambda: calendar_week_bucket(F.col("day")),
    "month": lambda: month_bucket(F.col("day")),
}


def _part_sums() -> list[Column]:
    return [
        F.sum(F.col("quantity").cast("long")).alias("_units"),
        F.try_sum(R.gross_value(F.col("price"), F.col("quantity"))).alias("_gmv"),
        F.sum(_sum_or_null(delivery_expense(), discount_expense())).alias("_outcome"),
        F.sum(F.when(F.col("id").isNotNull(), income_amount())).alias("_revenue"),
    ]


def _with_margin(rows: DataFrame, product: DataFrame) -> DataFrame:
    """Rows with the current margin percent of their product, ``profit``."""
    return rows.join(product.select(F.col("id").alias("_pid"), "profit"), F.col("product_id") == F.col("_pid"), "left")


def finance_base(fact: DataFrame, product: DataFrame | None = None) -> DataFrame:
    """Finance sums per product, branch id, order day and week.

    Every finance report (total, by period, by branch) can be computed from
    this table instead of the fact, so a refresh that builds many reports
    scans the fact once. With ``product`` the current margins are applied here
    and products are summed up, which leaves far fewer rows; without, the
    margins are looked up when a report is cut.
    """
    rows, sums = fact, _part_sums()
    if product is not None:
        rows = _with_margin(fact, product)
        sums.append(F.sum(R.margin_value(F.col("price"), F.col("profit"), F.col("quantity"))).alias("_gross"))
    keys = BASE_KEYS[:2] if product is None else BASE_KEYS[1:2]
    return rows.groupBy(*keys, day_bucket("order_date").alias("day"), week_bucket("order_date").alias("week")).agg(*sums)


def finance_report(
    fact: DataFrame,
    product: DataFrame,
    branch: DataFrame | None = None,
    grain: str | None = None,
    by_branch: str | None = None,
    zero_fill: bool = False,
    with_units: bool = True,
    net_name: str | None = None,
    base: DataFrame | None = None,
    week_anchor: dt.date = WEEK_ANCHOR,
) -> DataFrame:
    """Finance measures over ``fact``, optionally per branch and/or period.

    ``by_branch``: ``"name"`` groups by the current branch name (namesakes
    merge; an unknown branch forms a NULL group), ``"id"`` groups by branch id
    and adds the name. ``grain``: ``day``, ``week``, ``calendar_week`` or
    ``month``. When a group key is NULL the ledger-side joins of the classic
    report cannot match it, so all its measures but ``unit_sold`` are NULL;
    by id only the ledger measures (outcome, revenue, net) are.

    ``base`` (from
    ``finance_base``) replaces ``fact`` when several reports share it.
    ``week_anchor`` is the Sunday weeks are counted from.
    """
    if by_branch not in (None, "name", "id"):
        raise ValueError(f"by_branch must be 'name' or 'id', not {by_branch!r}")
    if base is not None and grain == "week" and week_anchor != WEEK_ANCHOR:
        raise ValueError("a finance base holds weeks from the default anchor; compute this report from the fact")
    period: list[Column] = []
    period_names: list[str] = []
    if grain is not None:
        column, bucket = GRAINS[grain]
        if base is not None and grain == "calendar_week":
            expr = calendar_week_bucket(F.col("day"), week_anchor)
        elif base is not None:
            expr = _FROM_BASE[grain]()
        elif grain in ("week", "calendar_week"):
            expr = bucket(F.col("order_date"), week_anchor)
        else:
            expr = bucket(F.col("order_date"))
        period.append(expr.alias(column))
        period_names.append(column)
    if base is None:
        rows = _with_margin(fact, product)
    elif "_gross" in base.columns:
        rows = base
    else:
        # A product's gross profit is its margin times its summed list-price value.
        rows = _with_margin(base, product).withColumn("_gross", R.margin_value(F.col("_gmv"), F.col("profit"), F.lit(1)))

    keys: list[Column] = []
    key_names: list[str] = []
    if by_branch is not None:
        rows = rows.join(
            branch.select(F.col("id").alias("_bid"), F.col("name").alias("_branch_name")),
            F.col("branch_id") == F.col("_bid"),
            "left",
        )
        key = "name" if by_branch == "name" else "branch_id"
        keys.append(F.col("_branch_name" if key == "name" else "branch_id").alias(key))
        key_names.append(key)
    keys += period
    key_names += period_names

    measures = (
        [F.col(c) for c in ("_units", "_gmv", "_outcome", "_revenue", "_gross")]
        if base is not None else measure_columns(rows)
    )
    measured = rows.select(*keys, *measures, *([F.col("_branch_name")] if by_branch == "id" else []))
    aggs = [
        F.sum("_units").alias("unit_sold"),
        F.sum(F.col("_gmv").cast("decimal(28,0)")).try_cast("long").alias("gmv"),
        F.sum("_outcome").alias("outcome"),
        F.sum("_revenue").alias("revenue"),
        F.sum("_gross").alias("gross_profit"),
    ]
    if by_branch == "id":
        aggs.append(F.any_value("_branch_name").alias("name"))
    grouped = measured.groupBy(*key_names).agg(*aggs) if key_names else measured.agg(*aggs)

    sums = {m: F.col(m) for m in ("unit_sold", "gmv", "outcome", "revenue", "gross_profit")}
    # The classic report joins each measure to its group on the key, which
    # never matches a NULL key.
    if by_branch == "id":
        unmatched, blanked = F.col("branch_id").isNull(), ("outcome", "revenue")
    elif key_names:
        unmatched = F.lit(False)
        for k in key_names:
            unmatched = unmatched | F.col(k).isNull()
        blanked = ("gmv", "outcome", "revenue", "gross_profit")
    else:
        unmatched, blanked = F.lit(False), ()
    for m in blanked:
        sums[m] = F.when(~unmatched, sums[m])
    if zero_fill:
        for m in ("outcome", "revenue"):
            sums[m] = F.coalesce(sums[m], F.lit(0).cast("decimal(38,2)"))
    values = {
        "unit_sold": sums["unit_sold"],
        "gmv": sums["gmv"],
        "outcome": sums["outcome"].cast("double"),
        "revenue": sums["revenue"].cast("double"),
        "gross_profit": sums["gross_profit"].cast("double"),
        "net": (sums["gross_profit"] - sums["outcome"]).cast("double"),
    }

    net_name = net_name or ("nett_profit" if grain else "net_profit")
    if grain is None and by_branch is None:
        order = ["unit_sold", "outcome", "gmv", "revenue", "gross_profit", "net"]
    elif grain is None:
        order = ["outcome", "gmv", "revenue", "gross_profit", "net"]
    else:
        order = ["unit_sold", "gmv", "outcome", "revenue", "gross_profit", "net"]
    if not with_units and "unit_sold" in order:
        order.remove("unit_sold")
    lead = (["branch_id", "name"] if by_branch == "id" else key_names)
    return grouped.select(
        *lead, *[values[m].alias(net_name if m == "net" else m) for m in order]
    )
