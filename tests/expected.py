"""Ledger, finance and retention worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

from tests.compare import duck_rows, normalize
from tokoflow.plans import report_sql

ANCHOR = dt.date(2024, 12, 29)


def records(folder: str, sql: str) -> list[dict]:
    columns, rows = duck_rows(folder, sql)
    return [dict(zip(columns, row)) for row in rows]


def stored_facts(folder: str) -> list[dict]:
    return records(folder, "SELECT * FROM warehouse_sales")


def streamed_facts(folder: str) -> list[dict]:
    return records(folder, report_sql.BUILD_FACT_SALES_SQL)


def utc(time: dt.datetime | None) -> dt.datetime | None:
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time is not None and time.tzinfo else time


def week(time: dt.datetime) -> dt.date:
    days = int((time - dt.datetime.combine(ANCHOR, dt.time())) / dt.timedelta(days=1))
    return ANCHOR + dt.timedelta(days=7 * math.floor(days / 7))


PERIODS = {
    "date": lambda time: time.date(),
    "week": week,
    "calendar_week": lambda time: ANCHOR + dt.timedelta(days=7 * ((time.date() - ANCHOR).days // 7)),
    "month": lambda time: time.date().replace(day=1),
}


def times(*factors) -> Fraction | None:
    """The product, or None if a factor is missing."""
    return None if None in factors else Fraction(math.prod(map(int, factors)))


def joined(*parts) -> str | None:
    return None if None in parts else "".join(map(str, parts))


def movements(fact: dict) -> list[tuple[str, str | None, Fraction | None]]:
    """The ledger entries of a sale: type, description and amount."""
    found = []
    if fact["is_online_transaction"] is not None:
        text = joined("Penjualan ", fact["product_name"], " sejumlah ", fact["quantity"])
        online = fact["is_online_transaction"]
        found.append(("income", text, times(fact["price"], fact["quantity"]) if online else times(fact["amount"])))
    if fact["is_free_delivery_fee"] == "true":
        found.append(("outcome", "Pengeluaran untuk biaya ongkir", times(fact["delivery_fee"])))
    if fact["disc"] is not None:
        cut = times(fact["price"], fact["quantity"], fact["disc"])
        found.append(("outcome", joined("Pengeluaran diskon ", fact["disc_name"]), None if cut is None else cut / 100))
    return found


def ledger(facts: list[dict]) -> list[tuple]:
    return [
        (kind, fact["id"], fact["branch_id"], None, text, utc(fact["order_date"]), None if amount is None else float(amount))
        for fact in facts
        for kind, text, amount in movements(fact)
    ]


def finance(folder: str, facts: list[dict], period: str | None = None, branch: str | None = None, zero_fill: bool = False) -> list[dict]:
    """Finance measures per group; ``branch`` is ``name`` or ``branch_id``."""
    margins = {row["id"]: row["profit"] for row in records(folder, report_sql.PRODUCT_SNAPSHOT_SQL)}
    names = {row["id"]: row["name"] for row in records(folder, report_sql.BRANCH_SNAPSHOT_SQL)}
    terms = defaultdict(lambda: defaultdict(list))
    for fact in facts:
        time = utc(fact["order_date"])
        key = []
        if branch:
            key.append(names.get(fact["branch_id"]) if branch == "name" else fact["branch_id"])
        if period:
            key.append(None if time is None else PERIODS[period](time))
        group = terms[tuple(key)]
        group["unit_sold"].append(times(fact["quantity"]))
        group["gmv"].append(times(fact["quantity"], fact["price"]))
        group["gross_profit"].append(times(fact["quantity"], fact["price"], margins.get(fact["product_id"])))
        for kind, _, amount in movements(fact):
            if kind == "outcome" or fact["id"] is not None:
                group["outcome" if kind == "outcome" else "revenue"].append(amount)
    if not branch and not period:
        terms[()]
    rows = []
    for key, group in terms.items():

        def total(measure: str) -> Fraction | None:
            known = [term for term in group[measure] if term is not None]
            if None in key and measure != "unit_sold" and not (branch == "branch_id" and measure in ("gmv", "gross_profit")):
                known = []  # nothing is booked to a period or branch that isn't known
            if not known:
                return Fraction(0) if zero_fill and measure in ("outcome", "revenue") else None
            return sum(known)

        row = {measure: total(measure) for measure in ("unit_sold", "gmv", "outcome", "revenue", "gross_profit")}
        row["gross_profit"] = None if row["gross_profit"] is None else row["gross_profit"] / 100
        net = None if None in (row["gross_profit"], row["outcome"]) else row["gross_profit"] - row["outcome"]
        row["net_profit"] = row["nett_profit"] = net
        row = {name: None if value is None else int(value) if name in ("unit_sold", "gmv") else float(value) for name, value in row.items()}
        places = ([branch] if branch else []) + ([period.removeprefix("calendar_")] if period else [])
        row |= dict(zip(places, key))
        if branch == "branch_id":
            row["name"] = names.get(key[0])
        rows.append(row)
    return rows


def retention(facts: list[dict], by_branch: bool = False) -> list[dict]:
    """Per month (and branch), its buyers and how many of them buy in the next month."""
    buyers = defaultdict(set)
    for fact in facts:
        time = utc(fact["order_date"])
        buyers[fact["branch_id"] if by_branch else None, time and time.date().replace(day=1)].add(fact["customer_id"])
    rows = []
    for (branch, month), customers in buyers.items():
        following = month and (month + dt.timedelta(days=31)).replace(day=1)
        known = customers - {None}
        kept = known & buyers.get((branch, following), set()) if month else set()
        rate = 100.0 * len(kept) / len(known) if known else None
        rows.append(
            {"branch_id": branch, "bulan": month, "total_customers": len(known), "retained_customers": len(kept), "retention_rate_percent": rate}
        )
    return rows


def assert_rows(df, rows: list[dict] | list[tuple]) -> None:
    """The DataFrame's rows are ``rows`` in any order; dicts may hold more columns."""

    def plain(row) -> tuple:
        return tuple(value.date() if isinstance(value, dt.datetime) and name == "bulan" else value for name, value in zip(df.columns, row))

    want = [tuple(row[name] for name in df.columns) if isinstance(row, dict) else row for row in rows]
    assert normalize(map(plain, df.collect())) == normalize(want)
