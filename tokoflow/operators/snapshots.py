"""Current dimension tables from re-published topic records.

A dimension topic is read whole. Records are decoded, records without an id
are dropped, and for each id the record with the greatest (timestamp,
partition, offset) wins. The choice is one grouped aggregation with
``max_by`` (sort-based, as its ordering is a struct), which combines
map-side, so an id re-sent many times never gathers its records in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokoflow import schemas as S
from tokoflow.schemas import Payload
from tokoflow.sources.topics import POSITION, decode_topic

# Order of record versions: later timestamp, then partition, then offset.
VERSION_ORDER = ["timestamp", "partition", "offset"]


def latest_by_key(
    df: DataFrame,
    keys: list[str],
    values: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key: ``values`` of the row with the greatest ``order``.

    One ``max_by`` per column, all over the same ordering, so they pick the
    same record (equal orderings are copies of one record); a query that
    uses few columns lets Catalyst drop the other aggregates, so only the
    columns it uses are carried through the shuffle.
    """
    order = order or VERSION_ORDER
    values = values or [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    return df.groupBy(*keys).agg(*[F.max_by(v, ordering).alias(v) for v in values])


def decode_dimension(raw: DataFrame, topic: str, payload: Payload) -> DataFrame:
    """Decoded records of one topic, with their position columns."""
    return decode_topic(raw.filter(F.col("topic") == topic), payload, keep=POSITION)


def dimension_snapshot(raw: DataFrame, topic: str, payload: Payload, key: str = "id") -> DataFrame:
    """Latest decodable version of every id of one dimension topic."""
    records = decode_dimension(raw, topic, payload).filter(F.col(key).isNotNull())
    latest = latest_by_key(records, [key], values=[n for n in payload.names if n != key] + VERSION_ORDER)
    return latest.select(*payload.names)


def product_snapshot(dimension_topics: DataFrame) -> DataFrame:
    """Current product table (``id, product_name, ..., price, profit, ...``)."""
    return dimension_snapshot(dimension_topics, S.PRODUCT_TOPIC, S.PRODUCT)


def promotion_snapshot(dimension_topics: DataFrame) -> DataFrame:
    """Current promotion calendar; several promotions may share a day."""
    return dimension_snapshot(dimension_topics, S.PROMOTIONS_TOPIC, S.PROMOTIONS)


def branch_snapshot(dimension_topics: DataFrame) -> DataFrame:
    """Current branch table; names are kept exactly as sent."""
    return dimension_snapshot(dimension_topics, S.BRANCH_TOPIC, S.BRANCH)


def employee_snapshot(dimension_topics: DataFrame) -> DataFrame:
    """Current employee table; ``created_at`` stays text."""
    return dimension_snapshot(dimension_topics, S.EMPLOYEE_TOPIC, S.EMPLOYEE)


def customer_snapshot(customer_topic: DataFrame) -> DataFrame:
    """Current customer table."""
    return dimension_snapshot(customer_topic, S.CUSTOMERS_TOPIC, S.CUSTOMERS)


def code_table(dimension_topics: DataFrame, topic: str) -> DataFrame:
    """A current code table (``id, name``), e.g. the payment methods."""
    return dimension_snapshot(dimension_topics, topic, S.CODE)


def fact_employee(employees: DataFrame) -> DataFrame:
    """Active staff list: current employees whose ``active`` flag is true."""
    return employees.filter(F.col("active") == F.lit(True))


def promotion_day_conflicts(promotions: DataFrame) -> DataFrame:
    """Current promotions on days that carry more than one of them.

    Such a day multiplies every sale of that day in the fact. The count per
    day comes from a grouped aggregate joined back on the day (no window over
    a possibly large day group).
    """
    dated = promotions.filter(F.col("time").isNotNull())
    per_day = dated.groupBy("time").agg(F.count(F.lit(1)).alias("promotions"))
    busy = per_day.filter(F.col("promotions") >= 2)
    return dated.join(busy, "time").select("time", "id", "event_name", "disc", "promotions")


def dimension_version_counts(*topic_tables: DataFrame) -> DataFrame:
    """Per topic and id: distinct records sent, first and last send time.

    Covers every ``shop.public.*`` topic in the given record tables. Copies of
    one record (same partition and offset) count once: records are first
    reduced to one row per (topic, partition, offset), then counted per id.
    """
    id_only = Payload([("id", S.LONG, "plain")])
    frames = []
    for raw in topic_tables:
        shop = raw.filter(F.col("topic").startswith("shop.public."))
        frames.append(decode_topic(shop, id_only, keep=["topic", "partition", "offset", "timestamp"]))
    records = frames[0]
    for frame in frames[1:]:
        records = records.unionByName(frame)
    records = records.filter(F.col("id").isNotNull())
    distinct = records.groupBy("topic", "partition", "offset").agg(
        F.any_value("id").alias("id"), F.min("timestamp").alias("timestamp")
    )
    return distinct.groupBy("topic", "id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
    )


def price_periods(dimension_topics: DataFrame) -> DataFrame:
    """Price history of every product: one row per stretch of one price.

    A period starts at the product's first record and wherever the price
    differs from the record before (a missing price is a value of its own),
    so re-sent unchanged records start none. It ends where the next starts;
    the last one has no end. Of records sent at the same time only the last
    position counts.
    """
    records = decode_product(dimension_topics).filter(F.col("id").isNotNull())
    sent = latest_by_key(records, ["id", "timestamp"], values=["price"], order=["partition", "offset"])
    in_time = Window.partitionBy("id").orderBy("timestamp")
    compared = sent.select(
        "id", "timestamp", "price",
        F.lag("price").over(in_time).alias("previous_price"), F.row_number().over(in_time).alias("_n"),
    )
    starts = compared.filter((F.col("_n") == 1) | ~F.col("price").eqNullSafe(F.col("previous_price")))
    return starts.select(
        F.col("id").alias("product_id"), F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_time).alias("valid_to"), "price", "previous_price",
    )


# Decoders of the individual dimension topics: every record, decoded, with
# its position; damaged records give NULL fields.

def decode_product(raw: DataFrame) -> DataFrame:
    return decode_dimension(raw, S.PRODUCT_TOPIC, S.PRODUCT)


def decode_promotions(raw: DataFrame) -> DataFrame:
    return decode_dimension(raw, S.PROMOTIONS_TOPIC, S.PROMOTIONS)


def decode_branch(raw: DataFrame) -> DataFrame:
    return decode_dimension(raw, S.BRANCH_TOPIC, S.BRANCH)


def decode_customers(raw: DataFrame) -> DataFrame:
    return decode_dimension(raw, S.CUSTOMERS_TOPIC, S.CUSTOMERS)


def decode_employee(raw: DataFrame) -> DataFrame:
    return decode_dimension(raw, S.EMPLOYEE_TOPIC, S.EMPLOYEE)


def branch_staff_summary(employees: DataFrame, branches: DataFrame) -> DataFrame:
    """Active staff per branch id of the current employee table: head count,
    salary total and average, with the current branch name (NULL when the
    branch is unknown; employees without a branch form a NULL group)."""
    active = fact_employee(employees)
    per_branch = active.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("active_staff"),
        F.sum(F.col("salary").cast("long")).alias("total_salary"),
        F.avg("salary").alias("average_salary"),
    )
    names = branches.select(F.col("id").alias("_b"), F.col("name").alias("branch_name"))
    return per_branch.join(names, F.col("branch_id") == F.col("_b"), "left").select(
        "branch_id", "branch_name", "active_staff", "total_salary", "average_salary"
    )
