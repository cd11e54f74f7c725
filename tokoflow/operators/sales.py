"""Sales topic records: decoding, completion and per-sale history.

Every per-sale question (latest version, first arrival, reversal) is a
grouped aggregate on the sale id with ``max_by``/``min_by`` over the record
order (timestamp, partition, offset). These combine map-side, so a sale id
that appears in a huge number of records never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoflow import schemas as S
from tokoflow.functions.sales import REJECTED, is_completed
from tokoflow.operators.snapshots import VERSION_ORDER
from tokoflow.sources.topics import POSITION, decode_topic, envelope, parse_once, payload_exprs, value_text

SALE_FIELDS = S.SALES.names

# Fields a sale needs before it can become a fact row.
REQUIRED_SALE_FIELDS = ["id", "product_id", "branch_id", "quantity", "order_date"]


def _order() -> Column:
    return F.struct(*VERSION_ORDER)


def decode_sales(sales_topic: DataFrame) -> DataFrame:
    """Every sales record as ``partition, offset, timestamp`` + 15 sale fields."""
    return decode_topic(sales_topic, S.SALES, keep=POSITION)


def completed_sales(decoded: DataFrame) -> DataFrame:
    """Decoded records whose order is done, paid, and delivered or unshipped."""
    return decoded.filter(is_completed()).select(*SALE_FIELDS)


def latest_sale_versions(decoded: DataFrame) -> DataFrame:
    """Latest record of every sale id, with the number of distinct records.

    Two aggregations: copies of one record (same partition and offset) are
    first reduced to one row, then each id keeps its latest record and
    counts what is left. Both combine map-side, so a heavily repeated id is
    never gathered in one task; the alternatives either parse every value
    twice (a separate count joined back) or shuffle an id's records whole.
    """
    records = decoded.filter(F.col("id").isNotNull())
    fields = [c for c in SALE_FIELDS if c != "id"]
    distinct = records.groupBy("id", "partition", "offset").agg(
        F.any_value(F.struct(*fields, "timestamp")).alias("_r")
    ).select("id", "partition", "offset", "_r.*")
    latest = distinct.groupBy("id").agg(
        F.max_by(F.struct(*fields, *VERSION_ORDER), _order()).alias("_l"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select("id", *[F.col("_l").getField(c).alias(c) for c in fields + POSITION], "versions")


def late_sales_by_day(decoded: DataFrame) -> DataFrame:
    """Per order day: sales, sales that first arrived after the day ended,
    and the longest arrival delay in days."""
    first = (
        decoded.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct("order_date", "timestamp"), _order()).alias("_f"))
        .select(
            F.to_date("_f.order_date").alias("order_day"),
            F.to_date("_f.timestamp").alias("arrival_day"),
        )
        .filter(F.col("order_day").isNotNull())
    )
    delay = F.datediff("arrival_day", "order_day")
    return first.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(delay > 0, True)).alias("late_sales"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def reversal_candidates(decoded: DataFrame) -> DataFrame:
    """Narrow rows of the records that matter for reversals: completed or
    payment-rejected records with an id, with their position."""
    done = is_completed()
    return decoded.filter(F.col("id").isNotNull() & (done | (F.col("payment_status") == REJECTED))).select(
        "id", _order().alias("_pos"), done.alias("_done"), "branch_id", "customer_id"
    )


def reversed_completed_sales(
    decoded: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Sales sent as completed and later sent with the payment rejected.

    First the earliest completed record per id (one aggregation); then the
    payment-rejected records after it are matched by id and the earliest one
    is kept (a join and a second aggregation). Both passes read the narrow
    candidate rows; ``stage`` (for example ``DataFrame.checkpoint``) stores
    them once so the topic is not decoded twice.
    """
    candidates = reversal_candidates(decoded)
    if stage is not None:
        candidates = stage(candidates)
    first_done = candidates.filter(F.col("_done")).groupBy("id").agg(F.min("_pos").alias("_first_done"))
    rejected = candidates.filter(~F.col("_done"))
    after = rejected.join(first_done, "id").filter(F.col("_pos") > F.col("_first_done"))
    return after.groupBy("id").agg(
        F.min_by(F.struct("branch_id", "customer_id", "_pos"), F.col("_pos")).alias("_r"),
        F.any_value("_first_done").alias("_first_done"),
    ).select(
        "id",
        F.col("_r.branch_id").alias("branch_id"),
        F.col("_r.customer_id").alias("customer_id"),
        F.col("_first_done.timestamp").alias("completed_at"),
        F.col("_r._pos.timestamp").alias("rejected_at"),
    )


def order_status_daily_funnel(decoded: DataFrame) -> DataFrame:
    """Per order day, how many sales now stand completed, rejected or open,
    judged by each sale's latest record."""
    latest = (
        decoded.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct("order_date", "order_status", "payment_status", "shipping_status"),
                _order(),
            ).alias("_l")
        )
        .select("_l.*")
        .filter(F.col("order_date").isNotNull())
    )
    done = is_completed()
    rejected = ~done & F.coalesce(
        (F.col("payment_status") == REJECTED) | (F.col("shipping_status") == REJECTED), F.lit(False)
    )
    return latest.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(done, True)).alias("completed"),
        F.count(F.when(rejected, True)).alias("rejected"),
        F.count(F.when(~done & ~rejected, True)).alias("open"),
    )


def quarantine_bad_sales_messages(sales_topic: DataFrame) -> DataFrame:
    """Records that can't become sales, each with the first failing reason.

    Reasons, in order: ``null_value``, ``not_json`` (not a JSON object),
    ``no_payload``, ``missing_field`` (id, product, branch, quantity or order
    date absent after decoding). Valid records are not returned. The value is
    parsed once per record.
    """
    text = value_text()
    parsed = parse_once(sales_topic, [
        F.col("key"), F.col("partition"), F.col("offset"), F.col("timestamp"),
        text.alias("_text"), envelope(S.SALES).alias("_env"),
    ])
    decoded = parsed.selectExpr(
        "key", "`partition`", "`offset`", "`timestamp`", "_text",
        "_env.payload IS NULL AS _no_payload",
        "_env IS NULL AS _not_object",
        *payload_exprs(S.SALES),
    )
    missing = F.lit(False)
    for name in REQUIRED_SALE_FIELDS:
        missing = missing | F.col(name).isNull()
    reason = (
        F.when(F.col("_text").isNull(), "null_value")
        .when(F.col("_not_object"), "not_json")
        .when(F.col("_no_payload"), "no_payload")
        .when(missing, "missing_field")
    )
    return decoded.select(
        "key", "partition", "offset", "timestamp", F.col("_text").alias("value"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def valid_records(decoded: DataFrame) -> DataFrame:
    """The complement of the quarantine: decoded records that can become
    sales (every required field present)."""
    ok = F.lit(True)
    for name in REQUIRED_SALE_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return decoded.filter(ok)


def sales_message_quality(sales_topic: DataFrame) -> DataFrame:
    """Per topic partition: records, repeats and each kind of damage.

    Copies of a record are identical, so records are first reduced to one
    row per (topic, partition, offset) with a copy count; the partition
    summary then sums those rows.
    """
    text = value_text()
    payload = envelope(S.SALES).getField("payload")
    flags = sales_topic.select(
        "topic",
        "partition",
        "offset",
        text.isNull().alias("_null"),
        (text.isNotNull() & payload.isNull()).alias("_unreadable"),
        payload.getField("id").alias("_id"),
    )
    flags = flags.withColumn("_null_id", ~F.col("_null") & ~F.col("_unreadable") & F.col("_id").isNull())
    flags = flags.withColumn("_decoded", F.col("_id").isNotNull() & ~F.col("_unreadable"))
    # Copies are identical, so max() of a flag is the record's flag; fixed-width
    # buffers keep this a hash aggregation.
    per_record = flags.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.max(c).alias(c) for c in ("_null", "_unreadable", "_null_id", "_decoded", "_id")],
    )

    def copies_if(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0))

    return per_record.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        copies_if("_null").alias("null_values"),
        copies_if("_unreadable").alias("unreadable"),
        copies_if("_null_id").alias("null_ids"),
        copies_if("_decoded").alias("decoded"),
        F.count_distinct(F.when(F.col("_decoded"), F.col("_id"))).alias("distinct_sales"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
