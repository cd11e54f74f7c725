"""Decoding and snapshot rules on made-up records, including damaged ones."""

import datetime as dt

from tests.records import topic_frame
from tokoflow.operators import snapshots
from tokoflow.operators.sales import (
    decode_sales, latest_sale_versions, quarantine_bad_sales_messages, sales_message_quality,
)

SALES = "shop.public.sales"


def test_ill_typed_fields_are_null_alone(spark):
    payload = {"id": 5, "product_id": 2.0, "customer_id": 27558.0, "branch_id": 3, "quantity": "3.0",
               "order_date": "2024-09-01 18:12:17.559451", "order_status": 2, "payment_status": 2.0,
               "is_online_transaction": "True", "is_free_delivery_fee": True, "delivery_fee": 0}
    r = decode_sales(topic_frame(spark, [(SALES, payload)])).first()
    assert r.id == 5 and r.branch_id == 3
    assert r.product_id is None and r.customer_id is None and r.quantity is None
    assert r.is_online_transaction is None
    assert r.is_free_delivery_fee == "true"
    assert r.order_status == 2.0 and r.payment_status == 2.0
    assert r.order_date == dt.datetime(2024, 9, 1, 18, 12, 17, 559451)


def test_free_delivery_text_kept_as_sent(spark):
    rows = [(SALES, {"id": i, "is_free_delivery_fee": v}) for i, v in enumerate(["TRUE", "yes", False])]
    got = sorted((r.id, r.is_free_delivery_fee) for r in decode_sales(topic_frame(spark, rows)).collect())
    assert got == [(0, "TRUE"), (1, "yes"), (2, "false")]


def test_damaged_values_give_all_null_rows(spark):
    # Deliberately corrupted message values, made up for the test.
    raw = topic_frame(spark, [(SALES, None), (SALES, b"not json"), (SALES, b'{"payload": {"id": 1'),
                              (SALES, b'{"schema": {}}'), (SALES, b"[1, 2]")])
    decoded = decode_sales(raw).collect()
    assert len(decoded) == 5
    assert all(r.id is None and r.order_date is None for r in decoded)


def test_quarantine_reasons(spark):
    # Deliberately corrupted message values, made up for the test.
    raw = topic_frame(spark, [
        (SALES, None), (SALES, b"not json"), (SALES, b'{"payload": null}'),
        (SALES, {"id": 1, "product_id": 1, "branch_id": 1, "quantity": 1}),
        (SALES, {"id": 2, "product_id": 1, "branch_id": 1, "quantity": 1, "order_date": "2024-09-01 10:00:00"}),
    ])
    reasons = sorted(r.reason for r in quarantine_bad_sales_messages(raw).collect())
    assert reasons == ["missing_field", "no_payload", "not_json", "null_value"]


def test_quality_counts_add_up(spark):
    # Deliberately corrupted message values, made up for the test.
    raw = topic_frame(spark, [
        (SALES, None, 0, 0), (SALES, b"x", 0, 1), (SALES, {"id": None}, 0, 2),
        (SALES, {"id": 7}, 0, 3), (SALES, {"id": 7}, 0, 3), (SALES, {"id": 7}, 1, 0),
    ])
    q = {r.partition: r for r in sales_message_quality(raw).collect()}
    p0 = q[0]
    assert (p0.records, p0.distinct_records, p0.null_values, p0.unreadable, p0.null_ids, p0.decoded) == (5, 4, 1, 1, 1, 2)
    assert p0.distinct_sales == 1 and p0.first_offset == 0 and p0.last_offset == 3
    assert q[1].records == 1


def test_latest_version_and_distinct_record_count(spark):
    t0 = dt.datetime(2024, 9, 1)
    raw = topic_frame(spark, [
        (SALES, {"id": 1, "order_status": 1}, 0, 10, t0),
        (SALES, {"id": 1, "order_status": 2}, 1, 3, t0 + dt.timedelta(hours=1)),
        (SALES, {"id": 1, "order_status": 2}, 1, 3, t0 + dt.timedelta(hours=1)),  # re-read copy
        (SALES, {"id": 1, "order_status": 2}, 0, 11, t0 + dt.timedelta(hours=1)),  # producer retry
    ])
    r = latest_sale_versions(decode_sales(raw)).first()
    assert r.versions == 3
    assert (r.partition, r.offset) == (1, 3)


def test_snapshot_keeps_latest_decodable_version(spark):
    t0 = dt.datetime(2024, 9, 1)
    raw = topic_frame(spark, [
        ("shop.public.product", {"id": 12, "product_name": "Tea ", "price": 100}, 0, 0, t0),
        ("shop.public.product", {"id": 12, "product_name": "Tea ", "price": 125000.0}, 0, 1, t0 + dt.timedelta(days=1)),
        ("shop.public.product", {"id": 12.0, "product_name": "ignored"}, 0, 2, t0 + dt.timedelta(days=2)),
        ("shop.public.branch", {"id": 12, "name": "not a product"}, 0, 3, t0 + dt.timedelta(days=3)),
    ])
    rows = snapshots.product_snapshot(raw).collect()
    assert len(rows) == 1
    assert rows[0].product_name == "Tea " and rows[0].price is None


def test_promotion_day_conflicts(spark):
    raw = topic_frame(spark, [
        ("shop.public.promotions", {"id": 1, "event_name": "A", "disc": 5, "time": "2025-01-01"}),
        ("shop.public.promotions", {"id": 2, "event_name": "B", "disc": None, "time": "2025-01-01"}),
        ("shop.public.promotions", {"id": 3, "event_name": "C", "disc": 0, "time": "2025-01-02"}),
        ("shop.public.promotions", {"id": 4, "event_name": "D", "disc": 1, "time": None}),
    ])
    got = sorted((r.id, r.promotions) for r in snapshots.promotion_day_conflicts(
        snapshots.promotion_snapshot(raw)).collect())
    assert got == [(1, 2), (2, 2)]
