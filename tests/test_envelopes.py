"""Publishing then decoding a table returns the table (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from tokoflow.operators.snapshots import dimension_snapshot
from tokoflow.schemas import PRODUCT, PRODUCT_TOPIC
from tokoflow.sources.envelopes import to_envelopes


def test_product_round_trip(spark):
    rows = [
        (1, "Kopi Susu ", "Beverages", "Coffee", 125000, 20, 5, dt.datetime(2023, 1, 2, 3, 4, 5), None),
        (2, "Café \"crème\" \\ long" * 20, None, None, None, None, None, None,
         dt.datetime(2024, 5, 6, 7, 8, 9, 123456)),
        (3, None, "", "x", 9_000_000_000, -1, 0, dt.datetime(1999, 12, 31, 23, 59, 59), None),
    ]
    table = spark.createDataFrame(rows, PRODUCT.output_schema())
    records = to_envelopes(table, name="product")
    keys = sorted(r.key for r in records.collect())
    assert keys == ["1", "2", "3"]
    raw = records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(PRODUCT_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamptype"),
    )
    back = dimension_snapshot(raw, PRODUCT_TOPIC, PRODUCT)
    assert sorted(back.collect()) == sorted(table.collect())


def test_table_without_id_gets_unknown_key(spark):
    df = spark.createDataFrame([("a", 1.5), ("b", float("nan"))], "name string, score double")
    recs = to_envelopes(df).collect()
    assert {r.key for r in recs} == {"unknown"}
    assert any('"score":null' in r.value for r in recs)
    assert '"type": "float"' in recs[0].value
