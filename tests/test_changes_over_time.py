"""Period reports brought up to date, prices as of a time, and repairs; all rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import normalize
from tests.records import topic_frame
from tokoflow.operators.as_of import price_sales_as_of
from tokoflow.operators.facts import repaired_facts
from tokoflow.operators.finance import finance_report
from tokoflow.operators.sales import SALE_FIELDS
from tokoflow.plans import incremental, refresh
from tokoflow.plans.inputs import RetailSource
from tokoflow.schemas import FACT_COLUMNS
from tokoflow.sources.tables import ANALYTICS_LAYER, read_table
from tokoflow.sources.versions import PART

T0 = dt.datetime(2024, 9, 1)


def test_only_changed_periods_are_computed(spark, data_root, tmp_path):
    store, source = os.fspath(tmp_path), RetailSource(spark, os.path.join(data_root, "odd"))
    refresh.snapshot_dimensions(spark, source, store, names=["product"])
    table = refresh.stored_fact(spark, source, store)
    everything = incremental.refresh_changed_periods(spark, store)
    assert everything["daily_finance_performance"].count() == source.warehouse_sales().select(F.to_date("order_date")).distinct().count()

    one_day = F.coalesce(F.to_date("order_date") == F.lit(dt.date(2025, 1, 15)), F.lit(False))
    more = F.when(one_day, F.col("quantity") + 1).otherwise(F.col("quantity"))
    gone = F.coalesce(F.to_date("order_date") == F.lit(dt.date(2025, 2, 3)), F.lit(False))
    table.change(lambda base: (table.read(base, with_part=True).withColumn("quantity", more).filter(~gone), None))
    changed = incremental.refresh_changed_periods(spark, store)
    assert {row[0] for row in changed["daily_finance_performance"].collect()} == {dt.date(2025, 1, 15), dt.date(2025, 2, 3)}
    assert {row[0] for row in changed["monthly_finance_performance"].collect()} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}
    for name, grain in incremental.REPORTS.items():
        full = finance_report(table.read(), refresh.read_snapshot(spark, store, "product"), grain=grain)
        assert normalize(read_table(spark, store, ANALYTICS_LAYER, name).collect()) == normalize(full.collect())
    assert incremental.refresh_changed_periods(spark, store)["weekly_finance_performance"].isEmpty()


def test_prices_as_of_a_time(spark):
    def day(n):
        return T0 + dt.timedelta(days=n)

    dimensions = topic_frame(spark, [
        ("shop.public.product", {"id": 1, "product_name": "Tea", "price": 100}, 0, 0, day(1)),
        ("shop.public.product", {"id": 1, "product_name": "Tea", "price": 100}, 0, 1, day(2)),
        ("shop.public.product", {"id": 1, "product_name": "Tea", "price": 250}, 0, 2, day(3)),
        ("shop.public.promotions", {"id": 7, "event_name": "Old name", "disc": 10, "time": "2024-09-09"}, 0, 3, day(1)),
        ("shop.public.promotions", {"id": 7, "event_name": "New name", "disc": 50, "time": "2024-09-09"}, 0, 4, day(4)),
        ("shop.public.promotions", {"id": 8, "event_name": "Moved away", "disc": 5, "time": "2024-09-09"}, 0, 5, day(1)),
        ("shop.public.promotions", {"id": 8, "event_name": "Moved away", "disc": 5, "time": "2024-10-10"}, 0, 6, day(2)),
    ])
    sales = spark.createDataFrame([(i, 1, 2, day(8), day(n)) for i, n in enumerate([0, 1, 2, 3, 5])], "id long, product_id int, quantity int, order_date timestamp, sent timestamp")
    sales = sales.select(*[F.col(name) if name in sales.columns else F.lit(None).cast("string").alias(name) for name in SALE_FIELDS], "sent")
    found = price_sales_as_of(sales, dimensions, "sent", []).select("id", "price", "disc_name", "amount").collect()
    assert normalize(found) == normalize([
        (0, None, None, None), (1, 100, "Old name", 180), (1, 100, "Moved away", 190), (2, 100, "Old name", 180), (3, 250, "Old name", 450), (4, 250, "New name", 250),
    ])


def test_repair_keeps_what_changed_last(spark, data_root):
    fact = RetailSource(spark, os.path.join(data_root, "odd")).warehouse_sales().select(*FACT_COLUMNS)
    once = repaired_facts(fact)
    doubled = repaired_facts(once.unionByName(fact.filter("id IS NOT NULL")))
    assert normalize(doubled.collect()) == normalize(once.collect())
    ids = [{row[0] for row in frame.select("id").distinct().collect()} for frame in (fact, once)]
    assert ids[0] == ids[1]


def test_backfilled_sales_lie_in_their_part(spark, data_root, tmp_path):
    source = RetailSource(spark, os.path.join(data_root, "sf0.001"))
    added = refresh.backfill_missing_sales(spark, source, os.fspath(tmp_path))
    table = refresh.fact_table(spark, os.fspath(tmp_path))
    assert added.parts and table.read(added, with_part=True).filter(F.floor(F.col("id") / 1_000_000) != F.col(PART)).isEmpty()
    assert refresh.backfill_missing_sales(spark, source, os.fspath(tmp_path)).parts == {}
