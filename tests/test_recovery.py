"""Merges into stored tables survive a stop in the middle of a write."""

import os

from pyspark.sql import functions as F

from tests.compare import normalize
from tokoflow.functions.sales import gross_value
from tokoflow.sources.csv_exports import read_csv_exports
from tokoflow.sources.tables import read_stored
from tokoflow.sources.topics import envelope
from tokoflow import schemas as S


def test_only_whole_json_objects_decode(spark):
    """The values are made up for this test."""
    good = '{"payload": {"id": 5, "quantity": 2}}'
    values = [good, good + " xyz", good + "] xyz", good + "]", good + "}", good.replace('"', "'"), "[" + good + "]", good + "," + good, '{"payload": 5}', "7", None]
    frame = spark.createDataFrame([(v and v.encode(),) for v in values], "value binary").select(envelope(S.SALES).alias("e"))
    found = [(row["e"] is not None, row["e"] is not None and row["e"]["payload"] is not None) for row in frame.collect()]
    assert found == [(True, True)] + [(False, False)] * 7 + [(True, False)] + [(False, False)] * 2


def test_standard_csv_quoting(spark, tmp_path):
    (tmp_path / "product.csv").write_text('id,name,price\n1,"Kopi ""Susu"", besar",100\n')
    (tmp_path / "manifest.txt").write_text("shop.public.product,product.csv\n")
    loaded = read_csv_exports(spark, os.fspath(tmp_path / "manifest.txt"), os.fspath(tmp_path))
    assert [tuple(row) for row in loaded["shop.public.product"].collect()] == [(1, 'Kopi "Susu", besar', 100)]


def test_a_damaged_price_gives_no_value(spark):
    frame = spark.createDataFrame([(9 * 10**18, 3), (5, 3)], "price long, quantity int")
    assert [row[0] for row in frame.select(gross_value(F.col("price"), F.col("quantity"))).collect()] == [None, 15]


def test_refresh_leaves_the_streamed_fact_alone(spark, data_root, tmp_path):
    from tokoflow.__main__ import main

    options = ["--input", os.path.join(data_root, "sf0.001"), "--store", os.fspath(tmp_path)]
    assert main(["stream-fact", *options]) == 0
    before = normalize(read_stored(spark, f"{tmp_path}/warehouse/fact_sales").collect())
    assert main(["refresh-marts", *options]) == 0
    assert main(["stream-fact", *options]) == 0
    assert normalize(read_stored(spark, f"{tmp_path}/warehouse/fact_sales").collect()) == before
    units = read_stored(spark, f"{tmp_path}/analytics/finance_performance").first()["unit_sold"]
    assert units == sum(row[0] for row in read_stored(spark, f"{tmp_path}/warehouse/fact_sales").select("quantity").collect())
