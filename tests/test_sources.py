"""Routing, CSV exports and database statements (made-up inputs)."""

import os

from pyspark.sql import types as T

from tests.records import topic_frame
from tokoflow.sources import jdbc
from tokoflow.sources.csv_exports import read_csv_exports, read_manifest
from tokoflow.sources.topics import route_messages


def test_route_messages_by_topic_and_marker(spark):
    raw = topic_frame(spark, [
        ("crm.public.territory", b'{"payload": {"territoryid": 1, "regionid": 2}}'),
        ("crm.public.territory", b'{"payload": {"TERRITORYID": 1}}'),   # marker is case-sensitive
        ("crm.public.region", b'{"payload": {"regionid": 2}}'),
        ("crm.public.region", None),
        ("crm.public.other", b'{"payload": {"regionid": 2}}'),
    ])
    routes = [("territory", "crm.public.territory", '"territoryid"'),
              ("region", "crm.public.region", '"regionid"'),
              ("any_region_id", "crm.public.territory", '"regionid"')]
    got = sorted((r.route, r.offset) for r in route_messages(raw, routes).collect())
    assert got == [("any_region_id", 0), ("region", 2), ("territory", 0)]


def test_csv_exports_skip_missing_and_empty_files(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([(1, "cash", 2.5), (2, "card", None)], "id int, name string, fee double") \
        .coalesce(1).write.csv(f"{base}/methods", header=True)
    spark.createDataFrame([], "id int").write.csv(f"{base}/empty", header=True)
    with open(f"{base}/manifest.txt", "w") as f:
        f.write("shop.public.payment_method,methods\nshop.public.schedule,empty\n"
                "shop.public.gone,missing\n\n# a comment line\n")
    assert read_manifest(spark, f"{base}/manifest.txt")[0] == ("shop.public.payment_method", "methods")
    loaded = read_csv_exports(spark, f"{base}/manifest.txt", base=base)
    assert list(loaded) == ["shop.public.payment_method"]
    df = loaded["shop.public.payment_method"]
    assert dict(df.dtypes) == {"id": "int", "name": "string", "fee": "double"}
    assert sorted(r.id for r in df.collect()) == [1, 2]


SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("score", T.FloatType()), T.StructField("at", T.TimestampType()),
])


def test_create_table_statement_keeps_types_and_key():
    sql = jdbc.create_table_sql(SCHEMA, "jdbc:derby:memory:x", "customers", keys=["id"])
    assert sql == ('CREATE TABLE customers ("id" BIGINT NOT NULL, "name" VARCHAR(32672), "score" REAL, '
                   '"at" TIMESTAMP, PRIMARY KEY ("id"))')
    pg = jdbc.create_table_sql(SCHEMA, "jdbc:postgresql://h/db", "customers")
    assert '"name" TEXT' in pg and "PRIMARY KEY" not in pg


def test_merge_statements():
    cols = ["id", "name", "score"]
    merge = jdbc.merge_sql("jdbc:derby:memory:x", "customers", "stage", cols, ["id"])
    assert merge == ('MERGE INTO customers t USING stage s ON t."id" = s."id" WHEN MATCHED THEN UPDATE SET '
                     '"name" = s."name", "score" = s."score" WHEN NOT MATCHED THEN INSERT ("id", "name", "score") '
                     'VALUES (s."id", s."name", s."score")')
    upsert = jdbc.merge_sql("jdbc:postgresql://h/db", "customers", "stage", cols, ["id"])
    assert upsert.endswith('ON CONFLICT ("id") DO UPDATE SET "name" = EXCLUDED."name", "score" = EXCLUDED."score"')


def test_manifest_paths_resolve_against_base(spark, tmp_path):
    path = os.path.join(str(tmp_path), "m.txt")
    with open(path, "w") as f:
        f.write("t,/abs/file.csv\n")
    assert read_manifest(spark, path) == [("t", "/abs/file.csv")]
