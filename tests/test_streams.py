"""Streams give the same result however records fall into micro-batches,
and a replayed micro-batch changes nothing."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import expected
from tests.compare import assert_same_rows, normalize
from tokoflow.operators.sales import decode_sales
from tokoflow.plans import report_sql
from tokoflow.plans.inputs import RetailSource
from tokoflow.plans.refresh import SNAPSHOT_SCHEMAS, read_snapshot, snapshot_dimensions
from tokoflow.schemas import FACT_SCHEMA, RECORD_SCHEMA
from tokoflow.sources.tables import read_stored
from tokoflow.sources.topics import read_topic_stream
from tokoflow.sources.versions import VersionedTable
from tokoflow.streaming import fact_stream

SLICES = 4


@pytest.fixture(scope="module")
def work(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="tokoflow-streams-")
    store = f"{folder}/store"
    snapshot_dimensions(spark, RetailSource(spark, root), store)
    raw = spark.read.parquet(f"{root}/sales_topic.parquet")
    micros = F.unix_micros("timestamp")
    lo, hi = raw.agg(F.min(micros), F.max(micros)).first()
    sliced = raw.withColumn("_slice", F.floor((micros - F.lit(lo)) / float(hi - lo + 1) * SLICES).cast("int"))
    sliced.repartition("_slice").write.partitionBy("_slice").parquet(f"{folder}/slices")
    files = []
    for k in range(SLICES):
        d = f"{folder}/slices/_slice={k}"
        if os.path.isdir(d):
            files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return root, folder, store, files


def _feed(files, inbox, first=0):
    os.makedirs(inbox, exist_ok=True)
    for n, f in enumerate(files, start=first):
        shutil.copy(f, os.path.join(inbox, f"slice-{n:05d}.parquet"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _forget(folder, name):
    """Delete a log entry with its checksum file, as a lost write would."""
    for f in (name, f".{name}.crc"):
        path = os.path.join(folder, f)
        if os.path.exists(path):
            os.remove(path)


def _last_commit(checkpoint):
    return max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())


def test_upsert_independent_of_batches_and_replay(spark, work):
    root, folder, store, files = work
    run = tempfile.mkdtemp(dir=folder)
    inbox, target, ckpt = f"{run}/inbox", f"{run}/fact", f"{run}/ckpt"

    def start():
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        return fact_stream.start_fact_upsert(
            stream, lambda: read_snapshot(spark, store, "product"), lambda: read_snapshot(spark, store, "promotions"),
            target, ckpt)

    _feed(files, inbox)
    _run(start())
    assert _last_commit(ckpt) == len(files) - 1
    before = normalize(fact_stream.read_fact(spark, target).collect())
    assert_same_rows(fact_stream.read_fact(spark, target), root, report_sql.STREAM_FACT_SALES_UPSERT_SQL)

    # Lose the last commit: the restart replays that batch, which must be a no-op.
    _forget(f"{ckpt}/commits", str(_last_commit(ckpt)))
    _run(start())
    after = normalize(fact_stream.read_fact(spark, target).collect())
    assert after == before


def test_append_restart_keeps_each_row_once(spark, work):
    root, folder, store, files = work
    run = tempfile.mkdtemp(dir=folder)
    inbox, target, ckpt = f"{run}/inbox", f"{run}/fact", f"{run}/ckpt"

    def start():
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        return fact_stream.start_fact_append(
            stream, read_snapshot(spark, store, "product"), read_snapshot(spark, store, "promotions"), target, ckpt)

    half = len(files) // 2
    _feed(files[:half], inbox)
    _run(start())
    last = _last_commit(ckpt)
    # Files of the last batch were written, but neither commit nor sink log recorded it.
    _forget(f"{ckpt}/commits", str(last))
    _forget(f"{target}/_spark_metadata", str(last))
    _feed(files[half:], inbox, first=half)
    _run(start())
    assert_same_rows(spark.read.parquet(target), root, report_sql.BUILD_FACT_SALES_SQL)


def test_refreshing_lookups_stream_equals_batch_build(spark, data_root):
    from tokoflow.plans import streams

    root = os.path.join(data_root, "odd")
    assert_same_rows(streams.stream_dimension_refresh(spark, root), root, report_sql.BUILD_FACT_SALES_SQL)


BOUNDED_PAIRS_SQL = """
WITH t AS (SELECT "timestamp" AS ts, json_extract(decode(value, 'replace'), '$.payload') AS p
           FROM dimension_topics WHERE topic = 'crm.public.territory'
             AND contains(decode(value, 'replace'), '"territoryid"')),
     r AS (SELECT "timestamp" AS ts, json_extract(decode(value, 'replace'), '$.payload') AS p
           FROM dimension_topics WHERE topic = 'crm.public.region'
             AND contains(decode(value, 'replace'), '"regionid"'))
SELECT TRY_CAST(t.p ->> 'territoryid' AS INTEGER) AS territoryid, t.p ->> 'territorydescription' AS territorydescription,
       TRY_CAST(t.p ->> 'regionid' AS INTEGER) AS regionid, r.p ->> 'regiondescription' AS regiondescription
FROM t JOIN r ON TRY_CAST(t.p ->> 'regionid' AS INTEGER) = TRY_CAST(r.p ->> 'regionid' AS INTEGER)
WHERE t.ts BETWEEN r.ts - INTERVAL 90 DAY AND r.ts + INTERVAL 90 DAY
  AND json_type(t.p -> 'regionid') IN ('BIGINT', 'UBIGINT') AND json_type(r.p -> 'regionid') IN ('BIGINT', 'UBIGINT')
"""


def test_bounded_join_keeps_pairs_within_the_time_bound(spark, data_root):
    from tokoflow.plans import streams

    root = os.path.join(data_root, "sf0.01")
    assert_same_rows(streams.territory_region_stream_join_bounded(spark, root), root, BOUNDED_PAIRS_SQL)


def test_running_totals_over_many_batches(spark, work):
    from tokoflow.streaming import aggregates

    root, folder, store, files = work
    run = tempfile.mkdtemp(dir=folder)
    inbox = f"{run}/inbox"
    _feed(files, inbox)
    product = read_snapshot(spark, store, "product")

    def fact():
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        return fact_stream.fact_stream(stream, product, read_snapshot(spark, store, "promotions"))

    _run(aggregates.start_keyed_totals(aggregates.product_totals(fact()), ["product_id"], f"{run}/products", f"{run}/ckpt1"))
    assert _last_commit(f"{run}/ckpt1") == len(files) - 1
    assert_same_rows(aggregates.name_products(read_stored(spark, f"{run}/products"), product), root, report_sql.STREAM_PRODUCT_TOTALS_SQL)

    _run(aggregates.start_complete_totals(
        aggregates.finance_totals(fact(), product), f"{run}/finance", f"{run}/ckpt2"))
    expected.assert_rows(read_stored(spark, f"{run}/finance"), expected.finance(root, expected.streamed_facts(root)))

    _run(aggregates.start_complete_totals(
        aggregates.finance_totals(fact(), product, read_snapshot(spark, store, "branch")),
        f"{run}/branch_finance", f"{run}/ckpt3"))
    expected.assert_rows(read_stored(spark, f"{run}/branch_finance"), expected.finance(root, expected.streamed_facts(root), branch="name"))


def test_refreshed_snapshot_prices_later_batches(spark, tmp_path):
    # Made-up product, promotion and sale records for the test.
    import datetime as dt

    from tests.records import topic_frame
    from tokoflow.plans.refresh import snapshot_dimensions as store_snapshots

    root, inbox, store = str(tmp_path / "in"), str(tmp_path / "inbox"), str(tmp_path / "store")
    dims = f"{root}/dimension_topics.parquet"
    t0 = dt.datetime(2024, 9, 1)
    topic_frame(spark, [
        ("shop.public.product", {"id": 1, "product_name": "Tea", "price": 100}, 0, 0, t0),
        ("shop.public.promotions", {"id": 1, "event_name": "P", "disc": 10, "time": "2030-01-01"}, 0, 1, t0),
    ]).write.mode("append").parquet(dims)

    def sale(i, when):
        return ("shop.public.sales", {"id": i, "product_id": 1, "branch_id": 1, "quantity": 2,
                                      "order_date": "2024-09-02 10:00:00", "order_status": 2,
                                      "payment_status": 2}, 0, i, when)

    topic_frame(spark, [sale(1, t0)]).coalesce(1).write.parquet(f"{tmp_path}/a")
    topic_frame(spark, [sale(2, t0 + dt.timedelta(days=2))]).coalesce(1).write.parquet(f"{tmp_path}/b")
    source = RetailSource(spark, root)

    def start():
        refresher = fact_stream.SnapshotRefresher(
            lambda: store_snapshots(spark, source, store, names=["product", "promotions"]), max_age=0.0)
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        return fact_stream.start_fact_append_refreshing(
            stream, lambda: read_snapshot(spark, store, "product"), lambda: read_snapshot(spark, store, "promotions"),
            f"{tmp_path}/fact", f"{tmp_path}/ckpt", before_batch=refresher)

    _feed([os.path.join(f"{tmp_path}/a", f) for f in os.listdir(f"{tmp_path}/a") if f.endswith(".parquet")], inbox)
    _run(start())
    topic_frame(spark, [
        ("shop.public.product", {"id": 1, "product_name": "Tea", "price": 250}, 0, 2, t0 + dt.timedelta(days=1)),
    ]).write.mode("append").parquet(dims)
    _feed([os.path.join(f"{tmp_path}/b", f) for f in os.listdir(f"{tmp_path}/b") if f.endswith(".parquet")],
          inbox, first=1)
    _run(start())
    got = sorted((r.id, r.price, r.amount) for r in read_stored(spark, f"{tmp_path}/fact").collect())
    assert got == [(1, 100, 200), (2, 250, 500)]


def test_territory_join_over_many_batches(spark, data_root, tmp_path):
    from tokoflow.streaming import territory

    root = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{root}/dimension_topics.parquet")
    micros = F.unix_micros("timestamp")
    lo, hi = raw.agg(F.min(micros), F.max(micros)).first()
    sliced = raw.withColumn("_slice", F.floor((micros - F.lit(lo)) / float(hi - lo + 1) * 3).cast("int"))
    sliced.repartition("_slice").write.partitionBy("_slice").parquet(f"{tmp_path}/slices")
    files = []
    for k in range(3):
        d = f"{tmp_path}/slices/_slice={k}"
        if os.path.isdir(d):
            files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    inbox = f"{tmp_path}/inbox"
    _feed(files, inbox)

    def stream():
        return read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})

    joined = territory.territory_region_join(territory.territories(stream()), territory.regions(stream()))
    _run(territory.start_join_to_files(joined, f"{tmp_path}/pairs", f"{tmp_path}/ckpt"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/pairs"), root, report_sql.TERRITORY_REGION_STREAM_JOIN_SQL)


def test_streams_over_an_empty_topic(spark, data_root, tmp_path):
    from tokoflow.plans import streams
    from tokoflow.schemas import RECORD_SCHEMA

    root = str(tmp_path / "empty")
    src = os.path.join(data_root, "sf0.001")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{root}/sales_topic.parquet")
    spark.read.parquet(f"{src}/dimension_topics.parquet").write.parquet(f"{root}/dimension_topics.parquet")
    for name in ["stream_fact_sales_append", "stream_fact_sales_upsert", "stream_dimension_refresh",
                 "stream_ledger", "stream_product_totals", "stream_branch_totals", "stream_branch_finance",
                 "stream_daily_finance"]:
        assert getattr(streams, name)(spark, root).count() == 0, name
    total = streams.stream_finance_total(spark, root).collect()
    assert [tuple(r) for r in total] == [(None, None, None, None, None, None)]


def test_finance_base_stream_over_batches_and_replay(spark, work):
    from tokoflow.operators import finance
    from tokoflow.streaming import aggregates

    root, folder, store, files = work
    run = tempfile.mkdtemp(dir=folder)
    inbox, base, ckpt = f"{run}/inbox", f"{run}/base", f"{run}/ckpt"
    _feed(files, inbox)
    product = read_snapshot(spark, store, "product")

    def start():
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        fact = fact_stream.fact_stream(stream, product, read_snapshot(spark, store, "promotions"))
        return aggregates.start_finance_base_stream(fact, base, ckpt)

    def daily():
        stored = read_stored(spark, base)
        return finance.finance_report(stored, product, grain="day", base=stored)

    _run(start())
    assert _last_commit(ckpt) == len(files) - 1
    expected.assert_rows(daily(), expected.finance(root, expected.streamed_facts(root), period="date"))
    before = normalize(read_stored(spark, base).collect())
    _forget(f"{ckpt}/commits", str(_last_commit(ckpt)))
    _run(start())
    assert normalize(read_stored(spark, base).collect()) == before


def test_snapshot_stream_over_batches_equals_batch_snapshot(spark, data_root, tmp_path):
    from tokoflow import schemas as S
    from tokoflow.plans import reports
    from tokoflow.streaming.snapshots import start_snapshot_stream

    root = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{root}/dimension_topics.parquet")
    micros = F.unix_micros("timestamp")
    lo, hi = raw.agg(F.min(micros), F.max(micros)).first()
    sliced = raw.withColumn("_slice", F.floor((micros - F.lit(lo)) / float(hi - lo + 1) * 3).cast("int"))
    sliced.repartition("_slice").write.partitionBy("_slice").parquet(f"{tmp_path}/slices")
    files = []
    for k in range(3):
        d = f"{tmp_path}/slices/_slice={k}"
        if os.path.isdir(d):
            files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    inbox = f"{tmp_path}/inbox"
    _feed(files, inbox)
    for topic, payload, query in [(S.PRODUCT_TOPIC, S.PRODUCT, reports.product_snapshot),
                                  (S.PROMOTIONS_TOPIC, S.PROMOTIONS, reports.promotion_snapshot)]:
        name = payload.names[1]
        stream = read_topic_stream(spark, inbox, options={"maxFilesPerTrigger": "1"})
        _run(start_snapshot_stream(stream, topic, payload, f"{tmp_path}/{name}", f"{tmp_path}/ckpt-{name}"))
        assert _last_commit(f"{tmp_path}/ckpt-{name}") == len(files) - 1
        assert normalize(read_stored(spark, f"{tmp_path}/{name}").collect()) == normalize(
            query(spark, root).collect())


def test_fact_streams_with_no_dimension_rows(spark, tmp_path):
    from tokoflow.plans import streams
    from tokoflow.schemas import RECORD_SCHEMA

    root = str(tmp_path / "bare")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{root}/sales_topic.parquet")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{root}/dimension_topics.parquet")
    for name in ["stream_dimension_refresh", "stream_fact_sales_upsert", "stream_fact_sales_append"]:
        assert getattr(streams, name)(spark, root).count() == 0, name


def test_a_merge_shares_a_large_part_out_among_tasks(spark, tmp_path):
    given = {
        "id": "id", "product_id": "id % 7", "branch_id": "1", "quantity": "1", "order_status": "2", "payment_status": "2",
        "partition": "0", "offset": "id", "timestamp": "timestamp_seconds(id)", "created_at": "timestamp_seconds(hash(id))", "customer_id": "hash(id)",
    }
    layout = decode_sales(spark.createDataFrame([], RECORD_SCHEMA)).dtypes
    records = spark.range(200_000).selectExpr(*[f"CAST({given.get(name, 'NULL')} AS {kind}) AS `{name}`" for name, kind in layout])
    product, promotions = (spark.createDataFrame([], SNAPSHOT_SCHEMAS[name]) for name in ("product", "promotions"))
    table = VersionedTable(spark, f"{tmp_path}/fact", FACT_SCHEMA)
    for _ in range(2):  # into the empty table, and over the stored rows
        version = fact_stream.merge_sales(table, records, product, promotions)
        assert list(version.parts) == [0] and table.data_files() > 1
        assert table.read().select("id").distinct().count() == table.read().count() == 200_000
