"""Jobs that write: the mart refresh stores every output exactly as the
standalone queries compute it; snapshots and fact jobs store their tables."""

import os
import tempfile

import pytest

from tests.compare import normalize
from tokoflow.plans import jobs, refresh, reports
from tokoflow.plans.inputs import RetailSource
from tokoflow.sources.tables import DIMENSION_LAYER, read_stored, read_table
from tokoflow.streaming.fact_stream import read_fact

MART_QUERIES = [
    "sum_transactions", "fact_employee", "finance_performance", "daily_finance_performance",
    "weekly_finance_performance", "monthly_finance_performance", "branch_finance_performance",
    "branch_daily_finance_performance", "branch_weekly_finance_performance",
    "branch_monthly_finance_performance", "product_performance", "branch_performance",
    "monthly_branch_performance", "customers_retention",
]


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    root = os.path.join(data_root, "odd")
    store = tempfile.mkdtemp(prefix="tokoflow-refresh-")
    exported = []
    written = refresh.refresh_marts(spark, RetailSource(spark, root), store,
                                    export=lambda df, name: exported.append((name, df.count())))
    return root, store, written, exported


def test_refresh_writes_every_mart(refreshed):
    _, _, written, exported = refreshed
    assert sorted(written) == sorted(MART_QUERIES)
    assert sorted(n for n, _ in exported) == sorted(MART_QUERIES)


@pytest.mark.parametrize("name", MART_QUERIES)
def test_stored_mart_equals_query(spark, refreshed, name):
    root, _, written, _ = refreshed
    stored = read_stored(spark, written[name])
    assert normalize(stored.collect()) == normalize(getattr(reports, name)(spark, root).collect())


def test_snapshots_stored(spark, refreshed):
    root, store, _, _ = refreshed
    for name, query in [("product", reports.product_snapshot), ("branch", reports.branch_snapshot),
                        ("employee", reports.employee_snapshot)]:
        stored = read_table(spark, store, DIMENSION_LAYER, name)
        assert normalize(stored.collect()) == normalize(query(spark, root).collect())


def test_fact_jobs_store_query_results(spark, data_root):
    root = os.path.join(data_root, "odd")
    src = RetailSource(spark, root)
    built = read_stored(spark, refresh.build_fact_table(spark, src, tempfile.mkdtemp(prefix="tokoflow-fact-")))
    assert normalize(built.collect()) == normalize(reports.build_fact_sales(spark, root).collect())
    merged = read_fact(spark, refresh.merge_into_warehouse(spark, src, tempfile.mkdtemp(prefix="tokoflow-merge-")))
    assert normalize(merged.collect()) == normalize(reports.merge_fact_into_warehouse(spark, root).collect())


def test_periods_are_utc_whatever_the_session_zone(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    utc = normalize(reports.daily_finance_performance(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        again = normalize(reports.daily_finance_performance(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == utc


def test_queries_over_stored_decoded_records_match(spark, data_root):
    from tokoflow.operators import sales

    root = os.path.join(data_root, "odd")
    path = refresh.store_decoded_sales(spark, RetailSource(spark, root), tempfile.mkdtemp(prefix="tokoflow-dec-"))
    stored = RetailSource(spark, root, decoded_sales_path=path)
    for op in (sales.latest_sale_versions, sales.late_sales_by_day, sales.order_status_daily_funnel):
        assert normalize(op(stored.decoded_sales()).collect()) == normalize(
            op(RetailSource(spark, root).decoded_sales()).collect())


VARIANTS = [
    {}, {"grain": "day"}, {"grain": "week"}, {"grain": "calendar_week"}, {"grain": "month"},
    {"grain": "month", "zero_fill": True}, {"by_branch": "name", "with_units": False},
    {"by_branch": "name", "grain": "week"}, {"by_branch": "id", "with_units": False},
]


@pytest.mark.parametrize("variant", VARIANTS, ids=lambda v: "-".join(f"{k}={v[k]}" for k in v) or "total")
def test_reports_from_shared_base_equal_reports_from_fact(spark, data_root, variant):
    from tokoflow.operators import finance

    src = RetailSource(spark, os.path.join(data_root, "odd"))
    fact = src.warehouse_sales()
    branch = src.branch if variant.get("by_branch") else None
    direct = finance.finance_report(fact, src.product, branch=branch, **variant)
    via_base = finance.finance_report(fact, src.product, branch=branch, base=finance.finance_base(fact), **variant)
    want = normalize(direct.collect())
    assert normalize(via_base.collect()) == want


def test_batch_queries_over_empty_inputs(spark, tmp_path):
    import inspect

    from tokoflow.plans.inputs import INPUT_SCHEMAS

    root = str(tmp_path / "empty")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_"):
            continue
        rows = fn(spark, root).collect()
        if name == "finance_performance":
            assert [tuple(r) for r in rows] == [(None, None, None, None, None, None)]
        else:
            assert rows == [], name


def test_quarantine_and_valid_records_partition_the_topic(spark, data_root):
    from tokoflow.operators import facts, sales

    root = os.path.join(data_root, "odd")
    src = RetailSource(spark, root)
    store = tempfile.mkdtemp(prefix="tokoflow-valid-")
    fact = read_stored(spark, refresh.build_fact_table(spark, src, store, valid_only=True))
    quarantined = read_stored(spark, f"{store}/warehouse/quarantined_sales")
    valid = sales.valid_records(src.decoded_sales())
    assert quarantined.count() + valid.count() == src.sales_topic().count()
    expected = facts.fact_sales(valid, src.product, src.promotions)
    assert normalize(fact.collect()) == normalize(expected.collect())
    assert fact.filter("id IS NULL OR product_id IS NULL OR order_date IS NULL").count() == 0


def test_command_line_runs_a_job(spark, data_root, capsys):
    from tokoflow.__main__ import main

    store = tempfile.mkdtemp(prefix="tokoflow-cli-")
    assert main(["snapshot", "--input", os.path.join(data_root, "sf0.001"), "--store", store]) == 0
    printed = capsys.readouterr().out
    assert "product\t" in printed and os.path.isdir(f"{store}/table/product")


def test_command_line_stream_job(spark, data_root):
    from tests.compare import assert_same_rows
    from tokoflow.__main__ import main
    from tokoflow.plans import report_sql

    root = os.path.join(data_root, "sf0.001")
    store = tempfile.mkdtemp(prefix="tokoflow-cli-stream-")
    assert main(["stream-fact", "--input", root, "--store", store, "--mode", "upsert"]) == 0
    stored = read_fact(spark, f"{store}/warehouse/fact_sales")
    assert_same_rows(stored, root, report_sql.STREAM_FACT_SALES_UPSERT_SQL)


def test_refresh_from_a_streamed_finance_base(spark, data_root):
    from tokoflow.plans.refresh import read_snapshot, snapshot_dimensions
    from tokoflow.sources.topics import read_topic_stream
    from tokoflow.streaming import aggregates, fact_stream

    root = os.path.join(data_root, "sf0.001")
    src = RetailSource(spark, root)
    work = tempfile.mkdtemp(prefix="tokoflow-livebase-")
    snapshot_dimensions(spark, src, work, names=["product", "promotions"])
    fact = fact_stream.fact_stream(read_topic_stream(spark, src.path("sales_topic")),
                                   read_snapshot(spark, work, "product"), read_snapshot(spark, work, "promotions"))
    q = aggregates.start_finance_base_stream(fact, f"{work}/base", f"{work}/ckpt")
    q.awaitTermination()
    streamed_fact = reports.build_fact_sales(spark, root)
    live = refresh.refresh_marts(spark, src, tempfile.mkdtemp(prefix="tokoflow-live-"), fact=streamed_fact,
                                 finance_base_path=f"{work}/base")
    full = refresh.refresh_marts(spark, src, tempfile.mkdtemp(prefix="tokoflow-full-"), fact=streamed_fact)
    for name in ["finance_performance", "daily_finance_performance", "weekly_finance_performance",
                 "branch_monthly_finance_performance", "branch_finance_performance"]:
        assert normalize(read_stored(spark, live[name]).collect()) == normalize(
            read_stored(spark, full[name]).collect()), name


def test_command_line_stream_job_append_mode(spark, data_root):
    from tests.compare import assert_same_rows
    from tokoflow.__main__ import main
    from tokoflow.plans import report_sql

    root = os.path.join(data_root, "sf0.001")
    store = tempfile.mkdtemp(prefix="tokoflow-cli-append-")
    assert main(["stream-fact", "--input", root, "--store", store, "--mode", "append"]) == 0
    stored = read_fact(spark, f"{store}/warehouse/fact_sales")
    assert_same_rows(stored, root, report_sql.BUILD_FACT_SALES_SQL)


def test_command_line_snapshot_streams(spark, data_root):
    from tokoflow.__main__ import main

    root = os.path.join(data_root, "odd")
    store = tempfile.mkdtemp(prefix="tokoflow-cli-snap-")
    assert main(["stream-snapshots", "--input", root, "--store", store]) == 0
    for name, query in [("product", reports.product_snapshot), ("promotions", reports.promotion_snapshot),
                        ("branch", reports.branch_snapshot)]:
        stored = read_stored(spark, f"{store}/table/{name}")
        assert normalize(stored.collect()) == normalize(query(spark, root).collect()), name


@pytest.mark.parametrize("name", ["product_snapshot", "sum_transactions", "branch_monthly_finance_performance", "customers_retention"])
def test_report_jobs_return_the_stored_table(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    stored, report = getattr(jobs, name)(spark, folder), getattr(reports, name)(spark, folder)
    assert stored.inputFiles() and all(f"/{name}/" in file for file in stored.inputFiles())
    assert stored.dtypes == report.dtypes
    assert stored.exceptAll(report).isEmpty() and report.exceptAll(stored).isEmpty()
