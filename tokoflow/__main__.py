"""Command-line entry for the scheduled jobs.

    python -m tokoflow refresh-marts --input /data/retail --store /warehouse
    python -m tokoflow snapshot --input /data/retail --store /warehouse
    python -m tokoflow build-fact --input /data/retail --store /warehouse [--valid-only]
    python -m tokoflow merge-fact --input /data/retail --store /warehouse
    python -m tokoflow backfill-fact --input /data/retail --store /warehouse
    python -m tokoflow compact-fact --input /data/retail --store /warehouse
    python -m tokoflow decode-sales --input /data/retail --store /warehouse
    python -m tokoflow stream-fact --input /data/retail --store /warehouse \
        --sales broker:9092 --format kafka --mode upsert --every "10 seconds"
    python -m tokoflow stream-snapshots --input /data/retail --store /warehouse \
        --dimensions broker:9092 --format kafka --every "1 minute"

Each job reads the retail inputs below ``--input`` and writes its tables
below ``--store`` (``table/``, ``warehouse/`` and ``analytics/`` layers).
The same module runs under ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from tokoflow.plans import refresh
from tokoflow.plans.inputs import RetailSource
from tokoflow import schemas as S
from tokoflow.schemas import SALES_TOPIC
from tokoflow.session import build_session
from tokoflow.sources.tables import DIMENSION_LAYER, WAREHOUSE_LAYER, table_path
from tokoflow.sources.topics import read_topic_stream
from tokoflow.streaming import fact_stream
from tokoflow.streaming.snapshots import start_snapshot_stream

# Snapshots the fact streams and reports look up, with their topics.
STREAMED_SNAPSHOTS = [
    ("product", S.PRODUCT_TOPIC, S.PRODUCT),
    ("promotions", S.PROMOTIONS_TOPIC, S.PROMOTIONS),
    ("branch", S.BRANCH_TOPIC, S.BRANCH),
]


def stream_snapshots(spark, src: RetailSource, store: str, args) -> dict[str, str]:
    """Keep the product, promotion and branch snapshots in the store current
    from the dimension topics (Kafka, or the folder of dimension records)."""
    written, queries = {}, []
    for name, topic, payload in STREAMED_SNAPSHOTS:
        topics = topic if args.format == "kafka" else None
        records = read_topic_stream(spark, args.dimensions or src.path("dimension_topics"), topics, fmt=args.format)
        target = table_path(store, DIMENSION_LAYER, name)
        trigger = {"processingTime": args.every} if args.every else None
        queries.append(start_snapshot_stream(records, topic, payload, target, f"{store}/_checkpoints/snapshot_{name}",
                                             trigger=trigger))
        written[name] = target
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return written


def stream_fact(spark, src: RetailSource, store: str, args) -> dict[str, str]:
    """Run the fact stream: sales from Kafka (or a folder of record files),
    lookups from the stored snapshots, refreshed every ``--refresh`` seconds;
    ``--every`` sets a processing-time trigger, otherwise everything
    available is processed and the job stops."""
    topics = None if args.format != "kafka" else SALES_TOPIC
    sales = read_topic_stream(spark, args.sales or src.path("sales_topic"), topics, fmt=args.format)
    refresher = fact_stream.SnapshotRefresher(
        lambda: refresh.snapshot_dimensions(spark, src, store, names=["product", "promotions"]),
        max_age=args.refresh,
    )
    refresher()
    target = table_path(store, WAREHOUSE_LAYER, "fact_sales")
    checkpoint = f"{store}/_checkpoints/fact_sales_{args.mode}"
    trigger = {"processingTime": args.every} if args.every else None

    product, promotions = (refresh.snapshot_table(spark, store, name) for name in ("product", "promotions"))

    if args.mode == "upsert":
        query = fact_stream.start_fact_upsert(sales, product, promotions, target, checkpoint,
                                              trigger=trigger, before_batch=refresher)
    else:
        query = fact_stream.start_fact_append_refreshing(sales, product, promotions, target, checkpoint,
                                                         trigger=trigger, before_batch=refresher)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return {"fact_sales": target}


JOBS = {
    "refresh-marts": lambda spark, src, store, args: refresh.refresh_marts(
        spark, src, store, fact=refresh.live_fact(spark, store)),
    "snapshot": lambda spark, src, store, args: refresh.snapshot_dimensions(spark, src, store),
    "build-fact": lambda spark, src, store, args: refresh.build_fact_table(spark, src, store, args.valid_only),
    "compact-fact": lambda spark, src, store, args: refresh.compact_fact(spark, store),
    "backfill-fact": lambda spark, src, store, args: refresh.backfill_missing_sales(spark, src, store) and refresh.fact_table(spark, store).path,
    "merge-fact": lambda spark, src, store, args: refresh.merge_into_warehouse(spark, src, store),
    "decode-sales": lambda spark, src, store, args: refresh.store_decoded_sales(spark, src, store),
    "stream-fact": stream_fact,
    "stream-snapshots": stream_snapshots,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokoflow", description="Retail sales analytics jobs on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the retail inputs")
    parser.add_argument("--store", required=True, help="folder of the table store to write")
    parser.add_argument("--master", default=None, help="Spark master (default: as submitted)")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    parser.add_argument("--valid-only", action="store_true", help="build-fact: set damaged records aside first")
    parser.add_argument("--sales", default=None, help="stream-fact: Kafka servers or a folder of sales records")
    parser.add_argument("--dimensions", default=None,
                        help="stream-snapshots: Kafka servers or a folder of dimension records")
    parser.add_argument("--format", default="parquet", help="streams: kafka, or the records' file format")
    parser.add_argument("--mode", choices=["append", "upsert"], default="upsert", help="stream-fact: sink mode")
    parser.add_argument("--every", default=None, help="streams: trigger interval, e.g. '10 seconds'")
    parser.add_argument("--refresh", type=float, default=300.0, help="stream-fact: snapshot age limit, seconds")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"tokoflow-{args.job}", cluster=args.cluster)
    result = JOBS[args.job](spark, RetailSource(spark, args.input), args.store, args)
    written = result if isinstance(result, dict) else {args.job: result}
    for name, path in written.items():
        print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
