"""Bulk loading of CSV exports listed in a manifest.

The manifest is a small text file of ``topic,file`` lines. Each file is read
by Spark with a header row; a file that is missing, unreadable, empty or has no
data rows is skipped (and logged). Column types are those of the topic's payload
where it is known, and inferred otherwise. Loaded tables can then be published to
their topics as keyed envelopes.

Quoted fields may hold line breaks, so a file is read by one task: export large
tables as several files.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.schemas import Payload
from tokoflow.sources.envelopes import to_envelopes, write_envelopes
from tokoflow.sources.topics import path_exists


log = logging.getLogger(__name__)


def read_manifest(spark: SparkSession, manifest: str) -> list[tuple[str, str]]:
    """The ``(topic, file)`` pairs of a manifest (a short list of names)."""
    pairs = []
    for row in spark.read.text(manifest).collect():
        line = row.value.strip()
        if not line or line.startswith("#") or "," not in line:
            continue
        topic, path = (part.strip() for part in line.split(",", 1))
        pairs.append((topic, path))
    return pairs


def read_csv(spark: SparkSession, path: str, payload: Payload | None = None) -> DataFrame:
    """Records of standard quoted CSV with a header line; empty fields are NULL.

    With ``payload`` its columns get their types and text stays exactly as
    written, with leading zeros and plus signs; other columns are text.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if payload is None:
        return reader.option("inferSchema", True).csv(path)
    types = {field.name: field.dataType for field in payload.output_schema()}
    rows = reader.csv(path)
    return rows.select(*(F.col(name).try_cast(types[name]).alias(name) if name in types else name for name in rows.columns))


def read_csv_exports(
    spark: SparkSession, manifest: str, base: str | None = None, payloads: dict[str, Payload] | None = None
) -> dict[str, DataFrame]:
    """Load each listed CSV file; relative paths resolve against ``base``.

    ``payloads`` names the columns' types of known topics.
    """
    loaded: dict[str, DataFrame] = {}
    for topic, path in read_manifest(spark, manifest):
        full = path if (base is None or "://" in path or path.startswith("/")) else f"{base.rstrip('/')}/{path}"
        if not path_exists(spark, full):
            log.warning("skipping %s: %s does not exist", topic, full)
            continue
        try:
            df = read_csv(spark, full, (payloads or {}).get(topic))
            empty = not df.columns or df.isEmpty()
        except PySparkException as exc:
            log.warning("skipping %s: %s is unreadable (%s)", topic, full, exc)
            continue
        if empty:
            log.warning("skipping %s: %s has no rows", topic, full)
            continue
        loaded[topic] = df
    return loaded


def bulk_load_csv_exports(
    spark: SparkSession, manifest: str, sink: str, base: str | None = None, fmt: str = "parquet",
    schema_name: str = "dynamic_schema", payloads: dict[str, Payload] | None = None,
) -> dict[str, int]:
    """Publish every row of every listed CSV export as a keyed envelope.

    Returns the number of records sent per topic.
    """
    sent = {}
    for topic, df in read_csv_exports(spark, manifest, base, payloads).items():
        records = to_envelopes(df, name=schema_name).persist()
        try:
            write_envelopes(records, sink, topic, fmt=fmt)
            sent[topic] = records.count()
        finally:
            records.unpersist()
    return sent
