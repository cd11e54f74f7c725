"""Message-topic sources and payload decoding.

A topic record has the columns of a Kafka source (``key, value, topic,
partition, offset, timestamp, timestamptype``). ``value`` is UTF-8 JSON
``{"schema": {...}, "payload": {...}}``; only ``payload`` carries data.

The same decoding serves batch and streaming input. It uses only built-in
expressions (``from_json``, ``try_to_timestamp``), parses each value once,
and yields NULL fields for damaged records instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokoflow.schemas import RECORD_SCHEMA, Payload

# Time texts on the wire: UTC, optional six-digit fraction.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_PATTERN = "yyyy-MM-dd"

# Field that follows a parsed message value, to tell that all of it was read.
END_MARK = "__end_of_value__"

# Record position columns kept next to decoded fields.
POSITION = ["partition", "offset", "timestamp"]


def _kafka_options(spark: SparkSession, options: dict[str, str] | None) -> dict[str, str]:
    """Kafka reader options; unless set, offset ranges are split into at
    least as many tasks as the cluster has cores, so a topic with few
    partitions does not leave JSON decoding to a few tasks."""
    opts = dict(options or {})
    if "minPartitions" not in opts:
        try:
            opts["minPartitions"] = str(spark.sparkContext.defaultParallelism)
        except Exception:
            # Sessions without a SparkContext (Spark Connect) keep Kafka's split.
            pass
    return opts


def read_topic_batch(
    spark: SparkSession,
    source: str,
    topics: str | list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of whole topics.

    ``fmt="kafka"`` reads from a broker (``source`` is the bootstrap server
    list) from the earliest to the latest offset. Any other format reads
    files holding the same record columns, e.g. a Parquet export.
    """
    wanted = [topics] if isinstance(topics, str) else topics
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", ",".join(wanted or []))
        reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
        df = reader.options(**_kafka_options(spark, options)).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
        if wanted:
            df = df.filter(F.col("topic").isin(wanted))
    return df


def read_topic_stream(
    spark: SparkSession,
    source: str,
    topics: str | list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded read of topics from their earliest offset.

    With ``fmt="kafka"`` this is a Kafka stream; otherwise a file stream over
    a folder of record files (each new file is new input).
    """
    wanted = [topics] if isinstance(topics, str) else topics
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", ",".join(wanted or []))
        reader = reader.option("startingOffsets", "earliest")
        df = reader.options(**_kafka_options(spark, options)).load()
    else:
        opts = dict(options or {})
        folder = source
        if not is_directory(spark, source):
            # A single export file: stream its folder, limited to that file name.
            folder, _, name = source.rstrip("/").rpartition("/")
            opts.setdefault("pathGlobFilter", name)
        reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**opts)
        df = reader.load(folder)
        if wanted:
            df = df.filter(F.col("topic").isin(wanted))
    return df


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def value_text(value: str | Column = "value") -> Column:
    """The message value as text: UTF-8, with invalid bytes replaced."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def envelope(payload: Payload, value: str | Column = "value") -> Column:
    """Parse the value into ``struct<payload: struct<...>>``.

    Only a value that is one JSON object, with nothing after it, is read:
    anything else gives NULL, and an object without a payload object a NULL
    ``payload``. A field whose JSON value does not fit its type is NULL on
    its own. The value is parsed as the first element of an array whose second
    marks the end, so text after the object makes the whole unreadable, also
    where it closes the array early.
    """
    first = T.StructType([T.StructField("payload", payload.wire_schema()), T.StructField(END_MARK, T.IntegerType())])
    text = F.concat(F.lit("["), value_text(value), F.lit(f', {{"{END_MARK}": 1}}]'))
    parsed = F.from_json(text, T.ArrayType(first), {"allowSingleQuotes": "false"})
    # Named once, as the lambda's argument, so that it is parsed once.
    whole = F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[END_MARK] == 1), F.get(found, F.lit(0))))
    return F.get(whole, F.lit(0))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def payload_exprs(payload: Payload, parsed: str = "_env") -> list[str]:
    """SQL expressions of the typed payload fields of a parsed envelope
    column: plain fields as read, time texts parsed (NULL when they don't
    parse). Given to ``selectExpr``, the whole projection is one call."""
    exprs = []
    for name, _, kind in payload.fields:
        field = f"{_quote(parsed)}.payload.{_quote(name)}"
        if kind == "timestamp":
            field = f"try_to_timestamp({field}, '{TIMESTAMP_PATTERN}')"
        elif kind == "date":
            field = f"try_to_date({field}, '{DATE_PATTERN}')"
        exprs.append(f"{field} AS {_quote(name)}")
    return exprs


def parse_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Evaluate ``columns`` exactly once per row.

    The columns are emitted through a one-element generator (``inline`` of
    an array of one struct), which later filters cannot be pushed below.
    Without it, a filter on a decoded field is moved under the projection
    and repeats the JSON parse, doubling the dominant cost of every query
    that decodes and then filters.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def decode_topic(raw: DataFrame, payload: Payload, keep: list[str] | None = None) -> DataFrame:
    """Decode every record into ``keep`` columns followed by the payload fields.

    One output row per input row: repeats stay repeated and damaged records
    become rows of NULL fields, so callers decide what to drop. The value is
    parsed once per record.
    """
    keep = POSITION if keep is None else keep
    parsed = parse_once(raw, [*[F.col(k) for k in keep], envelope(payload).alias("_env")])
    return parsed.selectExpr(*[_quote(k) for k in keep], *payload_exprs(payload))


def route_messages(raw: DataFrame, routes: list[tuple[str, str, str]]) -> DataFrame:
    """Split a mixed feed into named routes by topic and a marker in the value.

    Each route is ``(name, topic, marker)``; a record goes to every route
    whose topic equals its own and whose value text contains the marker
    (exact, case-sensitive). Records with a NULL value match nothing.
    One scan: each record carries the list of routes it matches and is
    exploded into one row per match.
    """
    text = value_text()
    hits = F.array(
        *[
            F.when((F.col("topic") == topic) & text.contains(marker), F.lit(name))
            for name, topic, marker in routes
        ]
    )
    matched = F.filter(hits, lambda route: route.isNotNull())
    routed = raw.filter(F.col("topic").isin(sorted({topic for _, topic, _ in routes})))
    return routed.select(
        F.explode(matched).alias("route"), "partition", "offset", "timestamp", text.alias("value")
    )
