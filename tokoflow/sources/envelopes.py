"""Publishing tables as keyed message envelopes.

A record's value is ``{"schema": {...}, "payload": {...}}``: the schema
block lists one field per column (``int32`` for integer columns, ``float``
for fractional ones, ``boolean``, else ``string``; all optional) and the
payload holds every column, NULL as ``null``, times as UTC text. The key is
the row's id as text, or ``unknown`` for a table without an id column.

The schema block is the same for every row, so it is built once on the
driver from the DataFrame schema and spliced in as a literal; the payload is
serialised by ``to_json`` inside the executors.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_KEY = "unknown"


def field_type(dtype: T.DataType) -> str:
    """Envelope field type of a Spark column type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "int32"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "string"


def schema_block(schema: T.StructType, name: str = "row") -> str:
    """JSON text of the envelope's schema block."""
    fields = [{"type": field_type(f.dataType), "optional": True, "field": f.name} for f in schema.fields]
    return json.dumps({"type": "struct", "optional": False, "name": name, "fields": fields})


def _wire_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.unix_micros(c.cast("timestamp")) % 1_000_000 == 0
        return F.when(whole, F.date_format(c, "yyyy-MM-dd HH:mm:ss")).otherwise(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def to_envelopes(df: DataFrame, name: str = "row", key: str = "id") -> DataFrame:
    """``key, value`` text records, one per row of ``df``."""
    payload = F.struct(*[_wire_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    value = F.concat(
        F.lit('{"schema": ' + schema_block(df.schema, name) + ', "payload": '),
        F.to_json(payload, {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    key_col = F.col(key).cast("string") if key in df.columns else F.lit(UNKNOWN_KEY)
    return df.select(key_col.alias("key"), value.alias("value"))


def write_envelopes(
    records: DataFrame, sink: str, topic: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Send envelope records to a topic.

    With ``fmt="kafka"`` ``sink`` is the bootstrap server list; otherwise the
    records are appended as files with the record columns (key and value as
    bytes, plus the topic name) below ``sink``.
    """
    out = records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if fmt == "kafka":
        out.write.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic).options(
            **(options or {})
        ).save()
    else:
        out.write.format(fmt).mode("append").options(**(options or {})).save(sink)
