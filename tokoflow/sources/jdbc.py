"""Exports to a reporting database over JDBC.

Rows always travel from the executors in parallel (``DataFrame.write.jdbc``);
the Spark driver only issues the few DDL and MERGE statements. Tables are
created with explicit column types when absent, so a report's FLOAT,
DOUBLE, DATE and TIMESTAMP columns keep their types, and are then truncated
and refilled (overwrite) or appended to.

``upsert_jdbc`` stages a batch in a scratch table and applies it with one
``MERGE`` (or PostgreSQL ``INSERT ... ON CONFLICT``) statement, so the
target is updated atomically by the database.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_postgres(url: str) -> bool:
    return url.startswith("jdbc:postgresql:")


def column_type(dtype: T.DataType, url: str) -> str:
    """Database column type for a Spark type."""
    pg = _is_postgres(url)
    if isinstance(dtype, T.IntegerType):
        return "INTEGER"
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return "SMALLINT"
    if isinstance(dtype, T.FloatType):
        return "REAL"
    if isinstance(dtype, T.DoubleType):
        return "DOUBLE PRECISION" if pg else "DOUBLE"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    return "TEXT" if pg else "VARCHAR(32672)"


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(schema: T.StructType, url: str, table: str, keys: list[str] | None = None) -> str:
    cols = []
    for f in schema.fields:
        null = " NOT NULL" if keys and f.name in keys else ""
        cols.append(f"{_quote(f.name)} {column_type(f.dataType, url)}{null}")
    if keys:
        cols.append("PRIMARY KEY (" + ", ".join(_quote(k) for k in keys) + ")")
    return f"CREATE TABLE {table} (" + ", ".join(cols) + ")"


@contextmanager
def _connection(spark: SparkSession, url: str, properties: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield conn
    finally:
        conn.close()


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def _execute(conn, sql: str) -> None:
    stmt = conn.createStatement()
    try:
        stmt.execute(sql)
    finally:
        stmt.close()


def ensure_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                 keys: list[str] | None = None, properties: dict[str, str] | None = None) -> None:
    """Create ``table`` with ``df``'s columns (and primary key) if absent."""
    with _connection(spark, url, properties) as conn:
        if not _table_exists(conn, table):
            _execute(conn, create_table_sql(df.schema, url, table, keys))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Create the table if absent, then replace its rows or append to it.

    ``truncate`` keeps the table (and its types and grants) on overwrite.
    """
    ensure_table(df.sparkSession, df, url, table, properties=properties)
    writer = df.write.option("truncate", "true")
    writer.jdbc(url, table, mode="overwrite" if mode == "overwrite" else "append", properties=properties or {})


def merge_sql(url: str, table: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """One statement applying the staged rows: insert new keys, update others."""
    others = [c for c in columns if c not in keys]
    cols = ", ".join(_quote(c) for c in columns)
    if _is_postgres(url):
        sets = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in others)
        conflict = ", ".join(_quote(k) for k in keys)
        action = f"DO UPDATE SET {sets}" if others else "DO NOTHING"
        return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({conflict}) {action}"
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in keys)
    sets = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in others)
    values = ", ".join(f"s.{_quote(c)}" for c in columns)
    update = f" WHEN MATCHED THEN UPDATE SET {sets}" if others else ""
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on}{update}"
        f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str],
                properties: dict[str, str] | None = None) -> None:
    """Insert new keys and update existing ones.

    ``df`` must hold at most one row per key (for example a snapshot, or a
    batch reduced to each key's latest version). An empty batch writes
    nothing. The staged rows are written in parallel; the merge is one
    statement in the database; the scratch table is dropped afterwards.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    with _connection(spark, url, properties) as conn:
        if not _table_exists(conn, table):
            _execute(conn, create_table_sql(df.schema, url, table, keys))
        _execute(conn, create_table_sql(df.schema, url, staging))
    try:
        df.write.jdbc(url, staging, mode="append", properties=properties or {})
        with _connection(spark, url, properties) as conn:
            _execute(conn, merge_sql(url, table, staging, df.columns, keys))
    finally:
        with _connection(spark, url, properties) as conn:
            _execute(conn, f"DROP TABLE {staging}")


def start_stream_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str,
                         properties: dict[str, str] | None = None, trigger: dict | None = None):
    """Append every micro-batch of a stream to a database table.

    Delivery is at least once: a micro-batch replayed after a restart is
    appended again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, mode="append", properties=properties)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
