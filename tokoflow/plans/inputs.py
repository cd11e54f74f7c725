"""The retail source tables and the snapshots every report shares.

``RetailSource`` names the four inputs of the engine: the sales topic, the
multi-topic dimension feed, the customer topic and the stored fact table.
It only builds lazy DataFrames; nothing is read until a query runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tokoflow.operators import snapshots
from tokoflow.operators.sales import decode_sales
from tokoflow.schemas import FACT_SCHEMA, PAYMENT_METHOD_TOPIC, RECORD_SCHEMA
from tokoflow.session import use_utc
from tokoflow.sources.tables import read_stored

SALES_TOPIC_TABLE = "sales_topic"
DIMENSION_TOPICS_TABLE = "dimension_topics"
CUSTOMER_TOPIC_TABLE = "customer_topic"
WAREHOUSE_SALES_TABLE = "warehouse_sales"

# Declared layouts of the inputs: reading with them skips schema inference
# (a footer read per scan) and pins the column types the queries expect.
INPUT_SCHEMAS = {
    SALES_TOPIC_TABLE: RECORD_SCHEMA,
    DIMENSION_TOPICS_TABLE: RECORD_SCHEMA,
    CUSTOMER_TOPIC_TABLE: RECORD_SCHEMA,
    WAREHOUSE_SALES_TABLE: FACT_SCHEMA,
}


class RetailSource:
    """Lazy access to the retail inputs stored below ``root``.

    Each table is ``{root}/{name}{suffix}`` in ``fmt`` (Parquet by default),
    read with its declared layout unless ``declared_schemas`` is false.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", suffix: str = ".parquet",
                 decoded_sales_path: str | None = None, declared_schemas: bool = True):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix
        self.decoded_sales_path = decoded_sales_path
        self.declared_schemas = declared_schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if self.declared_schemas and name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.load(self.path(name))

    # Raw inputs.
    def sales_topic(self) -> DataFrame:
        return self.table(SALES_TOPIC_TABLE)

    def dimension_topics(self) -> DataFrame:
        return self.table(DIMENSION_TOPICS_TABLE)

    def customer_topic(self) -> DataFrame:
        return self.table(CUSTOMER_TOPIC_TABLE)

    def warehouse_sales(self) -> DataFrame:
        return self.table(WAREHOUSE_SALES_TABLE)

    # Derived, shared by many queries.
    def decoded_sales(self) -> DataFrame:
        """Decoded sales records: read from a stored decoded table when one
        is given (see ``refresh.store_decoded_sales``), else parsed from the
        topic."""
        if self.decoded_sales_path:
            return read_stored(self.spark, self.decoded_sales_path)
        return decode_sales(self.sales_topic())

    @cached_property
    def product(self) -> DataFrame:
        return snapshots.product_snapshot(self.dimension_topics())

    @cached_property
    def promotions(self) -> DataFrame:
        return snapshots.promotion_snapshot(self.dimension_topics())

    @cached_property
    def branch(self) -> DataFrame:
        return snapshots.branch_snapshot(self.dimension_topics())

    @cached_property
    def employee(self) -> DataFrame:
        return snapshots.employee_snapshot(self.dimension_topics())

    @cached_property
    def customers(self) -> DataFrame:
        return snapshots.customer_snapshot(self.customer_topic())

    @cached_property
    def payment_methods(self) -> DataFrame:
        return snapshots.code_table(self.dimension_topics(), PAYMENT_METHOD_TOPIC)
