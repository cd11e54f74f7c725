"""Payload schemas of the topics and the column layouts of stored tables.

Times travel as text (``yyyy-MM-dd HH:mm:ss`` with an optional six-digit
fraction, UTC). Each payload schema reads them as strings; decoding parses
them afterwards, so an unparseable time is NULL without affecting the rest
of the record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the retail feed.
SALES_TOPIC = "shop.public.sales"
PRODUCT_TOPIC = "shop.public.product"
PROMOTIONS_TOPIC = "shop.public.promotions"
BRANCH_TOPIC = "shop.public.branch"
EMPLOYEE_TOPIC = "shop.public.employee"
CUSTOMERS_TOPIC = "shop.public.customers"
PAYMENT_METHOD_TOPIC = "shop.public.payment_method"
ORDER_STATUS_TOPIC = "shop.public.order_status"
PAYMENT_STATUS_TOPIC = "shop.public.payment_status"
SHIPPING_STATUS_TOPIC = "shop.public.shipping_status"
TERRITORY_TOPIC = "crm.public.territory"
REGION_TOPIC = "crm.public.region"

# Columns of a raw topic record, as a message source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamptype", T.IntegerType()),
    ]
)


class Payload:
    """A payload layout: field name, output type and how the field is read.

    ``kind`` is ``"plain"`` (taken from JSON at the output type),
    ``"timestamp"`` or ``"date"`` (read as text, then parsed).
    """

    def __init__(self, fields: list[tuple[str, T.DataType, str]]):
        self.fields = fields

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    def wire_schema(self) -> T.StructType:
        """Schema handed to ``from_json``: times as strings."""
        return T.StructType(
            [
                T.StructField(name, T.StringType() if kind != "plain" else dtype)
                for name, dtype, kind in self.fields
            ]
        )

    def output_schema(self) -> T.StructType:
        return T.StructType([T.StructField(name, dtype) for name, dtype, _ in self.fields])


def _p(name: str, dtype: T.DataType, kind: str = "plain") -> tuple[str, T.DataType, str]:
    return (name, dtype, kind)


INT, LONG, FLOAT, BOOL, STR = T.IntegerType(), T.LongType(), T.FloatType(), T.BooleanType(), T.StringType()
TS, DATE = T.TimestampType(), T.DateType()

SALES = Payload(
    [
        _p("id", LONG),
        _p("product_id", INT),
        _p("customer_id", LONG),
        _p("branch_id", INT),
        _p("quantity", INT),
        _p("payment_method", INT),
        _p("order_date", TS, "timestamp"),
        _p("order_status", FLOAT),
        _p("payment_status", FLOAT),
        _p("shipping_status", FLOAT),
        _p("is_online_transaction", BOOL),
        _p("delivery_fee", INT),
        _p("is_free_delivery_fee", STR),
        _p("created_at", TS, "timestamp"),
        _p("modified_at", TS, "timestamp"),
    ]
)

PRODUCT = Payload(
    [
        _p("id", INT),
        _p("product_name", STR),
        _p("category", STR),
        _p("sub_category", STR),
        _p("price", LONG),
        _p("profit", INT),
        _p("stock", INT),
        _p("created_time", TS, "timestamp"),
        _p("modified_time", TS, "timestamp"),
    ]
)

PROMOTIONS = Payload(
    [
        _p("id", INT),
        _p("event_name", STR),
        _p("disc", INT),
        _p("time", DATE, "date"),
        _p("created_at", TS, "timestamp"),
    ]
)

BRANCH = Payload(
    [
        _p("id", INT),
        _p("name", STR),
        _p("location", STR),
        _p("address", STR),
        _p("email", STR),
        _p("phone", STR),
        _p("created_time", TS, "timestamp"),
        _p("modified_time", TS, "timestamp"),
    ]
)

CUSTOMERS = Payload(
    [
        _p("id", LONG),
        _p("name", STR),
        _p("address", STR),
        _p("phone", STR),
        _p("email", STR),
        _p("created_at", TS, "timestamp"),
        _p("modified_at", TS, "timestamp"),
    ]
)

EMPLOYEE = Payload(
    [
        _p("id", INT),
        _p("branch_id", INT),
        _p("name", STR),
        _p("salary", INT),
        _p("active", BOOL),
        _p("address", STR),
        _p("phone", STR),
        _p("email", STR),
        _p("created_at", STR),
    ]
)

# The four code tables (order, payment and shipping status, payment method).
CODE = Payload([_p("id", INT), _p("name", STR)])

TERRITORY = Payload([_p("territoryid", INT), _p("territorydescription", STR), _p("regionid", INT)])

REGION = Payload([_p("regionid", INT), _p("regiondescription", STR)])

# The priced fact table: the fifteen sale fields, then product and promotion.
FACT_COLUMNS = SALES.names + [
    "product_name",
    "product_category",
    "sub_category_product",
    "price",
    "disc",
    "disc_name",
    "amount",
]

FACT_SCHEMA = T.StructType(
    SALES.output_schema().fields
    + [
        T.StructField("product_name", STR),
        T.StructField("product_category", STR),
        T.StructField("sub_category_product", STR),
        T.StructField("price", LONG),
        T.StructField("disc", INT),
        T.StructField("disc_name", STR),
        T.StructField("amount", LONG),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("type", STR),
        T.StructField("sales_id", LONG),
        T.StructField("branch_id", INT),
        T.StructField("employee_id", INT),
        T.StructField("description", STR),
        T.StructField("date", TS),
        T.StructField("amount", T.DoubleType()),
    ]
)
