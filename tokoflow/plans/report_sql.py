"""What each query returns, stated as SQL in DuckDB's dialect.

Each constant computes the same result as the query of the same name in
``tokoflow.plans.reports`` over views named after the input tables
(``sales_topic``, ``dimension_topics``, ``customer_topic``,
``warehouse_sales``). It is written independently and in the classic style
(one aggregate per measure, joined on the group key), so comparing it with
the Spark query checks the single-pass designs. Times are returned as UTC
wall-clock timestamps.
"""

from __future__ import annotations

# How each payload field is read: JSON integers only for integer fields,
# any number for floats, JSON booleans for booleans, any scalar as text,
# and UTC time texts for timestamps and dates.
_READ = {
    "int": "CASE WHEN json_type({f}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({f} ->> '$' AS INTEGER) END",
    "bigint": "CASE WHEN json_type({f}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({f} ->> '$' AS BIGINT) END",
    "float": "CASE WHEN json_type({f}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({f} ->> '$' AS FLOAT) END",
    "bool": "CASE WHEN json_type({f}) = 'BOOLEAN' THEN CAST({f} ->> '$' AS BOOLEAN) END",
    "str": "CASE WHEN json_type({f}) IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {f} ->> '$' END",
    "ts": "CASE WHEN json_type({f}) = 'VARCHAR' THEN try_strptime({f} ->> '$', ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END",
    "date": "CASE WHEN json_type({f}) = 'VARCHAR' THEN CAST(try_strptime({f} ->> '$', '%Y-%m-%d') AS DATE) END",
}

SALES_FIELDS = [
    ("id", "bigint"), ("product_id", "int"), ("customer_id", "bigint"), ("branch_id", "int"),
    ("quantity", "int"), ("payment_method", "int"), ("order_date", "ts"), ("order_status", "float"),
    ("payment_status", "float"), ("shipping_status", "float"), ("is_online_transaction", "bool"),
    ("delivery_fee", "int"), ("is_free_delivery_fee", "str"), ("created_at", "ts"), ("modified_at", "ts"),
]
PRODUCT_FIELDS = [
    ("id", "int"), ("product_name", "str"), ("category", "str"), ("sub_category", "str"),
    ("price", "bigint"), ("profit", "int"), ("stock", "int"), ("created_time", "ts"), ("modified_time", "ts"),
]
PROMOTION_FIELDS = [("id", "int"), ("event_name", "str"), ("disc", "int"), ("time", "date"), ("created_at", "ts")]
BRANCH_FIELDS = [
    ("id", "int"), ("name", "str"), ("location", "str"), ("address", "str"), ("email", "str"),
    ("phone", "str"), ("created_time", "ts"), ("modified_time", "ts"),
]
CUSTOMER_FIELDS = [
    ("id", "bigint"), ("name", "str"), ("address", "str"), ("phone", "str"), ("email", "str"),
    ("created_at", "ts"), ("modified_at", "ts"),
]
EMPLOYEE_FIELDS = [
    ("id", "int"), ("branch_id", "int"), ("name", "str"), ("salary", "int"), ("active", "bool"),
    ("address", "str"), ("phone", "str"), ("email", "str"), ("created_at", "str"),
]


def _decoded(table: str, fields: list[tuple[str, str]], topic: str | None = None, extra: str = "") -> str:
    cols = ",\n       ".join(
        _READ[kind].format(f=f"p -> '{name}'") + f' AS "{name}"' for name, kind in fields
    )
    where = f"WHERE topic = '{topic}'" if topic else ""
    return f"""(SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"{extra},
       {cols}
FROM (SELECT *, CASE WHEN json_type(j -> 'payload') = 'OBJECT' THEN j -> 'payload' END AS p
      FROM (SELECT *, TRY_CAST(decode(value, 'replace') AS JSON) AS j FROM {table} {where}) AS r) AS e)"""


def _latest(decoded: str, fields: list[tuple[str, str]], key: str = "id") -> str:
    names = ", ".join(f'"{n}"' for n, _ in fields)
    return f"""(SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY "{key}" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM {decoded} AS d WHERE "{key}" IS NOT NULL) AS x WHERE rn = 1)"""


SALES = _decoded("sales_topic", SALES_FIELDS)
PRODUCT = _latest(_decoded("dimension_topics", PRODUCT_FIELDS, "shop.public.product"), PRODUCT_FIELDS)
PROMOTIONS = _latest(_decoded("dimension_topics", PROMOTION_FIELDS, "shop.public.promotions"), PROMOTION_FIELDS)
BRANCH = _latest(_decoded("dimension_topics", BRANCH_FIELDS, "shop.public.branch"), BRANCH_FIELDS)
CUSTOMERS = _latest(_decoded("customer_topic", CUSTOMER_FIELDS, "shop.public.customers"), CUSTOMER_FIELDS)
EMPLOYEE = _latest(_decoded("dimension_topics", EMPLOYEE_FIELDS, "shop.public.employee"), EMPLOYEE_FIELDS)
PAYMENT_METHODS = _latest(
    _decoded("dimension_topics", [("id", "int"), ("name", "str")], "shop.public.payment_method"),
    [("id", "int"), ("name", "str")],
)

_SALE_COLS = ", ".join(f's."{n}"' for n, _ in SALES_FIELDS)
_COMPLETED = "order_status = 2 AND payment_status = 2 AND (shipping_status = 2 OR shipping_status IS NULL)"

# The stored fact with UTC wall-clock times.
FACT = """(SELECT id, product_id, customer_id, branch_id, quantity, payment_method,
        timezone('UTC', order_date) AS order_date, order_status, payment_status, shipping_status,
        is_online_transaction, delivery_fee, is_free_delivery_fee,
        timezone('UTC', created_at) AS created_at, timezone('UTC', modified_at) AS modified_at,
        product_name, product_category, sub_category_product, price, disc, disc_name, amount
 FROM warehouse_sales)"""

DECODE_SALES_MESSAGES_SQL = f"SELECT * FROM {SALES} AS s"

COMPLETED_SALES_SQL = f"SELECT {_SALE_COLS} FROM {SALES} AS s WHERE {_COMPLETED}"

PRODUCT_SNAPSHOT_SQL = f"SELECT * FROM {PRODUCT} AS t"
PROMOTION_SNAPSHOT_SQL = f"SELECT * FROM {PROMOTIONS} AS t"
BRANCH_SNAPSHOT_SQL = f"SELECT * FROM {BRANCH} AS t"
CUSTOMER_SNAPSHOT_SQL = f"SELECT * FROM {CUSTOMERS} AS t"
EMPLOYEE_SNAPSHOT_SQL = f"SELECT * FROM {EMPLOYEE} AS t"
FACT_EMPLOYEE_SQL = f"SELECT * FROM {EMPLOYEE} AS t WHERE active"

LATEST_SALE_VERSIONS_SQL = f"""
WITH d AS (SELECT * FROM {SALES} AS s WHERE id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM d),
counts AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, "partition", "offset" FROM d) AS x GROUP BY id)
SELECT {_SALE_COLS}, s."partition", s."offset", s."timestamp", c.versions
FROM ranked AS s JOIN counts AS c ON c.id = s.id WHERE s.rn = 1"""

BUILD_FACT_SALES_SQL = f"""
SELECT {_SALE_COLS}, p.product_name, p.category AS product_category, p.sub_category AS sub_category_product,
       p.price, pr.disc, pr.event_name AS disc_name,
       CAST(trunc(CASE WHEN pr.disc IS NULL THEN CAST(p.price AS HUGEINT) * s.quantity
                  ELSE CAST(p.price AS HUGEINT) * s.quantity * (100 - pr.disc) / 100 END) AS BIGINT) AS amount
FROM {SALES} AS s
LEFT JOIN {PRODUCT} AS p ON p.id = s.product_id
LEFT JOIN {PROMOTIONS} AS pr ON pr.time = CAST(s.order_date AS DATE)
WHERE {_COMPLETED.replace('order_status', 's.order_status').replace('payment_status', 's.payment_status').replace('shipping_status', 's.shipping_status')}"""

def product_performance_sql(fact: str) -> str:
    return f"""
SELECT f.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS jumlah_terjual
FROM {fact} AS f LEFT JOIN {PRODUCT} AS p ON p.id = f.product_id GROUP BY 1, 2"""


PRODUCT_PERFORMANCE_SQL = product_performance_sql(FACT)

def branch_performance_sql(fact: str) -> str:
    return f"""
SELECT f.branch_id, b.name AS branch_name, CAST(sum(f.quantity) AS BIGINT) AS total_sales,
       CAST(sum(f.amount) AS BIGINT) AS amount
FROM {fact} AS f LEFT JOIN {BRANCH} AS b ON b.id = f.branch_id GROUP BY 1, 2"""


BRANCH_PERFORMANCE_SQL = branch_performance_sql(FACT)

MONTHLY_BRANCH_PERFORMANCE_SQL = f"""
SELECT f.branch_id, b.name AS branch_name, CAST(date_trunc('month', f.order_date) AS DATE) AS bulan,
       CAST(sum(f.quantity) AS BIGINT) AS total_sales, CAST(sum(f.amount) AS BIGINT) AS amount
FROM {FACT} AS f LEFT JOIN {BRANCH} AS b ON b.id = f.branch_id GROUP BY 1, 2, 3"""

MONTHLY_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, date_trunc('month', order_date) AS bulan FROM {FACT} AS f"""

CATEGORY_MONTHLY_SALES_SQL = f"""
SELECT product_category, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(quantity AS BIGINT) * price) AS BIGINT) AS gmv,
       CAST(sum(amount) AS BIGINT) AS amount
FROM {FACT} AS f GROUP BY 1, 2"""

PAYMENT_METHOD_MONTHLY_SALES_SQL = f"""
SELECT f.payment_method, CAST(date_trunc('month', f.order_date) AS DATE) AS month, m.name AS method_name,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.amount) AS BIGINT) AS amount
FROM {FACT} AS f LEFT JOIN {PAYMENT_METHODS} AS m ON m.id = f.payment_method GROUP BY 1, 2, 3"""

PROMOTION_PERFORMANCE_SQL = f"""
SELECT CAST(order_date AS DATE) AS day, disc_name, disc, count(DISTINCT id) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(quantity AS BIGINT) * price) AS BIGINT) AS gmv,
       CAST(sum(CAST(CAST(price AS HUGEINT) * quantity * disc AS DECIMAL(38,2)) / 100) AS DOUBLE) AS discount,
       CAST(sum(amount) AS BIGINT) AS amount
FROM {FACT} AS f WHERE disc IS NOT NULL OR disc_name IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT id) AS orders, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS BIGINT) AS amount, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT date_trunc('month', order_date)) AS active_months
FROM {FACT} AS f WHERE customer_id IS NOT NULL GROUP BY 1"""

UNKNOWN_PRODUCT_SALES_SQL = f"""
SELECT product_id, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS units,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM {FACT} AS f WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM {PRODUCT} AS p) GROUP BY 1"""

UNKNOWN_BRANCH_SALES_SQL = f"""
SELECT branch_id, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS amount,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM {FACT} AS f WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT id FROM {BRANCH} AS b) GROUP BY 1"""

MONTHLY_EXPENSE_BREAKDOWN_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM {FACT} AS f),
legs AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'instore' AS kind, CAST(amount AS DECIMAL(38,2)) AS amount
  FROM {FACT} AS f WHERE is_online_transaction = false
  UNION ALL SELECT CAST(date_trunc('month', order_date) AS DATE), 'online', CAST(CAST(price AS HUGEINT) * quantity AS DECIMAL(38,2))
  FROM {FACT} AS f WHERE is_online_transaction = true
  UNION ALL SELECT CAST(date_trunc('month', order_date) AS DATE), 'delivery', CAST(delivery_fee AS DECIMAL(38,2))
  FROM {FACT} AS f WHERE is_free_delivery_fee = 'true'
  UNION ALL SELECT CAST(date_trunc('month', order_date) AS DATE), 'discount',
         CAST(CAST(price AS HUGEINT) * quantity * disc AS DECIMAL(38,2)) / 100
  FROM {FACT} AS f WHERE disc IS NOT NULL)
SELECT m.month,
  CAST((SELECT sum(amount) FROM legs WHERE legs.month IS NOT DISTINCT FROM m.month AND kind = 'instore') AS DOUBLE) AS instore_income,
  CAST((SELECT sum(amount) FROM legs WHERE legs.month IS NOT DISTINCT FROM m.month AND kind = 'online') AS DOUBLE) AS online_income,
  CAST((SELECT sum(amount) FROM legs WHERE legs.month IS NOT DISTINCT FROM m.month AND kind = 'delivery') AS DOUBLE) AS delivery_expense,
  CAST((SELECT sum(amount) FROM legs WHERE legs.month IS NOT DISTINCT FROM m.month AND kind = 'discount') AS DOUBLE) AS discount_expense
FROM m"""

_SALES_IDS = f"(SELECT * FROM {SALES} AS s WHERE id IS NOT NULL)"

LATE_SALES_BY_DAY_SQL = f"""
WITH first AS (
  SELECT CAST(order_date AS DATE) AS order_day, CAST("timestamp" AS DATE) AS arrival_day FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn FROM {_SALES_IDS} AS s
  ) AS x WHERE rn = 1 AND order_date IS NOT NULL)
SELECT order_day, count(*) AS sales, count(*) FILTER (WHERE arrival_day > order_day) AS late_sales,
       CAST(max(date_diff('day', order_day, arrival_day)) AS INTEGER) AS max_delay_days
FROM first GROUP BY 1"""

ORDER_STATUS_DAILY_FUNNEL_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM {_SALES_IDS} AS s) AS x WHERE rn = 1 AND order_date IS NOT NULL),
k AS (SELECT CAST(order_date AS DATE) AS day,
        CASE WHEN {_COMPLETED} THEN 'completed'
             WHEN payment_status = 3 OR shipping_status = 3 THEN 'rejected' ELSE 'open' END AS state FROM latest)
SELECT day, count(*) AS sales, count(*) FILTER (WHERE state = 'completed') AS completed,
       count(*) FILTER (WHERE state = 'rejected') AS rejected, count(*) FILTER (WHERE state = 'open') AS open
FROM k GROUP BY 1"""

REVERSED_COMPLETED_SALES_SQL = f"""
WITH d AS (SELECT * FROM {_SALES_IDS} AS s),
done AS (SELECT id, min(("timestamp", "partition", "offset")) AS pos FROM d WHERE {_COMPLETED} GROUP BY id),
rej AS (SELECT d.*, done.pos AS done_pos,
               row_number() OVER (PARTITION BY d.id ORDER BY d."timestamp", d."partition", d."offset") AS rn
        FROM d JOIN done ON done.id = d.id
        WHERE d.payment_status = 3 AND (d."timestamp", d."partition", d."offset") > done.pos)
SELECT id, branch_id, customer_id, done_pos[1] AS completed_at, "timestamp" AS rejected_at FROM rej WHERE rn = 1"""

PROMOTION_DAY_CONFLICTS_SQL = f"""
WITH p AS (SELECT * FROM {PROMOTIONS} AS t WHERE time IS NOT NULL),
c AS (SELECT time, count(*) AS promotions FROM p GROUP BY time HAVING count(*) >= 2)
SELECT p.time, p.id, p.event_name, p.disc, c.promotions FROM p JOIN c ON c.time = p.time"""

ROUTE_TOPIC_MESSAGES_SQL = """
SELECT 'territory' AS route, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value, 'replace') AS value
FROM dimension_topics WHERE topic = 'crm.public.territory' AND contains(decode(value, 'replace'), '"territoryid"')
UNION ALL
SELECT 'region', "partition", "offset", timezone('UTC', "timestamp"), decode(value, 'replace')
FROM dimension_topics WHERE topic = 'crm.public.region' AND contains(decode(value, 'replace'), '"regionid"')"""

DIMENSION_VERSION_COUNTS_SQL = f"""
WITH d AS (
  SELECT topic, "partition", "offset", "timestamp", id FROM {_decoded("dimension_topics", [("id", "bigint")], extra=", topic")} AS a
  WHERE topic LIKE 'shop.public.%'
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", id FROM {_decoded("customer_topic", [("id", "bigint")], extra=", topic")} AS b
  WHERE topic LIKE 'shop.public.%'),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", id FROM d WHERE id IS NOT NULL)
SELECT topic, id, count(*) AS versions, min("timestamp") AS first_sent, max("timestamp") AS last_sent FROM r GROUP BY 1, 2"""

MERGE_FACT_INTO_WAREHOUSE_SQL = f"""
WITH kept AS (SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM {SALES} AS s WHERE id IS NOT NULL AND {_COMPLETED}) AS x WHERE rn = 1),
src AS (
  SELECT {_SALE_COLS}, p.product_name, p.category AS product_category, p.sub_category AS sub_category_product,
         p.price, pr.disc, pr.event_name AS disc_name,
         CAST(trunc(CASE WHEN pr.disc IS NULL THEN CAST(p.price AS HUGEINT) * s.quantity
                    ELSE CAST(p.price AS HUGEINT) * s.quantity * (100 - pr.disc) / 100 END) AS BIGINT) AS amount
  FROM kept AS s LEFT JOIN {PRODUCT} AS p ON p.id = s.product_id
  LEFT JOIN {PROMOTIONS} AS pr ON pr.time = CAST(s.order_date AS DATE))
SELECT * FROM {FACT} AS f WHERE id IS NULL OR id NOT IN (SELECT id FROM src)
UNION ALL SELECT * FROM src"""

_RECORD_CHECKS = f"""(SELECT r.*, {_READ["bigint"].format(f="p -> 'id'")} AS id,
        {_READ["int"].format(f="p -> 'product_id'")} AS product_id,
        {_READ["int"].format(f="p -> 'branch_id'")} AS branch_id,
        {_READ["int"].format(f="p -> 'quantity'")} AS quantity,
        {_READ["ts"].format(f="p -> 'order_date'")} AS order_date
 FROM (SELECT *, CASE WHEN json_type(j -> 'payload') = 'OBJECT' THEN j -> 'payload' END AS p
       FROM (SELECT *, TRY_CAST(decode(value, 'replace') AS JSON) AS j FROM sales_topic) AS a) AS r)"""

QUARANTINE_BAD_SALES_MESSAGES_SQL = f"""
SELECT key, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value, 'replace') AS value, reason
FROM (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
                     WHEN p IS NULL THEN 'no_payload'
                     WHEN id IS NULL OR product_id IS NULL OR branch_id IS NULL OR quantity IS NULL
                          OR order_date IS NULL THEN 'missing_field' END AS reason
      FROM {_RECORD_CHECKS} AS c) AS x
WHERE reason IS NOT NULL"""

SALES_MESSAGE_QUALITY_SQL = f"""
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND p IS NULL) AS unreadable,
       count(*) FILTER (WHERE p IS NOT NULL AND id IS NULL) AS null_ids,
       count(*) FILTER (WHERE p IS NOT NULL AND id IS NOT NULL) AS decoded,
       count(DISTINCT id) FILTER (WHERE p IS NOT NULL) AS distinct_sales,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM {_RECORD_CHECKS} AS c GROUP BY 1, 2"""



# Streams: the final tables of the streaming jobs equal these queries over
# the fact built from the whole sales topic.
_STREAMED_FACT = f"({BUILD_FACT_SALES_SQL})"

STREAM_FACT_SALES_APPEND_SQL = BUILD_FACT_SALES_SQL
STREAM_PRODUCT_TOTALS_SQL = product_performance_sql(_STREAMED_FACT)
STREAM_BRANCH_TOTALS_SQL = branch_performance_sql(_STREAMED_FACT)

STREAM_FACT_SALES_UPSERT_SQL = f"""
WITH kept AS (SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM {SALES} AS s WHERE id IS NOT NULL AND {_COMPLETED}) AS x WHERE rn = 1)
SELECT {_SALE_COLS}, p.product_name, p.category AS product_category, p.sub_category AS sub_category_product,
       p.price, pr.disc, pr.event_name AS disc_name,
       CAST(trunc(CASE WHEN pr.disc IS NULL THEN CAST(p.price AS HUGEINT) * s.quantity
                  ELSE CAST(p.price AS HUGEINT) * s.quantity * (100 - pr.disc) / 100 END) AS BIGINT) AS amount
FROM kept AS s LEFT JOIN {PRODUCT} AS p ON p.id = s.product_id
LEFT JOIN {PROMOTIONS} AS pr ON pr.time = CAST(s.order_date AS DATE)"""

_TERRITORIES = _decoded(
    "(SELECT * FROM dimension_topics WHERE contains(decode(value, 'replace'), '\"territoryid\"'))",
    [("territoryid", "int"), ("territorydescription", "str"), ("regionid", "int")], "crm.public.territory")
_REGIONS = _decoded(
    "(SELECT * FROM dimension_topics WHERE contains(decode(value, 'replace'), '\"regionid\"'))",
    [("regionid", "int"), ("regiondescription", "str")], "crm.public.region")

TERRITORY_REGION_STREAM_JOIN_SQL = f"""
SELECT t.territoryid, t.territorydescription, t.regionid, r.regiondescription
FROM {_TERRITORIES} AS t JOIN {_REGIONS} AS r ON r.regionid = t.regionid"""

CHANNEL_MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CASE WHEN is_online_transaction THEN 'online' WHEN NOT is_online_transaction THEN 'in_store' END AS channel,
       count(DISTINCT id) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS BIGINT) * price) AS BIGINT) AS gmv, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(CASE WHEN is_free_delivery_fee = 'true' THEN CAST(delivery_fee AS DECIMAL(38,2)) END) AS DOUBLE)
           AS delivery_expense,
       CAST(sum(CASE WHEN disc IS NOT NULL THEN CAST(CAST(price AS HUGEINT) * quantity * disc AS DECIMAL(38,2)) / 100 END)
           AS DOUBLE) AS discount_expense
FROM {FACT} AS f GROUP BY 1, 2"""

BRANCH_STAFF_SUMMARY_SQL = f"""
SELECT e.branch_id, b.name AS branch_name, count(*) AS active_staff, CAST(sum(e.salary) AS BIGINT) AS total_salary,
       avg(e.salary) AS average_salary
FROM {EMPLOYEE} AS e LEFT JOIN {BRANCH} AS b ON b.id = e.branch_id
WHERE e.active GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH pairs AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
               FROM {FACT} AS f WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort FROM pairs GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM first GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, p.month) AS INTEGER) AS months_since, count(*) AS customers,
       s.cohort_customers, count(*) * 100.0 / s.cohort_customers AS retention_rate_percent
FROM pairs AS p JOIN first AS f ON f.customer_id = p.customer_id JOIN sizes AS s ON s.cohort = f.cohort
GROUP BY f.cohort, months_since, s.cohort_customers"""

BRANCH_BEST_SELLERS_SQL = f"""
WITH sold AS (
  SELECT branch_id, CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM {FACT} AS f WHERE branch_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(quantity) IS NOT NULL),
placed AS (
  SELECT s.*, CAST(1 + (SELECT count(*) FROM sold AS o
                        WHERE o.branch_id = s.branch_id AND o.month = s.month AND o.units > s.units) AS INTEGER) AS position
  FROM sold AS s)
SELECT s.branch_id, s.month, s.position, s.product_id, p.product_name, s.units
FROM placed AS s LEFT JOIN {PRODUCT} AS p ON p.id = s.product_id WHERE s.position <= 10"""

PRODUCT_PRICE_PERIODS_SQL = f"""
WITH sent AS (SELECT * FROM (
    SELECT id, price, "timestamp", row_number() OVER (PARTITION BY id, "timestamp" ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM {_decoded("dimension_topics", PRODUCT_FIELDS, "shop.public.product")} AS d WHERE id IS NOT NULL) AS x WHERE rn = 1),
compared AS (
  SELECT id, price, "timestamp", lag(price) OVER w AS previous_price, row_number() OVER w AS n
  FROM sent WINDOW w AS (PARTITION BY id ORDER BY "timestamp")),
periods AS (
  SELECT id, "timestamp" AS valid_from, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS valid_to, price, previous_price
  FROM compared WHERE n = 1 OR price IS DISTINCT FROM previous_price)
SELECT p.id AS product_id, p.valid_from, p.valid_to, p.price, p.previous_price,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.amount) AS BIGINT) AS amount
FROM periods AS p LEFT JOIN {FACT} AS f
  ON f.product_id = p.id AND f.order_date >= p.valid_from AND (p.valid_to IS NULL OR f.order_date < p.valid_to)
GROUP BY 1, 2, 3, 4, 5"""

# Units of a fact row's price less its discount, as the stored amount.
AMOUNT = """CAST(trunc(CASE WHEN disc IS NULL THEN CAST(price AS HUGEINT) * quantity
                  ELSE CAST(price AS HUGEINT) * quantity * (100 - disc) / 100 END) AS BIGINT)"""

LATEST_COMPLETED = f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM {SALES} AS s WHERE id IS NOT NULL AND {_COMPLETED}) AS x WHERE rn = 1)"""

BACKFILL_MISSING_SALES_SQL = f"""
WITH s AS (SELECT * FROM {LATEST_COMPLETED} AS l WHERE id NOT IN (SELECT id FROM warehouse_sales WHERE id IS NOT NULL)),
p AS (SELECT * FROM (
  SELECT s.id AS sale, d.*, row_number() OVER (PARTITION BY s.id ORDER BY d."timestamp" DESC, d."partition" DESC, d."offset" DESC) AS n
  FROM s JOIN {_decoded("dimension_topics", PRODUCT_FIELDS, "shop.public.product")} AS d
    ON d.id = s.product_id AND d."timestamp" <= s."timestamp") AS x WHERE n = 1),
pr AS (SELECT * FROM (
  SELECT s.id AS sale, d.*, row_number() OVER (PARTITION BY s.id, d.id ORDER BY d."timestamp" DESC, d."partition" DESC, d."offset" DESC) AS n
  FROM s JOIN {_decoded("dimension_topics", PROMOTION_FIELDS, "shop.public.promotions")} AS d
    ON d.id IS NOT NULL AND d."timestamp" <= s."timestamp") AS x WHERE n = 1)
SELECT *, {AMOUNT} AS amount FROM (
  SELECT {_SALE_COLS}, p.product_name, p.category AS product_category, p.sub_category AS sub_category_product,
         p.price, pr.disc, pr.event_name AS disc_name
  FROM s LEFT JOIN p ON p.sale = s.id LEFT JOIN pr ON pr.sale = s.id AND pr.time = CAST(s.order_date AS DATE)) AS f"""

REPAIR_STORED_FACT_SQL = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT DISTINCT *, max(modified_at) OVER (PARTITION BY id, disc_name, disc) AS latest FROM {FACT} AS f WHERE id IS NOT NULL) AS x
WHERE modified_at IS NOT DISTINCT FROM latest
UNION ALL SELECT * FROM {FACT} AS f WHERE id IS NULL"""

STREAM_PROMOTION_PERFORMANCE_SQL = PROMOTION_PERFORMANCE_SQL.replace(FACT, _STREAMED_FACT)
