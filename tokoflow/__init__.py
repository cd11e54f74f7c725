"""tokoflow: a Spark-native retail sales analytics engine.

Sales and dimension rows arrive as JSON message envelopes on topics. tokoflow
decodes them, keeps the completed sales, prices them against the current
product table and promotion calendar, and maintains a fact table in batch or
as a stream. From the fact it derives an income and expense ledger, finance
reports by day, week, month and branch, product and branch performance,
customer retention and an active staff list.

Every transform is a plain ``DataFrame -> DataFrame`` function, so Catalyst
sees the whole plan: filters reach the Parquet scan, unused columns are never
read, and aggregations combine map-side before they shuffle.
"""

__version__ = "0.1.0"
