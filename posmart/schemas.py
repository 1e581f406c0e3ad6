"""One definition of each schema the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# Message log as a broker source delivers it (also the layout of a replayed topic).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Canonical raw sales table (detailed generation).
RAW_COLUMNS = [
    "transaction_id", "store_id", "event_time", "product_id", "product_name", "category",
    "quantity", "unit_price", "total_amount", "payment_method", "customer_id",
]
RAW = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])

# Fields of a detailed sales message, by name and JSON type.
DETAILED_FIELDS = [
    "transaction_id", "store_id", "event_time", "product_id", "product_name", "category",
    "quantity", "unit_price", "total_amount", "payment_method", "customer_id",
]
# Fields of a compact sales message.
COMPACT_FIELDS = ["store_id", "product", "quantity", "price", "total_amount", "timestamp"]

# One parse of a sales payload covers both generations: the union of their fields
# with the types the raw table needs (text, 32-bit integer, double).
SALE_PAYLOAD = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

INVENTORY_PAYLOAD = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("new_stock_level", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Typed raw inventory table written by the stock-update ingest.
INVENTORY_COLUMNS = [
    "partition", "offset", "broker_time", "store_id", "product", "product_id",
    "new_stock_level", "event_time",
]

# Legacy compact raw table.
COMPACT_RAW = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

# Detailed (eight-column) daily sales mart.
DETAIL_MART_COLUMNS = [
    "store_id", "sale_date", "product_id", "product_name", "category",
    "total_quantity", "total_sales", "transaction_count",
]
DETAIL_MART = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("transaction_count", T.LongType()),
])

# Compact (five-column) daily sales mart, keyed by product name.
SALES_MART_COLUMNS = ["store_id", "product", "sale_date", "total_quantity", "total_sales"]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
