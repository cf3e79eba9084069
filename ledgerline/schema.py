"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 payload fields, in wire order: (JSON name, column name, Spark type).
TRANSACTION_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("transactionId", "transaction_id", T.StringType()),
    ("productId", "product_id", T.IntegerType()),
    ("productName", "product_name", T.StringType()),
    ("productBrand", "product_brand", T.StringType()),
    ("productCategory", "product_category", T.StringType()),
    ("productPrice", "product_price", T.DoubleType()),
    ("productQuantity", "product_quantity", T.IntegerType()),
    ("totalAmount", "total_amount", T.DoubleType()),
    ("currency", "currency", T.StringType()),
    ("paymentMethod", "payment_method", T.StringType()),
    ("customerId", "customer_id", T.StringType()),
    ("transactionDate", "transaction_date", T.TimestampType()),
]

JSON_NAMES = [j for j, _, _ in TRANSACTION_FIELDS]
COLUMNS = [c for _, c, _ in TRANSACTION_FIELDS]
# Columns of the transactions table other than its key.
VALUE_COLUMNS = COLUMNS[1:]

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, t, True) for _, c, t in TRANSACTION_FIELDS]
)

# One message read from the sales topic (or from its dump files).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("log_time", T.TimestampType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

CATEGORY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)
MONTH_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)
DAY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("doc", T.StringType(), True),
        T.StructField("doc_version", T.LongType(), True),
        T.StructField("indexed_at", T.TimestampType(), True),
    ]
)

# Keys of the keyed output tables.
TRANSACTIONS_KEY = ["transaction_id"]
CATEGORY_TOTALS_KEY = ["transaction_date", "category"]
MONTH_TOTALS_KEY = ["year", "month"]
DAY_TOTALS_KEY = ["transaction_date"]

# The search index as the jobs keep it: one document per id with its version.
STORED_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("doc", T.StringType(), True),
        T.StructField("doc_version", T.LongType(), True),
    ]
)
