"""Declared schemas of the tables the jobs read and write.

Every reader applies one of these schemas; nothing is inferred from the data.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw transaction table: one item line per received transaction record.
SHOP_TXNS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("category", StringType()),
        StructField("item", StringType()),
        StructField("price_per_unit", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("total_spent", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("location", StringType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("discount_applied", BooleanType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

RAW_COLUMNS = [f.name for f in SHOP_TXNS.fields]

# Physical lines of delivered CSV export files, unparsed.
FEED_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

# Item catalogue: canonical item names and list prices.
CATALOG_ITEMS = StructType(
    [
        StructField("item_id", LongType()),
        StructField("category", StringType()),
        StructField("item", StringType()),
        StructField("list_price", DoubleType()),
    ]
)

# Parsed feed rows: the transaction columns plus the line they came from.
FEED_ROWS = StructType(
    list(SHOP_TXNS.fields)
    + [StructField("file_name", StringType()), StructField("line_no", LongType())]
)

# The cleaned table written by the cleaning job.
CLEAN_SALES = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("category", StringType()),
        StructField("item", StringType()),
        StructField("price_per_unit", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("total_spent", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("location", StringType()),
        StructField("transaction_date", DateType()),
        StructField("discount_applied", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("category_price_per_unit", StringType()),
        StructField("imputed_quantity", IntegerType()),
        StructField("quantity_combined", IntegerType()),
        StructField("imputed_total_spent", DoubleType()),
        StructField("week_day", StringType()),
        StructField("month", StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SALES.fields]

# Header line of every delivered export file, in field order.
FEED_HEADER = (
    "Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,"
    "Payment Method,Location,Transaction Date,Discount Applied"
)
