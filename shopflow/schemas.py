"""Declared schemas of the topic tables, the item table and derived tables."""

from pyspark.sql import types as T

# All money is exact: decimal with four places, rounded half up.
MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(38, 4)

# One row per record as read from a topic.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

# The shop's item table as stored (prices from 32-bit floats).
ITEMS_STORED = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock", T.LongType()),
    T.StructField("stock_initial", T.LongType()),
])

SUPPLIER_QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("quoted_at", T.TimestampType()),
])

LEDGER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("order_seq", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("stock_after", T.LongType()),
    T.StructField("stock_initial", T.LongType()),
    T.StructField("reorder_qty", T.LongType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Topic names on the wire.
PURCHASES_TOPIC = "purchases-topic"
SHIPMENTS_TOPIC = "shipments-topic"
REORDER_TOPIC = "reorder-topic"
SALE_COUNT_TOPIC = "my-reply-topic"
SALE_PRICE_TOPIC = "max-topic"
SALE_AMOUNT_TOPIC = "profit-topic"
REPLY_TOPIC_PREFIX = "my-reply-topic-"
WINDOW_COUNT_TOPIC = "xmin"
WINDOW_PRICE_COUNT_TOPIC = "imax"
