"""Declared schemas of the raw feeds.

The shop's site events and purchases share one item struct; the message
envelope follows the usual Kafka record layout with binary key and value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ITEM_TYPE = _struct(
    ("coupon", StringType()), ("item_id", StringType()), ("item_name", StringType()),
    ("item_revenue_in_usd", DoubleType()), ("price_in_usd", DoubleType()), ("quantity", LongType()),
)

# A site event as sent by the web shop (timestamps in microseconds).
EVENT_SCHEMA = _struct(
    ("device", StringType()),
    ("ecommerce", _struct(("purchase_revenue_in_usd", DoubleType()), ("total_item_quantity", LongType()),
                          ("unique_items", LongType()))),
    ("event_name", StringType()), ("event_previous_timestamp", LongType()), ("event_timestamp", LongType()),
    ("geo", _struct(("city", StringType()), ("state", StringType()))),
    ("items", ArrayType(ITEM_TYPE, True)),
    ("traffic_source", StringType()), ("user_first_touch_timestamp", LongType()), ("user_id", StringType()),
)

# Output column order of decoded events.
EVENT_COLUMNS = [
    "user_id", "device", "event_name", "event_timestamp", "event_previous_timestamp",
    "user_first_touch_timestamp", "traffic_source", "geo", "ecommerce", "items",
]

# Raw message envelope (timestamp is broker time in milliseconds).
ENVELOPE_DDL = (
    "key BINARY, offset BIGINT, partition INT, timestamp BIGINT, topic STRING, value BINARY"
)
ENVELOPE_SCHEMA = _struct(
    ("key", BinaryType()), ("offset", LongType()), ("partition", IntegerType()), ("timestamp", LongType()),
    ("topic", StringType()), ("value", BinaryType()),
)

# One order of the shop's order system (transaction time in microseconds).
PURCHASE_SCHEMA = _struct(
    ("order_id", LongType()), ("user_id", StringType()), ("email", StringType()),
    ("transaction_timestamp", LongType()), ("total_item_quantity", LongType()),
    ("purchase_revenue_in_usd", DoubleType()), ("unique_items", LongType()), ("items", ArrayType(ITEM_TYPE, True)),
)

# The purchase export as delimited text: items travel as JSON text.
PURCHASE_CSV_DDL = (
    "order_id BIGINT, user_id STRING, email STRING, transaction_timestamp BIGINT, "
    "total_item_quantity BIGINT, purchase_revenue_in_usd DOUBLE, unique_items BIGINT, "
    "items STRING"
)

# The retail partner's customer file.
RETAIL_CUSTOMER_DDL = (
    "customer_id BIGINT, customer_name STRING, state STRING, city STRING, lon DOUBLE, "
    "lat DOUBLE, units_purchased BIGINT, loyalty_segment INT"
)

# The twenty event names of the site, in the order reports list them.
EVENT_NAMES = [
    "home", "search", "category", "product", "reviews", "cart", "add_item",
    "remove_item", "coupon", "checkout", "shipping", "payment", "finalize",
    "login", "logout", "register", "faq", "warranty", "delivery_info", "press",
]

# The products of the catalogue, in the order reports list them.
PRODUCT_IDS = [
    "MT_CLOUD_T", "MT_CLOUD_F", "MT_CLOUD_Q", "MT_CLOUD_K", "MT_HARB_T", "MT_HARB_F", "MT_HARB_Q", "MT_HARB_K",
    "MT_EMBR_Q", "MT_EMBR_K", "PL_FTHR_S", "PL_FTHR_K", "PL_GEL_S", "PL_GEL_K", "PL_BUCK_S", "TP_WOOL_Q",
    "TP_WOOL_K", "FR_OAK_Q", "FR_OAK_K", "SH_LINN_Q", "SH_LINN_K", "SH_PERC_Q", "PR_GUARD_Q", "PR_GUARD_K",
    "FN_BENCH_X",
]
