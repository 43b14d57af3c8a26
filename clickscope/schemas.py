"""Declared schemas of the input tables and decoded records.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_lines": ACCESS_LINES,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "marketing_events": MARKETING_EVENTS,
    "usage_messages": TOPIC_MESSAGES,
    "device_messages": TOPIC_MESSAGES,
    "csv_lines": CSV_LINES,
}

# Decoded app-usage message: a user's active time per package on one day.
USAGE_DATA = T.ArrayType(T.StructType([
    T.StructField("package", T.StringType()),
    T.StructField("activetime", T.LongType()),
]))

APP_USAGE = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("data", USAGE_DATA),
])

DEVICE = T.StructType([
    T.StructField("tid", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("sdk", T.StringType()),
])
