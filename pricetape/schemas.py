"""Schemas, column groups and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# A typed tick with its log position.
TICK_COLUMNS = ("symbol", "price", "event_time")
HISTORY_COLUMNS = ("symbol", "price", "event_time", "partition", "offset")
# Rows are ranked newest-first by this key; (partition, offset) breaks time ties.
ORDER_COLUMNS = ("event_time", "partition", "offset")
# Where a record sits in the log; equal positions within a topic are redelivered copies.
LOG_KEY = ("partition", "offset")

TICK_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

HISTORY_SCHEMA = T.StructType(TICK_SCHEMA.fields + [
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

QUOTE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
])

KPI_SCHEMA = T.StructType([
    T.StructField("total_events", T.LongType()),
    T.StructField("tracked_symbols", T.LongType()),
    T.StructField("last_event_time", T.TimestampType()),
    T.StructField("events_last_minute", T.LongType()),
])

# Defaults of the live pipeline: the log topic, the streaming window job and the dashboard.
DEFAULT_TOPIC = "quotes.live"
WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY = "2 minutes"
HISTORY_LIMIT = 1500
HISTORY_LIMIT_RANGE = (200, 5000)
RECORDS_PER_REFRESH = 150
REFRESH_SECONDS = 4
TAPE_ROWS = 40
SUMMARY_SPAN = "3 minutes"
KPI_SPAN = "1 minute"
PRICE_DECIMALS = 5
