"""Batch readers for the Parquet tables of a tick feed.

Each table lives in ``<tables_dir>/<name>.parquet``. Readers select only the
columns a job needs, so scans prune columns and push filters to Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetape.schemas import DEFAULT_TOPIC

TABLES = ("watchlist", "quote_responses", "topic_records", "price_ticks", "viewer_settings")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks with their log position: symbol, price, event_time, partition, offset."""
    return read_table(spark, tables_dir, "price_ticks",
                      ["symbol", "price", "event_time", "partition", "offset"])


def topic_records(spark: SparkSession, tables_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Log records (topic, partition, offset, timestamp, value) of one topic, or all with ``topic=None``."""
    df = read_table(spark, tables_dir, "topic_records", ["topic", "partition", "offset", "timestamp", "value"])
    return df.where(F.col("topic") == topic) if topic is not None else df


def quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses", ["requested_symbol", "status", "body", "fetched_at"])


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def viewer_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewer_settings")
