"""Jobs over the price history of symbols, from the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetape.operators import prices
from pricetape.operators.decode import normalize_ticks
from pricetape.operators.quotes import quotes_to_ticks
from pricetape.schemas import DEFAULT_TOPIC
from pricetape.session import run_folder, spread, use_utc
from pricetape.sinks import latest_version, write_once, write_version
from pricetape.sources import tables


def _ticks(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    use_utc(spark)
    return normalize_ticks(spread(tables.topic_records(spark, tables_dir, topic)))


def price_candles(spark: SparkSession, tables_dir: str, output_dir: str | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Candles per minute, hour and day in one pass over the log, stored and read back.

    Minutes are stored first; hours are made of minutes and days of hours. A rerun into
    the same ``output_dir`` stores a new version, which replaces the last one for readers.
    """
    root = output_dir or run_folder(spark, "price_candles")
    before = latest_version(spark, root)
    version = before[0] + 1 if before else 0
    minutes = write_version(prices.minute_candles(_ticks(spark, tables_dir, topic)), f"{root}/minutes", version)
    hours = prices.merge_candles(minutes, "1 hour")
    days = prices.merge_candles(hours, "1 day")
    sizes = {"1 minute": minutes, "1 hour": hours, "1 day": days}
    minute, hour, day = (prices.candle_prices(candles, size) for size, candles in sizes.items())
    return write_version(minute.unionByName(hour).unionByName(day), root, version)


def price_outliers(spark: SparkSession, tables_dir: str, output_dir: str | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Ticks out of line with their neighbours, stored apart from the remaining ones (``outlier=true`` and ``outlier=false``)."""
    judged = prices.judge_prices(_ticks(spark, tables_dir, topic))
    path = write_once(judged, output_dir or run_folder(spark, "judged_ticks"), partition_by=["outlier"])
    return spark.read.schema(judged.schema).parquet(path).where("outlier").drop("outlier")


def quote_price_check(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How far captured quotes lie from the newest price that the log had at their time."""
    quotes = quotes_to_ticks(spread(tables.quote_responses(spark, tables_dir)))
    return prices.quote_price_check(quotes, _ticks(spark, tables_dir, topic))


def price_correlation(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Which symbols' prices move together, by their hourly returns."""
    return prices.price_correlation(_ticks(spark, tables_dir, topic))


def price_risk(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How much each symbol's hourly returns vary, and its deepest fall."""
    return prices.price_risk(_ticks(spark, tables_dir, topic))
